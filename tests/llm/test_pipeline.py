"""End-to-end pipeline test on a synthetic corpus, with documents for each stage to filter out."""

import random

import corpus_pipeline
from rainlane.llm.pieces import decode_pieces
from rainlane.llm.queries import PIECE_MODEL
from rainlane.llm.tokenizing import tokenizer_path
from tests.llm.support import apply_random_edits, generate_random_text, write_corpus
from tests.support import assert_same_rows


def test_each_stage_removes_only_expected_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    clean_texts = {doc_id: generate_random_text(rng, 80) for doc_id in range(20)}
    benchmark_text = generate_random_text(rng, 30)
    unique_line = generate_random_text(rng, 40)
    injected_texts = {
        20: "You stupid idiot, you moron.",
        21: clean_texts[0],
        22: f"{apply_random_edits(rng, clean_texts[1], 2)}\n{unique_line}",
        23: clean_texts[2].replace(" ", " \t "),
        24: f"{generate_random_text(rng, 40)} {apply_random_edits(rng, benchmark_text, 3)}",
        25: None,
        26: "",
    }
    docs = [
        (n, text, "xx", len(text or ""))
        for n, text in (clean_texts | injected_texts).items()
    ]
    corpus = write_corpus(
        tmp_path, documents=[*docs, docs[5]], benchmark=[(1, benchmark_text)]
    )

    stage_outputs = []
    original_stage = corpus_pipeline.stage

    def record_stage(df):
        stage_outputs.append(original_stage(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stage", record_stage)
    encoded_df = corpus_pipeline.run(spark, corpus)

    remaining_ids = {*clean_texts, *injected_texts}
    for stage_df, removed_ids in zip(
        stage_outputs[:4], [{20}, {21}, {23, 26}, {24}], strict=True
    ):
        remaining_ids -= removed_ids
        rows = stage_df.collect()
        assert (
            stage_df.dtypes == spark.read.parquet(f"{corpus}/documents.parquet").dtypes
        )
        assert {row.doc_id for row in rows} == remaining_ids
        assert all(row.n_chars == len(row.text or "") for row in rows)
    decoded_df = decode_pieces(
        encoded_df.filter("round_trip"), tokenizer_path(PIECE_MODEL)
    )
    assert_same_rows(
        decoded_df.select("doc_id", "decoded"),
        (clean_texts | {22: unique_line, 25: ""}).items(),
    )
