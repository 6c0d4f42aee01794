"""Test every operator on empty tables, edge-case rows and column name collisions.

All rows are synthetic.
"""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from rainlane.llm import queries
from rainlane.llm.decontamination import find_contamination
from rainlane.llm.lexicon import Lexicon
from rainlane.llm.licences import scan_licences
from rainlane.llm.line_dedup import dedupe_lines
from rainlane.llm.pieces import encode_pieces
from rainlane.llm.quality_classifier import fit_discriminant, score_quality
from rainlane.llm.quality_rules import apply_quality_rules, fit_quality_trees
from rainlane.llm.simhash import drop_near_duplicates
from rainlane.llm.text_statistics import text_statistics
from rainlane.llm.token_store import read_tokens, write_tokens
from rainlane.llm.tokenizing import tokenizer_path
from rainlane.llm.toxicity import ToxicityModel, score_toxicity
from rainlane.llm.urls import filter_urls
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_random_text,
    write_corpus,
)

QUERIES = [
    queries.licence_scan,
    queries.url_verdicts,
    queries.benchmark_leaks,
    queries.toxicity_scores,
    queries.token_round_trip,
    queries.deduplicated_lines,
    queries.sampled_pieces,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.near_duplicate_groups,
]

# Column names the operators use internally, plus names that need escaping in SQL.
INTERNAL_COLUMN_NAMES = [
    "key",
    "row",
    "value",
    "line",
    "label",
    "component",
    "words",
    "_salt",
    "a.b",
    "x`y",
]
OUTPUT_COLUMN_NAMES = [
    "score",
    "hits",
    "leaks",
    "host",
    "verdict",
    "n_lines",
    "n_words",
    "piece_ids",
]


def run_queries(spark, corpus):
    with ThreadPoolExecutor(4) as pool:
        return list(pool.map(lambda query: query(spark, corpus).toArrow(), QUERIES))


def test_empty_tables_return_empty_results(spark, tmp_path):
    assert [table.num_rows for table in run_queries(spark, write_corpus(tmp_path))] == [
        0
    ] * 10


def test_each_edge_case_row_produces_one_valid_result(spark, tmp_path):
    long_text = generate_random_text(random.Random(1), 60_000)
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (None, None),
        (None, "x"),
        (5, "a"),
        (5, "tie"),
    ]
    labels = [(n, n % 2, n % 2) for n in range(9)] + [
        (None, 1, 1),
        (1, None, None),
        (1, 0, 0),
    ]
    corpus = write_corpus(
        tmp_path, documents=docs, labels=labels, benchmark=docs[:15], pages=docs
    )
    for table in run_queries(spark, corpus):
        assert sorted(map(str, table[0].to_pylist())) == sorted(
            str(doc[0]) for doc in docs
        )
        for row in table.to_pylist():
            assert 0 <= row.get("score", 0) <= 1
            assert row.get("verdict", "allow") in ("allow", "block")
            assert row.get("round_trip", True)


@pytest.fixture
def crowded(frame):
    docs = frame(DOCS_SCHEMA, [(1, "http://a.com/ one"), (2, "two")])
    extra_columns = {
        name: F.lit("mine") for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    }
    return docs.withColumns({**extra_columns, "tags": F.create_map(F.lit(1), F.lit(2))})


def test_extra_columns_pass_through_despite_name_collisions(crowded, frame):
    labels = frame("doc_id bigint, label int", [(1, 0), (2, 1)])
    stats_df = text_statistics(crowded)
    operators = [
        lambda: filter_urls(crowded, queries.URL_RULES, url="text"),
        lambda: find_contamination(crowded, frame("item_id int, text string", [])),
        lambda: score_toxicity(crowded, ToxicityModel(Lexicon([]))),
        lambda: dedupe_lines(crowded),
        lambda: encode_pieces(crowded, tokenizer_path(queries.PIECE_MODEL)),
        lambda: apply_quality_rules(stats_df, fit_quality_trees(stats_df, labels)),
        lambda: score_quality(stats_df, fit_discriminant(stats_df, labels)),
        lambda: drop_near_duplicates(crowded),
    ]
    with ThreadPoolExecutor(4) as pool:
        for table in pool.map(lambda operator: operator().toArrow(), operators):
            assert table.column_names[: len(crowded.columns)] == crowded.columns
            assert len(set(table.column_names)) == table.num_columns
            assert all(
                table[name].to_pylist() == ["mine"] * 2
                for name in INTERNAL_COLUMN_NAMES
            )


def test_operators_with_fixed_output_schema_ignore_extra_columns(
    spark, crowded, tmp_path
):
    assert sorted(scan_licences(crowded).collect()) == [(1, 4, []), (2, 1, [])]
    write_tokens(
        crowded, str(tmp_path), tokenizer_path(queries.BYTE_PAIR_MODEL), end_id=2
    )
    assert read_tokens(spark, str(tmp_path)).count() == 2
