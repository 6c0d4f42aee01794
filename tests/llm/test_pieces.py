"""Test subword sampling against exhaustive enumeration, and round trips of synthetic texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from rainlane.llm.lattice import PieceModel
from rainlane.llm.pieces import decode_pieces, encode_pieces
from rainlane.llm.queries import PIECE_MODEL
from rainlane.llm.tokenizing import tokenizer_path
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_random_text
from tests.support import assert_binomial_count


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(path)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def enumerate_segmentations(text, processor):
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if piece_id := processor.piece_to_id(text[:length]):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(text[length:], processor)
            )


@pytest.mark.parametrize(
    ("text", "alpha"), [("other", 0.0), ("été  to", 0.15), ("nation", 0.5)]
)
def test_samples_follow_exact_distribution(model, library, text, alpha):
    n_samples = 20_000
    weights = {
        ids: math.exp(alpha * model.log_probability[list(ids)].sum())
        for ids in enumerate_segmentations(f" {text}".replace(" ", "▁"), library)
    }
    sampled = model.sample(pa.array([text] * n_samples), np.arange(n_samples), alpha)
    counts = Counter(map(tuple, sampled.to_pylist()))
    total = sum(weights.values())
    assert 3 < len(counts) and counts.keys() <= weights.keys()
    for ids, weight in weights.items():
        if n_samples * weight / total > 5:
            assert_binomial_count(counts[ids], n_samples, weight / total)


def test_arbitrary_text_round_trips_through_both_decoders(model, library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab  ▁\n\té霧𝔘🙂\x00", k=rng.randrange(25)))
        for _ in range(500)
    ]
    texts += [text or "" for text in EDGE_CASE_TEXTS] + [" " * 70, "a" * 3_000]
    ids = model.sample(pa.array(texts), np.arange(len(texts)), 0.3)
    assert model.decode(ids) == texts
    assert [library.decode(piece_ids) for piece_ids in ids.to_pylist()] == texts


def test_sampling_depends_only_on_seed_key_and_text(frame, path):
    rng = random.Random(2)
    text = generate_random_text(rng, 200)
    docs = [
        (1, text),
        (2, text),
        (None, text),
        (3, generate_random_text(rng, 200_000)),
        *enumerate(EDGE_CASE_TEXTS, 4),
    ]

    def encode_and_verify(rows, n_partitions, seed):
        encoded_df = encode_pieces(
            frame(DOCS_SCHEMA, rows).repartition(n_partitions), path, seed=seed
        )
        decoded_rows = decode_pieces(encoded_df, path).toArrow().to_pylist()
        assert all(row["decoded"] == (row["text"] or "") for row in decoded_rows)
        return {row["doc_id"]: row["piece_ids"] for row in decoded_rows}

    baseline = encode_and_verify(docs, 1, seed=1)
    assert baseline == encode_and_verify(docs[::-1], 3, seed=1)
    assert (
        baseline[1] != baseline[2]
        and baseline[1] != encode_and_verify(docs[:1], 1, seed=2)[1]
    )
    assert baseline[4] == baseline[5] == []


def test_decoding_skips_null_and_control_ids(frame, path, library):
    rows = [([1, *library.encode("fine"), None, 2],), ([],), (None,)]
    decoded_df = decode_pieces(frame("piece_ids array<int>", rows), path)
    assert [row.decoded for row in decoded_df.collect()] == ["fine", "", ""]
