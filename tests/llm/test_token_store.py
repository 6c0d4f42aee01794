"""Round-trip tests for the rANS coder and token store. Some blocks are deliberately corrupted."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rainlane.llm import queries
from rainlane.llm.memo import ArrowCache
from rainlane.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from rainlane.llm.token_store import read_tokens, write_tokens
from rainlane.llm.tokenizing import TextEncoder, tokenizer_path
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_random_text,
    read_table_rows,
)
from tests.support import assert_same_rows


def reference_token_ids(texts, model=queries.BYTE_PAIR_MODEL):
    tokenizer = Tokenizer.from_file(tokenizer_path(model))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def make_skewed_ids(size):
    ids = np.minimum(np.random.default_rng(size).zipf(1.3, size), 60_000)
    return ids, FrequencyTable.from_counts(np.bincount(ids, minlength=1))


@pytest.mark.parametrize("size", [0, 1, 2, 15, 16, 17, 1_000, 16 * 1024 + 1, 100_003])
def test_decodes_arbitrary_block_ranges(size):
    ids, table = make_skewed_ids(size)
    block = encode_block(ids, table, segment_steps=16)
    for start, stop in [
        (0, size),
        (size // 2, size),
        (size // 3, size // 2),
        (size, size),
    ]:
        assert np.array_equal(decode_block(block, table, start, stop), ids[start:stop])


def test_compressed_size_is_near_entropy_bound():
    ids, table = make_skewed_ids(1_000_000)
    probs = np.unique(ids, return_counts=True)[1] / len(ids)
    assert 8 * len(encode_block(ids, table)) < 1.04 * len(ids) * -(
        probs @ np.log2(probs)
    )


def test_detects_corruption_and_frequency_table_mismatch():
    ids, table = make_skewed_ids(5_000)
    block = encode_block(ids, table)
    for corrupted in (
        block[:-9],
        block[:900] + bytes([block[900] ^ 1]) + block[901:],
        b"",
    ):
        with pytest.raises(CorruptBlockError, match="checksum"):
            decode_block(corrupted, table)
    with pytest.raises(CorruptBlockError, match="another frequency table"):
        decode_block(block, make_skewed_ids(9)[1])
    with pytest.raises(ValueError, match="lacks an id"):
        encode_block(np.array([0]), table)


@pytest.mark.parametrize("model", [queries.BYTE_PAIR_MODEL, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(model):
    rng = random.Random(1)
    encoder = TextEncoder(tokenizer_path(model))
    fragments = [
        *"ab sté'1.,!\n\t\r\xa0\x85\x1c\u2003\u3000霧",
        "  ",
        "'ll",
        "<|endoftext|>",
    ]
    for _ in range(2):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1_000)
        ]
        texts += [text or "" for text in EDGE_CASE_TEXTS]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, model)


def test_full_cache_evicts_least_recently_used_keys():
    cache = ArrowCache(pa.large_binary(), max_bytes=3)
    misses = []

    def record_misses(keys):
        misses.extend(keys.to_pylist())
        return keys

    for keys in ([b"a", b"b"], [b"c", b"a", b"d"], [b"a", b"b", b"c"]):
        assert (
            cache.lookup(pa.array(keys, pa.large_binary()), record_misses).to_pylist()
            == keys
        )
    assert misses == [b"a", b"b", b"c", b"d", b"b"]


def test_store_orders_edge_case_rows_and_supports_range_reads(spark, frame, tmp_path):
    rng, store_path = random.Random(2), str(tmp_path)
    docs = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_random_text(rng, 30_000),
                *(generate_random_text(rng, 20) for _ in range(99)),
            ],
            -5,
        )
    ]
    docs += [docs[-1], (None, "no id"), (None, "no id")]
    shuffled_df = frame(DOCS_SCHEMA, rng.sample(docs, len(docs)))
    model = queries.BYTE_PAIR_MODEL
    write_tokens(
        shuffled_df, store_path, tokenizer_path(model), end_id=70_000, block_bytes=500
    )

    expected, offset = [], 0
    for (doc_id, _), ids in zip(
        docs, reference_token_ids([text for _, text in docs]), strict=True
    ):
        expected.append(
            (doc_id, offset, len(ids) + 1, np.array([*ids, 70_000], "<u4").tobytes())
        )
        offset += len(ids) + 1
    assert_same_rows(read_tokens(spark, store_path), expected)
    assert_same_rows(read_tokens(spark, store_path, (20, 41)), expected[25:47])
    with pytest.raises(FileExistsError):
        write_tokens(shuffled_df, store_path, tokenizer_path(model), end_id=2)


def test_sample_documents_round_trip_with_matching_checksums(spark, tiny_dir):
    docs = sorted(read_table_rows(tiny_dir, "documents", "doc_id", "text"))
    expected = []
    offset = 0
    for (doc_id, _), ids in zip(
        docs, reference_token_ids([text for _, text in docs]), strict=True
    ):
        expected.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        offset += len(ids) + 1
    assert_same_rows(queries.token_round_trip(spark, tiny_dir), expected)
