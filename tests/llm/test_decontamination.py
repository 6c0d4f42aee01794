"""Check that the q-gram filter finds every match a full alignment does. Passages are synthetic."""

import random
import re

import numpy as np
import pytest

from rainlane.llm import decontamination, queries
from rainlane.llm.decontamination import (
    ContaminationConfig,
    PassageIndex,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_random_text,
    read_table_rows,
)


def normalize_text(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def fewest_edits(pattern, text):
    """Return the unbanded edit distance from the pattern to the closest substring of the text."""
    chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (chars != char)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def find_leaks_brute_force(items, text, config):
    edits_by_item = {}
    for item_id, item in items:
        item = normalize_text(item)
        length = min(len(item), config.passage_chars)
        starts = [
            *range(0, len(item) - length, config.passage_step),
            len(item) - length,
        ]
        edits = min(
            fewest_edits(item[i : i + length], normalize_text(text)) for i in starts
        )
        if length >= config.min_chars and edits <= config.budget(length):
            edits_by_item[item_id] = edits
    return edits_by_item


@pytest.mark.parametrize("hits_at_once", [500_000, 300])
def test_filtered_banded_search_matches_full_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(2)
    config = ContaminationConfig()
    items = list(
        enumerate(
            [
                *(generate_random_text(rng, n) for n in (2, 6, 9, 14, 30)),
                "ab ab ba " * 12,
            ]
        )
    )
    texts = [
        f"{generate_random_text(rng, rng.choice([0, 9]))} {apply_random_edits(rng, item, rng.randint(0, len(item) // 6))} "
        f"{generate_random_text(rng, rng.choice([0, 9]))}".strip()
        for _, item in items * 20
    ]
    expected = [find_leaks_brute_force(items, text, config) for text in texts]
    assert 30 < sum(map(bool, expected)) < 100
    for leaks, expected_edits in zip(
        PassageIndex(items, config).search(texts), expected, strict=True
    ):
        by_edits_desc = sorted(leaks, key=lambda leak: -leak["edits"])
        assert {
            leak["item_id"]: leak["edits"] for leak in by_edits_desc
        } == expected_edits


def test_passage_split_across_texts_does_not_match():
    item = generate_random_text(random.Random(3), 12)
    assert PassageIndex([(1, item)], ContaminationConfig()).search(
        [item[:35], item[35:]]
    ) == [[], []]


@pytest.mark.parametrize("block_chars", [1_000_000, 200])
def test_span_offsets_refer_to_original_text(frame, block_chars):
    rng = random.Random(4)
    first = generate_random_text(rng, 30)
    second = generate_random_text(rng, 30)
    filler = generate_random_text(rng, 120_000)
    reformatted = first.upper().replace(" ", "!!\n ")
    texts = [f"🙂 ...  {reformatted}?", f"{second} {filler} {second}", *EDGE_CASE_TEXTS]
    docs = frame(DOCS_SCHEMA, [*enumerate(texts), (0, texts[0])])
    items = [(7, first), (7, first), (None, second), (8, None), (9, ""), (10, "a")]
    benchmark = frame("item_id int, text string", items)
    actual = (
        find_contamination(docs, benchmark, block_chars=block_chars)
        .select("doc_id", "leaks")
        .collect()
    )

    end = len(texts[1])
    assert len(actual) == len(texts) + 1
    assert {row.doc_id: row.leaks for row in actual if row.leaks != []} == {
        0: [(7, 7 + len(reformatted), 7, 0)],
        1: [(0, len(second), None, 0), (end - len(second), end, None, 0)],
    }
    assert drop_contaminated(docs, benchmark).count() == len(EDGE_CASE_TEXTS)


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    items = [
        normalize_text(text)
        for (text,) in read_table_rows(sample_dir, "benchmark", "text")
    ]
    docs = {
        i: normalize_text(text)
        for i, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    actual = queries.benchmark_leaks(spark, sample_dir).filter("contaminated").collect()
    expected = {
        doc_id for doc_id, text in docs.items() if any(item in text for item in items)
    }
    assert expected and {row.doc_id for row in actual} == expected
