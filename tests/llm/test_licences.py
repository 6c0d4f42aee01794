"""Check the licence scan against a brute-force phrase search. All test texts are synthetic."""

import re

import pytest

from rainlane.llm import queries
from rainlane.llm.licence_templates import BASE_PHRASES, NOTICES, LicenceTemplate
from rainlane.llm.licences import scan_licences
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    read_table_rows,
    write_corpus,
)
from tests.support import assert_same_rows, explain_plan, collect_rows

LICENCE_PHRASE_TEXTS = [
    "CC BY-NC",
    "cc by nc cc by nc, cc cc by by nc; Under_The.MIT\nLICENSE apache license version 2.0",
    "under the mit licenses, apache license version 20, cc\xa0by nc, écc by nc, by nc cc",
    "filler " * 30_000 + "cc by nc " * 500,
]


def reference_licence_stats(doc_id, text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = [
        (i, template.label)
        for template in BASE_PHRASES
        for phrase in [template.text.encode().split()]
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [i for i, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, ",".join(labels)


def test_base_phrase_matches_and_positions_agree_with_brute_force(
    spark, tiny_dir, tmp_path
):
    docs = read_table_rows(tiny_dir, "documents", "doc_id", "text")
    docs += [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, *LICENCE_PHRASE_TEXTS, LICENCE_PHRASE_TEXTS[1]]
    ]
    result_df = queries.licence_scan(spark, write_corpus(tmp_path, documents=docs))
    rows = collect_rows(result_df)
    assert_same_rows(
        [row[:6] for row in rows], [reference_licence_stats(*doc) for doc in docs]
    )
    for *_, base_labels, labels, score in rows:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 < score <= 1 if labels else score == 0
    assert not re.search("Python|Pandas|Arrow", explain_plan(result_df))


def test_reworded_notices_match_only_if_key_phrases_are_present(frame):
    notices = {template.name: template.text for template in NOTICES}
    texts = [
        "Intro. " + notices["MIT grant"],
        notices["MIT grant"].replace("any person", "any kind and careful reader"),
        notices["MIT grant"].replace("without restriction", "with strict limits"),
        notices["GPL 3 header"].replace("This program", "Gadget"),
        " ".join(reversed(notices["BSD grant"].split())),
    ]
    matches = dict(
        scan_licences(frame(DOCS_SCHEMA, list(enumerate(texts))))
        .drop("n_words")
        .collect()
    )
    assert matches[0] == [(1, "mit", "MIT grant", 1.0)]
    assert [match.label for match in matches[1]] == ["mit"] and 0.9 < matches[1][
        0
    ].score < 1
    assert [match.label for match in matches[3]] == ["gpl-3"]
    assert matches[2] == matches[4] == []


def test_rejects_template_missing_its_key_phrase(frame):
    with pytest.raises(ValueError, match="lacks its key phrase"):
        scan_licences(
            frame(DOCS_SCHEMA, []),
            [LicenceTemplate("own", "own", "some words", ("other",))],
        )
