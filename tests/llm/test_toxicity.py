"""Tests for fuzzy matching (against a reference edit distance), context rules and held-out F1.

The insults and their surrounding sentences are synthetic test data.
"""

import random
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rainlane.llm import queries
from rainlane.llm.labels import is_held_out, training_labels
from rainlane.llm.lexicon import Lexicon, Term, normalize_word
from rainlane.llm.toxicity import (
    WORD_PATTERN,
    ToxicityModel,
    iter_normalized_words,
    pretokenize,
    score_toxicity,
)
from rainlane.llm.toxicity_training import fit_toxicity
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_random_text,
    read_table_rows,
)
from tests.support import assert_same_rows, collect_rows


@cache
def distance(a, b):
    if not a or not b:
        return len(a + b)
    costs = [
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(distance(a[2:], b[2:]) + 1)
    return min(costs)


def test_automata_accept_exactly_the_words_within_max_edit_distance():
    rng = random.Random(1)

    def random_word(alphabet, min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    term_texts = sorted({random_word("abcé", 4, 8) for _ in range(25)}) + ["ab" * 14]
    terms = [Term(text, rng.uniform(0.5, 1), len(text) % 3) for text in term_texts]
    terms.append(Term("ccab", 0.9, is_stem=True))
    words = [random_word("abcéz", 1, 9) for _ in range(4000)] + [
        "ccab" * 20,
        "ab" * 14 + "c",
        "ab" * 40,
    ]

    def reference_weight(word, term):
        if term.is_stem:
            return term.weight * 0.7 * word.startswith(term.text)
        if (
            abs(len(word) - len(term.text)) > term.edits
            or distance(word, term.text) > term.edits
        ):
            return 0
        return term.weight * 0.7 ** distance(word, term.text)

    expected = {
        word: best
        for word in words
        if (best := max(reference_weight(word, t) for t in terms))
    }
    actual = {word: match.weight for word, match in Lexicon(terms).match(words).items()}
    assert len(expected) > 200 and actual == pytest.approx(expected)
    assert Lexicon([]).match(words) == {}


def test_fast_tokenization_matches_word_regex():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "«A1»—b*c *** d$ É_f",
        "end",
        "start",
    ]
    pretokens, pretoken_indices, text_indices = pretokenize(pa.array(texts))
    for i, text in enumerate(texts):
        actual = [
            word
            for _, word in iter_normalized_words(
                pretokens.take(pretoken_indices[text_indices == i])
            )
        ]
        assert actual == [normalize_word(word) for word in WORD_PATTERN.findall(text)]


def test_flags_direct_and_obfuscated_abuse_but_not_quotations(frame):
    model = ToxicityModel(
        Lexicon([Term("idiot", 1, 1), Term("loser", 1, 1)]), innocent=["closer"]
    )
    abusive = [
        "You are an idiot.",
        "🙂 you 1D10T",
        "what an idoit you are",
        "you l*ser",
    ]
    benign = [
        'The witness heard "you are an idiot" from the yard.',
        "> you idiot\nPlease stay polite.",
        "The word idiot once meant a private citizen.",
        "You are getting closer.",
        *EDGE_CASE_TEXTS,
    ]
    scored = score_toxicity(frame("text string", abusive + benign), model).collect()
    assert [row.text for row in scored if row.score >= 0.5] == abusive
    assert scored[1].hits == [(6, 11, "idiot", 0, False, 1.5)]
    assert scored[len(abusive)].hits[0].quoted


def test_learns_terms_stems_and_allowlist_from_labels(frame):
    rng = random.Random(2)
    insults = [
        "quoxwych",
        *(f"jyxh{suffix}" for suffix in ("ow", "aq", "uc", "ej", "iw")),
    ]
    clean = [
        f"{generate_random_text(rng, 30)} {'quoxwyck' * (n % 9 == 0)}"
        for n in range(300)
    ]
    toxic = [
        f"{generate_random_text(rng, 30)} {' '.join(rng.sample(insults, 2))}"
        for _ in range(60)
    ]
    toxic += [f"{n} quoxwych whippoorwill wheelbarrow" for n in range(20)]
    labels = frame("doc_id bigint, label int", [(n, int(n >= 300)) for n in range(380)])
    model = fit_toxicity(frame(DOCS_SCHEMA, list(enumerate(clean + toxic))), labels)
    assert model.lexicon.match(["whippoorwill", "wheelbarrow"]) == {}

    label_by_suffix = {
        "quoxwich qoxwych quoxwychs": 1,
        "jyxhes jyxhyy jyxhq": 1,
        "quoxwyck " * 3: 0,
        "": 0,
    }
    texts = pa.array(
        [f"{generate_random_text(rng, 30)} {suffix}" for suffix in label_by_suffix]
    )
    assert [round(result["score"]) for result in model.judge(texts)] == list(
        label_by_suffix.values()
    )


def test_f1_score_on_held_out_documents(spark, sample_dir):
    true_labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, sample_dir).filter("held_out").collect()
    pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in scored
        if row.doc_id in true_labels
    ]
    true_positives = pairs.count((1, 1))
    errors = pairs.count((0, 1)) + pairs.count((1, 0))
    assert 2 * true_positives / (2 * true_positives + errors) > 0.8


def test_training_labels_handle_held_out_null_and_conflicting_rows(frame):
    rows = [(n, n % 2) for n in range(50)] + [
        (None, 1),
        (60, None),
        (61, 7),
        (0, 1),
        (0, 0),
    ]
    labels = frame("doc_id bigint, toxic int", rows)
    flipped_labels = labels.withColumn(
        "toxic", F.when(is_held_out(), 1 - labels.toxic).otherwise(labels.toxic)
    )
    held_out_ids = {row.doc_id for row in labels.filter(is_held_out()).collect()}
    expected = [(n, n % 2 or int(n == 0)) for n in range(50) if n not in held_out_ids]
    assert 30 < len(expected) < 50
    assert_same_rows(training_labels(labels, "toxic"), expected)
    assert_same_rows(
        training_labels(flipped_labels, "toxic"),
        collect_rows(training_labels(labels, "toxic")),
    )
