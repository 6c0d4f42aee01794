"""Test text statistics against brute force, and both quality models. Edge cases are synthetic."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from rainlane.llm import queries
from rainlane.llm.labels import training_labels
from rainlane.llm.quality_classifier import (
    Shrinkage,
    fit_discriminant,
    score_quality,
    transformed_features,
)
from rainlane.llm.text_statistics import COUNT_COLUMNS, text_statistics
from rainlane.llm.trees import fit_forest
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows
from tests.support import assert_same_rows


def reference_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [x for x in text.split("\n") if re.search(word_pattern, x)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    counts = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
        "n_stutters": sum(a == b for a, b in pairwise(words)),
        "n_letters": sum(map(str.isalpha, text)),
        "n_upper": sum(map(str.isupper, text)),
        "n_digits": sum(map(str.isdigit, text)),
        "n_stops": text.count(".") + text.count("?"),
        "n_exclamations": text.count("!"),
    }
    return [counts[name] for name in COUNT_COLUMNS]


def test_counts_match_brute_force(frame, tiny_dir):
    rng = random.Random(1)
    texts = [
        text for (text,) in read_table_rows(tiny_dir, "documents", "text")
    ] + EDGE_CASE_TEXTS
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "\r\n"], k=n % 90)) for n in range(300)
    ]
    texts += ["a b c d e f g h"] * 3 + ["a " * 8, "a " * 9, "x y z " * 100_000]
    actual = text_statistics(frame("text string", texts).coalesce(2))
    assert_same_rows(actual, [(text, *reference_counts(text or "")) for text in texts])


@pytest.fixture(scope="module")
def wavy():
    rng = np.random.default_rng(0)
    x = rng.uniform(size=(4_000, 3))
    probability = (
        0.5
        + 0.3 * (x[:, 0] - x[:, 1])
        + 0.15 * np.sin(12 * x[:, 0])
        + 0.2 * np.sin(9 * x[:, 2])
    )
    return x, (rng.uniform(size=len(x)) < probability).astype(int)


def test_monotonicity_is_enforced_only_on_constrained_features(wavy):
    def log_odds_deltas(forest, feature):
        grid = np.repeat(wavy[0][:40], 100, axis=0)
        grid[:, feature] = np.tile(np.linspace(0, 1, 100), 40)
        return np.diff(forest.log_odds(grid).reshape(40, 100))

    constrained = fit_forest(*wavy, [1, -1, 0])
    unconstrained = fit_forest(*wavy, [0, 0, 0])
    assert (
        log_odds_deltas(constrained, 0).min() >= -1e-12
        and log_odds_deltas(constrained, 0).max() > 0
    )
    assert (
        log_odds_deltas(constrained, 1).max() <= 1e-12
        and log_odds_deltas(constrained, 1).min() < 0
    )
    assert (
        log_odds_deltas(constrained, 2).min()
        < 0
        < log_odds_deltas(constrained, 2).max()
        and log_odds_deltas(unconstrained, 0).min() < 0
    )


def test_vectorized_scoring_matches_tree_traversal(wavy):
    forest = fit_forest(*wavy, [1, 0, 0])

    def leaf_value(row, node):
        while forest.left[node] != node:
            node = forest.left[node] + (
                row[forest.feature[node]] > forest.threshold[node]
            )
        return forest.value[node]

    rows = wavy[0][:50]
    expected = [
        forest.bias + sum(leaf_value(row, root) for root in forest.roots)
        for row in rows
    ]
    assert forest.log_odds(rows) == pytest.approx(expected)


def test_rules_keep_high_quality_and_reject_low_quality_documents(spark, sample_dir):
    true_labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    verdicts_df = queries.quality_verdicts(spark, sample_dir).withColumn(
        "held", queries.is_held_out()
    )
    is_correct = []
    for row in verdicts_df.collect():
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and row.score >= 0.5)
        if row.held and row.doc_id in true_labels and not row.base_failed:
            is_correct.append(row.kept == true_labels[row.doc_id])
    assert np.mean(is_correct) > 0.97


def test_discriminant_matches_reference_formula(spark, sample_dir):
    stats_df = text_statistics(
        queries.read_corpus_table(spark, sample_dir, "documents")
    )
    labels = training_labels(
        queries.read_corpus_table(spark, sample_dir, "labels"), "quality"
    )
    model = fit_discriminant(stats_df, labels, Shrinkage(pooled=0.3, diagonal=0.6))
    scored_df = score_quality(stats_df, model).withColumn("x", transformed_features())
    rows = scored_df.join(labels, "doc_id").select("x", "label", "score").collect()
    x, y, scores = map(np.array, zip(*rows, strict=True))

    class_covs = [np.cov(x[y == label].T, bias=True) for label in (0, 1)]
    pooled_cov = np.average(class_covs, axis=0, weights=np.bincount(y))
    log_densities = []
    for label in (0, 1):
        covariance = 0.4 * (0.7 * class_covs[label] + 0.3 * pooled_cov) + np.diag(
            0.6 * x.var(axis=0) + 1e-4
        )
        centered = x - x[y == label].mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        log_prior = np.log(np.sum(y == label) + 1)
        log_densities.append(
            log_prior - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
        )
    assert scores == pytest.approx(
        np.exp(log_densities[1] - np.logaddexp(*log_densities)), abs=1e-8
    )


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    true_labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    scored = queries.quality_scores(spark, sample_dir).filter("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    r.predicted == label
                    for r in scored
                    if true_labels.get(r.doc_id) == label
                ]
            )
            > 0.9
        )
