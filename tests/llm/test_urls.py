"""Test URL rules on handwritten cases, and the Markov models against a dict-based reference.

All URLs are synthetic.
"""

import math
import random
import re
import string
from collections import Counter, defaultdict

import pytest
import xxhash

from rainlane.llm.queries import URL_RULES
from rainlane.llm.urls import UrlModelConfig, UrlRule, filter_urls
from tests.support import assert_same_rows, explain_plan


def test_longest_matching_rule_takes_precedence(frame):
    cases = [
        (
            "https://A.Example.COM/en/x?q=/fr/#top",
            "a.example.com",
            "/en/x",
            "example.com/en/",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("x://net/fr/a://b.com/", "net", "/fr/a://b.com/", "net/fr/"),
        ("http://example.com?/en/", "example.com", "", None),
        ("http://É.com:80/\n", "É.com:80", "/\n", None),
        ("http://planet/es/", "planet", "/es/", None),
        ("example.com/en/", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
    ]
    result_df = filter_urls(frame("url string", [case[0] for case in cases]), URL_RULES)
    assert_same_rows(result_df.select("url", "host", "path", "rule"), cases)
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for row in result_df.collect():
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        assert row.verdict == verdict_by_rule.get(row.rule, model_verdict)
    assert not re.search("Python|Pandas|Arrow", explain_plan(result_df))


def extract_ngrams(address, order):
    padded = "^" * order + re.sub("[0-9]", "0", address) + "$"
    return [padded[i : i + order + 1] for i in range(len(address) + 1)]


def fit_witten_bell(addresses, config):
    counts_by_context = defaultdict(Counter)
    for ngram in (
        ngram
        for address in addresses
        for ngram in extract_ngrams(address, config.order)
    ):
        for start in range(len(ngram)):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1

    def probability(ngram):
        estimate = 1 / len(string.ascii_lowercase + "0./_%:@=+-~$")
        for start in reversed(range(len(ngram))):
            counts = counts_by_context[ngram[start:-1]]
            if counts.total() >= config.min_context:
                estimate = (counts[ngram[-1]] + len(counts) * estimate) / (
                    counts.total() + len(counts)
                )
        return estimate

    return probability


def test_models_match_reference_and_classify_unmatched_urls(frame):
    rng, config = random.Random(1), UrlModelConfig()
    topics = {
        "allow": ["garden", "recipe", "museum"],
        "block": ["casino", "jackpot", "pills"],
    }

    def random_address(verdict, domain):
        return f"{'-'.join(rng.choices(topics[verdict], k=2))}.{domain}/{rng.randrange(999)}"

    domains = {"allow": "good", "block": "bad"}
    matched = [
        (random_address(verdict, domains[verdict]), verdict)
        for verdict in [*topics] * 100
    ]
    unmatched = [
        (random_address(verdict, "test"), verdict) for verdict in [*topics] * 20
    ]
    pages = frame(
        "url string, truth string", [(f"http://{a}", v) for a, v in matched + unmatched]
    )
    rows = filter_urls(
        pages, [UrlRule(*rule) for rule in domains.items()], config
    ).collect()

    def is_held_out(address):
        return (
            int.from_bytes(xxhash.xxh64_digest(address.encode(), 42), signed=True) % 5
            == 0
        )

    allow_model, block_model = (
        fit_witten_bell(
            [a for a, v in matched if v == verdict and not is_held_out(a)], config
        )
        for verdict in topics
    )
    assert len(rows) == 240
    for row in rows:
        ngrams = extract_ngrams(row.host + row.path, config.order)
        log_ratio = sum(
            math.log(block_model(ngram) / allow_model(ngram)) for ngram in ngrams
        ) / len(ngrams)
        assert row.log_ratio == pytest.approx(log_ratio, abs=1e-8)
        assert row.verdict == row.truth


def test_empty_rule_set_allows_all_urls(frame):
    result_df = filter_urls(frame("url string", ["http://a.com/" + "x" * 20_000]), [])
    assert_same_rows(
        result_df.select("rule", "verdict", "block_probability"), [(None, "allow", 0.5)]
    )


def test_long_urls_are_scored_without_truncation(frame):
    matched_urls = [
        f"http://{host}/{char * n}" for host, char in ("ax", "bz") for n in range(1, 30)
    ]
    long_urls = ["http://c/" + "q" * 100_000 + suffix * 200_000 for suffix in "xz"]
    rules = [UrlRule("allow", "a"), UrlRule("block", "b")]
    unmatched_df = filter_urls(
        frame("url string", matched_urls + long_urls), rules
    ).where("rule IS NULL")
    actual = unmatched_df.selectExpr("right(url, 1)", "verdict")
    assert_same_rows(actual, [("x", "allow"), ("z", "block")])
