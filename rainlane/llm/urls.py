"""URL filtering with allow/block rules and character n-gram models, in pure Spark SQL.

URLs that match a rule are used to train two variable-order Markov models, one for allowed and one
for blocked URLs. Character probabilities interpolate contexts of every length with Witten-Bell
smoothing, and rare contexts are pruned so that the model backs off to a shorter one. The
per-character log-likelihood ratio is calibrated on a holdout set of rule-matched URLs, then used
to classify the URLs that match no rule.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainlane.functions.names import column
from rainlane.llm.frames import (
    materialize_with_stats,
    probability,
    with_struct_fields,
    with_lookup,
)
from rainlane.sources.workspace import stage

ALLOW, BLOCK = "allow", "block"

# The model alphabet is lowercase letters, 0 for any digit, this punctuation, and ~ for anything
# else. ^ pads the start of a URL and $ marks its end.
_PUNCTUATION = "./_%:@=+-"
_N_SYMBOLS = len(string.ascii_lowercase + "0" + _PUNCTUATION + "~$")

# Log ratios are summed as integer multiples of this value, so sums do not depend on row order.
_RESOLUTION = 1e-9


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModelConfig:
    """Training and classification settings for the character n-gram models.

    Contexts have up to ``order`` characters and need at least ``min_context`` occurrences. One in
    ``calibration_share`` rule-matched URLs is held out for calibration. A URL that matches no rule
    is blocked if its calibrated block probability exceeds ``block_above``.
    """

    order: int = 4
    min_context: int = 3
    calibration_share: int = 5
    block_above: float = 0.5


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    config: UrlModelConfig = UrlModelConfig(),
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability``.

    The longest matching rule sets the verdict, and block rules win ties. If no rule matches,
    ``rule`` is null and the models set the verdict. A null URL, or one without ``://``, has an
    empty host and path. If the rule-matched URLs do not include both verdicts, or the models cannot
    separate them, every probability falls back to their smoothed block rate (0.5 if no URL matches
    a rule). Long URLs are scored without truncation.
    """
    labelled = with_struct_fields(pages, _parse_url(column(url)))
    labelled = with_struct_fields(labelled, _match_rule(rules))
    address = F.concat("host", "path")
    is_holdout = F.pmod(F.xxhash64(address), F.lit(config.calibration_share)) == 0
    counts = [
        F.count_if((F.col("verdict") == verdict) & in_split).alias(prefix + verdict)
        for prefix, in_split in (("", ~is_holdout), ("held_", is_holdout))
        for verdict in (ALLOW, BLOCK)
    ]
    address_counts = stage(
        labelled.groupBy(_normalize_address(address).alias("spelling")).agg(*counts)
    )

    ngrams = (
        address_counts.withColumn("key", _address_hash(F.col("spelling")))
        .withColumn("gram", F.explode(_char_ngrams(F.col("spelling"), config.order)))
        .drop("spelling")
    )
    ngram_counts = stage(ngrams.groupBy("gram").agg(*_sum_columns(ALLOW, BLOCK)))
    scores = materialize_with_stats(
        materialize_with_stats(_compute_log_ratios(ngram_counts, config))
        .onto(ngrams.drop(ALLOW, BLOCK), ["gram"])
        .groupBy("key", "held_allow", "held_block")
        .agg((F.sum("ticks") / F.count("*") * _RESOLUTION).alias("value"))
    )
    slope, intercept = _fit_calibration(scores.rows, address_counts)

    def classify(log_ratio: Column) -> Column:
        block_probability = probability(slope * log_ratio + intercept)
        model_verdict = F.when(block_probability > config.block_above, BLOCK).otherwise(
            ALLOW
        )
        return F.struct(
            F.coalesce("verdict", model_verdict).alias("verdict"),
            log_ratio.alias("log_ratio"),
            block_probability.alias("block_probability"),
        )

    return with_lookup(
        labelled,
        _address_hash(_normalize_address(address)),
        scores.select("key", "value"),
        classify,
    )


def _parse_url(url: Column) -> Column:
    """Extract the ``host`` after the first ``://``, with A-Z lowercased, and the ``path``."""
    text = F.coalesce(url, F.lit(""))
    host, path = (
        F.regexp_extract(text, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return F.struct(_ascii_lower(host).alias("host"), path.alias("path"))


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the highest-priority matching ``rule`` and its ``verdict``, or nulls."""
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {sorted(unknown)}")
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    rule_array = F.lit([list(rule) for rule in ranked]).cast("array<array<string>>")

    def matches_url(rule: Column) -> Column:
        url_host, rule_host = (
            F.concat(F.lit("."), name) for name in ("host", _ascii_lower(rule[1]))
        )
        return url_host.endswith(rule_host) & F.col("path").startswith(rule[2])

    best_rule = F.get(F.filter(rule_array, matches_url), 0)
    return F.struct(
        F.concat(best_rule[1], best_rule[2]).alias("rule"),
        best_rule[0].alias("verdict"),
    )


def _normalize_address(address: Column) -> Column:
    """Map an address to the reduced model alphabet, which bounds the number of distinct n-grams."""
    normalized = F.regexp_replace(_ascii_lower(address), "[0-9]", "0")
    return F.regexp_replace(normalized, f"[^a-z0{_PUNCTUATION}]", "~")


def _address_hash(address: Column) -> Column:
    """Hash a normalized address to a fixed-size join key.

    N-gram rows carry this key instead of the address, which keeps the cost linear in URL length.
    """
    return F.unhex(F.md5(address))


def _char_ngrams(address: Column, order: int) -> Column:
    """Return all n-grams of ``order + 1`` characters, after adding start and end markers."""
    padded = F.concat(F.lit("^" * order), address, F.lit("$"))
    return F.regexp_extract_all(padded, F.lit(f"(?=(.{{{order + 1}}}))"), 1)


def _compute_log_ratios(ngram_counts: DataFrame, config: UrlModelConfig) -> DataFrame:
    """Compute the block/allow log-likelihood ratio of the last character of each ``gram``.

    The ratio is returned in ``ticks``, as an integer multiple of ``_RESOLUTION``.
    """
    suffixes = ngram_counts.selectExpr(
        "*",
        f"explode(transform(sequence(1, {config.order + 1}), n -> right(gram, n))) AS suffix",
    )
    # Each context has at most one suffix per symbol, which bounds the window partition size.
    context_window = Window.partitionBy(F.expr("left(suffix, length(suffix) - 1)"))
    context_stats = (
        F.struct(
            F.col(verdict).alias("hits"),
            F.sum(verdict).over(context_window).alias("seen"),
            F.count_if(F.col(verdict) > 0).over(context_window).alias("variety"),
        ).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    )
    counts = (
        suffixes.groupBy("suffix")
        .agg(*_sum_columns(ALLOW, BLOCK))
        .select("suffix", *context_stats)
    )

    def probability_sql(verdict: str) -> str:
        interpolated = (
            "(level.hits + level.variety * shorter) / (level.seen + level.variety)"
        )
        step = (
            f"IF(level.seen >= {max(config.min_context, 1)}, {interpolated}, shorter)"
        )
        return f"aggregate(levels.{verdict}, double(1) / {_N_SYMBOLS}, (shorter, level) -> {step})"

    scaled_log_ratio = F.round(
        F.expr(f"ln({probability_sql(BLOCK)} / {probability_sql(ALLOW)})") / _RESOLUTION
    )
    return (
        materialize_with_stats(counts)
        .onto(suffixes.select("gram", "suffix"), ["suffix"])
        .groupBy("gram")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(F.length("suffix"), ALLOW, BLOCK))
            ).alias("levels")
        )
        .select("gram", scaled_log_ratio.cast("bigint").alias("ticks"))
    )


def _fit_calibration(
    scores: DataFrame, address_counts: DataFrame
) -> tuple[float, float]:
    """Fit the slope and intercept that map a log ratio to the log odds of being blocked.

    Assumes the holdout scores of each verdict are normally distributed with a shared variance.
    """
    allowed, blocked = address_counts.selectExpr(
        *(f"1 + coalesce(sum({v} + held_{v}), 0)" for v in (ALLOW, BLOCK))
    ).first()
    prior = math.log(blocked / allowed)
    n_allow, sum_allow, n_block, sum_block, sum_squares = scores.selectExpr(
        *(f"sum(held_{v} * {term})" for v in (ALLOW, BLOCK) for term in ("1", "value")),
        "sum((held_allow + held_block) * value * value)",
    ).first()
    if not n_allow or not n_block:
        return 0.0, prior
    mean_allow = sum_allow / n_allow
    mean_block = sum_block / n_block
    # A pseudo-observation midway between the class means keeps small-sample variance above 0.
    scatter = (
        max(sum_squares - mean_allow * sum_allow - mean_block * sum_block, 0)
        + (mean_block - mean_allow) ** 2 / 4
    )
    slope = (
        (mean_block - mean_allow) * (n_allow + n_block) / scatter
        if mean_block > mean_allow
        else 0.0
    )
    return slope, prior - slope * (mean_allow + mean_block) / 2


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
