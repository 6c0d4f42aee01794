"""Outcome rates per scenario, where scenarios and outcomes are named row-level conditions."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.functions.names import column, quoted, sql_text
from rainlane.operators.quantiles import approximate_quantiles, exact_quantiles
from rainlane.operators.statistics import Statistics

Conditions = Mapping[str, Column]

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


class Percentiles(Statistics):
    """Fitted percentiles (``p10``, ``p90`` and so on) for use as thresholds in row conditions."""

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        percentiles: Iterable[int],
        by: Sequence[str] = (),
    ) -> Self:
        """Compute exact, linearly interpolated percentiles of the finite values."""
        return cls(
            exact_quantiles(
                df, columns, _percentiles_to_probabilities(percentiles), by
            ),
            columns,
            by,
        )

    @classmethod
    def estimate(
        cls, df: DataFrame, columns: Sequence[str], percentiles: Iterable[int]
    ) -> Self:
        """Approximate percentiles in a single pass, with a small, bounded rank error."""
        return cls(
            approximate_quantiles(
                df, columns, _percentiles_to_probabilities(percentiles)
            ),
            columns,
        )

    def above(self, column_name: str, percentile: int) -> Column:
        """Return whether the column is strictly above the given percentile."""
        return column(column_name) > self.of(column_name, f"p{percentile}")

    def below(self, column_name: str, percentile: int) -> Column:
        """Return whether the column is strictly below the given percentile."""
        return column(column_name) < self.of(column_name, f"p{percentile}")


@dataclass(frozen=True)
class Study:
    """A DataFrame with its scenario and outcome conditions. Null conditions count as false."""

    rows: DataFrame
    scenarios: Conditions
    outcomes: Conditions

    def only(self, outcome: str) -> "Study":
        """Return a copy of the study restricted to one outcome."""
        return Study(self.rows, self.scenarios, {outcome: self.outcomes[outcome]})

    @property
    def scenario_flags(self) -> list[str]:
        """Scenario column names in ``flags``, numbered because scenario names are arbitrary text."""
        return [f"scenario_{index}" for index in range(len(self.scenarios))]

    @property
    def outcome_flags(self) -> list[str]:
        """Outcome column names in ``flags``."""
        return [f"outcome_{index}" for index in range(len(self.outcomes))]

    def flags(self, keep_columns: Sequence[str] = ()) -> DataFrame:
        """Select ``keep_columns``, followed by a non-null boolean per scenario and outcome."""
        flag_columns = self.scenario_flags + self.outcome_flags
        conditions = [*self.scenarios.values(), *self.outcomes.values()]
        flags_df = self.rows.select(*keep_columns, *conditions).toDF(
            *keep_columns, *flag_columns
        )
        return flags_df.selectExpr(
            *keep_columns, *[f"{name} <=> true AS {name}" for name in flag_columns]
        )


def label_scenarios(df: DataFrame, scenarios: Conditions) -> DataFrame:
    """Explode each row into one row per matching ``scenario``, in a single scan."""
    labels = F.array(
        *[F.when(condition, name) for name, condition in scenarios.items()]
    )
    return df.withColumn("scenario", F.explode(labels)).filter("scenario IS NOT NULL")


def scenario_counts(
    study: Study, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return ``n_rows`` and the ``<outcome>_rows`` counts per group and ``scenario``.

    Scenarios with no matching rows are included. ``weight`` names a column of frequency
    weights, giving the number of rows that each row represents.
    """
    flags_df = study.flags([*by, weight] if weight else by)
    scenario_sums = [
        f"sum(IF({flag}, {weight or 1}, 0)) AS {flag}_rows"
        for flag in study.scenario_flags
    ]
    partial_counts = flags_df.groupBy(*by, *study.outcome_flags).agg(
        *map(F.expr, scenario_sums)
    )

    conditions = {
        "n": "true",
        **dict(zip(study.outcomes, study.outcome_flags, strict=True)),
    }
    scenario_structs = []
    for name, flag in zip(study.scenarios, study.scenario_flags, strict=True):
        count_exprs = [
            f"coalesce(sum(IF({condition}, {flag}_rows, 0)), 0) AS {quoted(label + '_rows')}"
            for label, condition in conditions.items()
        ]
        scenario_structs.append(
            f"struct({sql_text(name)} AS scenario, {', '.join(count_exprs)})"
        )
    nested_df = partial_counts.groupBy(*by).agg(
        F.expr(f"array({', '.join(scenario_structs)}) AS _counts")
    )
    return nested_df.selectExpr(*by, "inline_outer(_counts)")


def outcome_rate_columns(outcomes: Iterable[str]) -> list[Column]:
    """Build ``<outcome>_rate`` columns over ``scenario_counts`` output; null if ``n_rows`` is 0."""
    return [
        F.expr(
            f"try_divide({quoted(name + '_rows')}, n_rows) AS {quoted(name + '_rate')}"
        )
        for name in outcomes
    ]


def scenario_rates(study: Study, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` and the rate of each outcome per group and ``scenario``."""
    counts = scenario_counts(study, by)
    return counts.select(
        *by, "scenario", "n_rows", *outcome_rate_columns(study.outcomes)
    )


def scenario_rates_with_subtotals(
    study: Study, by: Sequence[str], total_label: str = "All"
) -> DataFrame:
    """Return outcome rates for a cube over the string columns ``by``.

    Subtotals are labelled ``total_label``. Combinations with no matching rows are omitted.
    """
    counts = scenario_counts(study, by).filter("n_rows > 0")
    for name in by:
        counts = counts.withColumn(name, F.explode(F.array(name, F.lit(total_label))))
    count_columns = [name for name in counts.columns if name not in ("scenario", *by)]
    totals = counts.groupBy("scenario", *by).agg(
        *[F.sum(column(c)).alias(c) for c in count_columns]
    )
    return totals.select(
        "scenario", *by, "n_rows", *outcome_rate_columns(study.outcomes)
    )


def unpivot_outcomes(counts: DataFrame, outcomes: Iterable[str]) -> DataFrame:
    """Unpivot ``counts`` to one row per outcome, adding ``outcome`` and ``hits`` columns."""
    pairs = [f"{sql_text(name)}, {quoted(name + '_rows')}" for name in outcomes]
    return counts.selectExpr(
        "*", f"stack({len(pairs)}, {', '.join(pairs)}) AS (outcome, hits)"
    )


def relative_risk(study: Study) -> DataFrame:
    """Compute each outcome's risk ratio for rows inside versus outside each scenario.

    The 95% confidence interval uses the standard log method (Katz et al., 1978).
    """
    all_rows_label = "(any row)"
    study_with_total = Study(
        study.rows, {**study.scenarios, all_rows_label: F.lit(True)}, study.outcomes
    )
    counts = (
        unpivot_outcomes(scenario_counts(study_with_total), study.outcomes)
        .selectExpr(
            "scenario",
            "outcome",
            "n_rows AS n_in",
            "hits AS hits_in",
            "max(n_rows) OVER (PARTITION BY outcome) - n_rows AS n_out",
            "max(hits) OVER (PARTITION BY outcome) - hits AS hits_out",
        )
        .filter(F.col("scenario") != all_rows_label)
    )
    ratio = "IF(n_in > 0 AND hits_out > 0, (hits_in / n_in) / (hits_out / n_out), NULL)"
    variance = "(1 / hits_in - 1 / n_in) + (1 / hits_out - 1 / n_out)"
    margin = f"IF(hits_in > 0 AND hits_out > 0, {Z_95}D * sqrt({variance}), NULL)"
    return counts.selectExpr(
        "*",
        f"{ratio} AS risk_ratio",
        f"{ratio} * exp(-{margin}) AS ci_low",
        f"{ratio} * exp({margin}) AS ci_high",
    )


def _percentiles_to_probabilities(percentiles: Iterable[int]) -> dict[str, float]:
    return {f"p{percentile}": percentile / 100 for percentile in percentiles}
