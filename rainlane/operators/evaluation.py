"""Evaluation metrics for predicted probabilities of binary outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainlane.functions.names import column

# Rank risk scores within equal-width buckets so that no single task sorts an entire group.
NUM_RISK_BUCKETS = 1 << 16


def evaluate_risks(
    df: DataFrame, risk_col: str, outcome_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows``, ``outcome_rate``, ``mean_risk``, ``brier`` and exact ``auc`` per group.

    ``auc`` is the fraction of positive-negative pairs in which the positive row has the higher
    risk score, with ties counted as half. It is null unless both classes are present.
    """
    is_positive = column(outcome_col)
    score_counts = df.groupBy(*by, column(risk_col).alias("risk")).agg(
        F.count_if(is_positive).alias("hits"), F.count_if(~is_positive).alias("misses")
    )
    cumulative_negatives = F.sum("misses").over(
        Window.partitionBy(*by, "band").orderBy("risk")
    )
    bucket_stats = (
        score_counts.withColumn("band", F.floor(F.col("risk") * NUM_RISK_BUCKETS))
        .withColumn(
            "wins", F.col("hits") * (cumulative_negatives - F.col("misses") / 2)
        )
        .groupBy(*by, "band")
        .agg(
            *[F.sum(name).alias(name) for name in ("hits", "misses", "wins")],
            F.expr("sum(risk * (hits + misses)) AS risks"),
            F.expr("sum(hits * pow(1 - risk, 2) + misses * pow(risk, 2)) AS errors"),
        )
    )
    lower_bucket_negatives = F.sum("misses").over(
        Window.partitionBy(*by).orderBy("band")
    ) - F.col("misses")
    return (
        bucket_stats.withColumn(
            "wins",
            F.col("wins") + F.col("hits").cast("double") * lower_bucket_negatives,
        )
        .groupBy(*by)
        .agg(
            F.expr("sum(hits + misses) AS n_rows"),
            F.expr("sum(hits) / sum(hits + misses) AS outcome_rate"),
            F.expr("sum(risks) / sum(hits + misses) AS mean_risk"),
            F.expr("sum(errors) / sum(hits + misses) AS brier"),
            F.expr("try_divide(sum(wins), double(sum(hits)) * sum(misses)) AS auc"),
        )
    )
