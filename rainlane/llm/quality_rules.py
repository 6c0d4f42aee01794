"""Filter documents using fixed thresholds and boosted trees over their text statistics.

Both functions take a DataFrame with the ``text_statistics`` columns.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.functions.names import column
from rainlane.llm.arrays import sigmoid
from rainlane.llm.labels import sample_labelled_rows
from rainlane.llm.text_statistics import FEATURE_EXPRESSIONS
from rainlane.llm.trees import BoostingConfig, Forest, fit_forest
from rainlane.llm.workers import prepare_workers

# Increasing a feature can only lower (-1) or only raise (1) the score, regardless of the labels.
MONOTONE_CONSTRAINTS = {
    "symbols": -1,
    "exclamations": -1,
    "capitals": -1,
    "duplicate_lines": -1,
    "repeats": -1,
    "stutters": -1,
    "letters": 1,
}


@dataclass(frozen=True)
class QualityFilterConfig:
    """Fixed thresholds, the minimum score to keep a document, and tree training settings.

    The trees are trained on at most ``max_rows`` labelled rows.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = 0.5
    max_rows: int = 50_000
    directions: Mapping[str, int] = field(default_factory=MONOTONE_CONSTRAINTS.copy)
    boosting: BoostingConfig = BoostingConfig()


def fit_quality_trees(
    statistics: DataFrame,
    labels: DataFrame,
    config: QualityFilterConfig = QualityFilterConfig(),
    id_column: str = "doc_id",
) -> Forest:
    """Fit trees on ``(doc_id, label)`` rows, where 1 is good. Without labels, scores are 0.5."""
    if unknown := config.directions.keys() - FEATURE_EXPRESSIONS.keys():
        raise ValueError(f"No such features: {sorted(unknown)}")
    features = [F.expr(sql).alias(name) for name, sql in FEATURE_EXPRESSIONS.items()]
    features_df = statistics.select(column(id_column).alias("doc_id"), *features)
    sample = sample_labelled_rows(features_df, labels, config.max_rows)
    sample = sample.orderBy(*sample.columns).limit(config.max_rows).toArrow()
    values = np.column_stack([sample[name].to_numpy() for name in FEATURE_EXPRESSIONS])
    constraints = [config.directions.get(name, 0) for name in FEATURE_EXPRESSIONS]
    return fit_forest(values, sample["label"].to_numpy(), constraints, config.boosting)


def apply_quality_rules(
    statistics: DataFrame,
    forest: Forest,
    config: QualityFilterConfig = QualityFilterConfig(),
) -> DataFrame:
    """Add the ``base_failed``, ``score`` and ``kept`` columns.

    Documents that are too short or too repetitive, including null or empty texts, fail the base
    checks and are rejected regardless of score. The rest are kept if the trees score them at least
    ``min_score``.
    """
    prepare_workers(statistics.sparkSession)

    @F.arrow_udf("double")
    def score_trees(features: pa.Array) -> pa.Array:
        values = (
            features.flatten()
            .to_numpy()
            .reshape(len(features), len(FEATURE_EXPRESSIONS))
        )
        return pa.array(sigmoid(forest.log_odds(values)))

    is_repetitive = 100 * F.col("n_repeat_words") > config.max_repeat_percent * F.col(
        "n_words"
    )
    quality_columns = {
        "base_failed": (F.col("n_words") < config.min_words) | is_repetitive,
        "score": score_trees(F.array(*map(F.expr, FEATURE_EXPRESSIONS.values()))),
    }
    should_keep = ~F.col("base_failed") & (F.col("score") >= config.min_score)
    return statistics.withColumns(quality_columns).withColumn("kept", should_keep)
