"""Clean the raw traffic feed into the silver table.

The raw strings are parsed once and staged. Medians, quartiles and the mode of ``area`` are then
fitted on the typed columns and applied in one projection. Deduplication runs last, so duplicate
rows contribute to every statistic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainlane.functions.numeric import null_out_of_range, double_to_bigint
from rainlane.functions.text import map_values, title_case, trim_to_null
from rainlane.functions.timestamps import VALID_YEARS
from rainlane.operators import cleaning
from rainlane.operators.columns import null_missing_tokens, unpivot_with_stats
from rainlane.operators.profiling import value_frequencies
from rainlane.operators.statistics import Statistics
from rainlane.operators.validation import require_columns
from rainlane.runtime import (
    JVM_CASE_MAPPING_CONF,
    run_together,
    session_settings,
    repartition_small_scan,
)
from rainlane.schemas import (
    NUMBER,
    TRAFFIC_MEASURES,
    TRAFFIC_RAW,
    TRAFFIC_SILVER,
    override_types,
)
from rainlane.sources.csv_tables import write_csv
from rainlane.sources.files import read_table, write_parquet
from rainlane.sources.workspace import checkpoint_reliably, stage

# Raw congestion levels recognised by the legacy rules, which omit "Medium" and "High".
LEGACY_CONGESTION_LEVEL_MAP = {
    "low": "Low",
    "Low": "Low",
    "LOW": "Low",
    "medium": "Medium",
    "med": "Medium",
    "MID": "Medium",
    "high": "High",
    "HIGH": "High",
    "hi": "High",
}
CONGESTION_LEVEL_MAP = {
    **LEGACY_CONGESTION_LEVEL_MAP,
    "Medium": "Medium",
    "High": "High",
}

# Accident counts are excluded: they are mostly 0, so IQR clipping would zero out every accident.
CLIPPED_MEASURES = ("vehicle_count", "avg_speed_kmh", "visibility_m")
IQR_MULTIPLIER = 3.0


@dataclass(frozen=True)
class TrafficRules:
    """Rules for parsing and cleaning raw traffic data.

    Attributes:
        day_first: Whether ``03/04/2024`` is 3 April rather than 4 March.
        years: Inclusive range of valid timestamp years.
        fill_times: Whether to impute missing timestamps with the median instead of dropping the rows.
        city: City name to set on every row, or ``None`` to keep the source value.
        levels: Mapping from raw to canonical congestion levels; unmapped values become ``Unknown``.
        missing_road: Default value for a missing road condition.
        fill_ids: Whether to store IDs as doubles and impute nulls with the median, like a measure.
    """

    day_first: bool = True
    years: tuple[int, int] = VALID_YEARS
    fill_times: bool = True
    city: str | None = None
    levels: Mapping[str, str] = field(default_factory=CONGESTION_LEVEL_MAP.copy)
    missing_road: str = "Unknown"
    fill_ids: bool = False

    @property
    def schema(self) -> StructType:
        """The schema of the silver table under these rules."""
        return (
            override_types(TRAFFIC_SILVER, traffic_id=NUMBER)
            if self.fill_ids
            else TRAFFIC_SILVER
        )

    def level(self, col: Column | str) -> Column:
        """Map a raw congestion level to its canonical value."""
        return map_values(col, self.levels, "Unknown")

    def road(self, col: Column | str) -> Column:
        """Convert a raw road condition to title case, defaulting to ``missing_road``."""
        return F.coalesce(title_case(col), F.lit(self.missing_road))


DEFAULT_RULES = TrafficRules()

# Backward-compatible rules for consumers of the single-city silver format, including its quirks.
LEGACY_RULES = TrafficRules(
    day_first=False,
    city="London",
    levels=LEGACY_CONGESTION_LEVEL_MAP,
    missing_road="Nan",
    fill_ids=True,
)


def read_raw_feed(
    spark: SparkSession, source: str, schema: StructType, output: str
) -> DataFrame:
    """Read a raw feed from Parquet or CSV, quarantining malformed CSV records under ``output``."""
    feed_df = read_table(spark, source, schema, output)
    require_columns(feed_df, source, schema.names)
    return feed_df.selectExpr(
        *[f"CAST({f.name} AS {f.dataType.simpleString()})" for f in schema]
    )


def parse_traffic(raw_df: DataFrame, rules: TrafficRules = DEFAULT_RULES) -> DataFrame:
    """Apply row-level cleaning: cast types, normalise categories and set negative speeds to null."""
    timestamped_df = cleaning.parse_time_column(
        null_missing_tokens(raw_df, ["city", "area", "road_condition"]),
        "date_time",
        day_first=rules.day_first,
        years=rules.years,
    )
    return cleaning.coerce_to_double(
        timestamped_df, ["traffic_id", *TRAFFIC_MEASURES]
    ).withColumns(
        {
            "traffic_id": (
                F.col("traffic_id")
                if rules.fill_ids
                else double_to_bigint("traffic_id")
            ),
            "city": F.lit(rules.city) if rules.city else trim_to_null("city"),
            "avg_speed_kmh": null_out_of_range("avg_speed_kmh", low=0),
            "congestion_level": rules.level("congestion_level"),
            "road_condition": rules.road("road_condition"),
        }
    )


def fit_medians_and_bounds(
    parsed_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> Statistics:
    """Fit each column's median and, for clipped measures, the IQR fences after median imputation."""
    stats = cleaning.fit_iqr_fences(
        parsed_df, columns, IQR_MULTIPLIER, by, median_filled=True
    )
    is_clipped = F.col("column_name").isin(*CLIPPED_MEASURES)
    fence_cols = {
        name: F.when(is_clipped, F.col(name)) for name in ("lower_fence", "upper_fence")
    }
    return Statistics(stats.table.withColumns(fence_cols).drop("q1", "q3"), columns, by)


def build_impute_and_clip_steps(stats: Statistics) -> list[dict[str, Column]]:
    """Build ``Statistics.apply`` steps that impute null measures and then clip outliers."""
    return [
        {name: cleaning.fill_with_median(name, stats) for name in TRAFFIC_MEASURES},
        {name: cleaning.clip_to_fences(name, stats) for name in CLIPPED_MEASURES},
    ]


def clean_traffic(
    raw_df: DataFrame, rules: TrafficRules = DEFAULT_RULES, by: Sequence[str] = ()
) -> tuple[DataFrame, Statistics]:
    """Clean raw traffic and return the silver rows and the statistics fitted per ``by`` group."""
    spark = raw_df.sparkSession
    with session_settings(spark, JVM_CASE_MAPPING_CONF):
        parsed_df = stage(parse_traffic(raw_df, rules))
    if not rules.fill_times:
        parsed_df = parsed_df.dropna(subset=["date_time"])

    timestamp_cols = ["date_time"] if rules.fill_times else []
    id_cols = ["traffic_id"] if rules.fill_ids else []
    medians, modes = run_together(
        spark,
        lambda: fit_medians_and_bounds(
            parsed_df, [*TRAFFIC_MEASURES, *timestamp_cols, *id_cols], by
        ),
        lambda: cleaning.fit_modes(parsed_df, ["area"], by),
    )
    stats = medians.combined_with(modes)
    imputations = {
        "area": cleaning.fill_with_mode("area", stats),
        **{
            name: cleaning.fill_with_median_timestamp(name, stats)
            for name in timestamp_cols
        },
        **{name: cleaning.fill_with_median(name, stats) for name in id_cols},
    }
    return (
        cleaning.dedupe(
            stats.apply(parsed_df, imputations, *build_impute_and_clip_steps(stats))
        ),
        stats,
    )


def category_spellings(
    raw_df: DataFrame, rules: TrafficRules = DEFAULT_RULES
) -> DataFrame:
    """Return each raw congestion level and road condition with its row count and cleaned value."""
    counts_df = value_frequencies(
        null_missing_tokens(raw_df), ["congestion_level", "road_condition"]
    )
    is_congestion_level = F.col("column_name") == "congestion_level"
    cleaned_value = F.when(is_congestion_level, rules.level("value")).otherwise(
        rules.road("value")
    )
    with session_settings(raw_df.sparkSession, JVM_CASE_MAPPING_CONF):
        return checkpoint_reliably(counts_df.withColumn("cleaned", cleaned_value))


def run_traffic_cleaning(
    spark: SparkSession,
    source: str,
    output: str,
    rules: TrafficRules = DEFAULT_RULES,
    by_city: bool = False,
    csv: bool = False,
) -> DataFrame:
    """Clean a raw traffic feed and write ``silver``, ``statistics`` and optionally ``silver_csv``."""
    raw_df = repartition_small_scan(read_raw_feed(spark, source, TRAFFIC_RAW, output))
    cleaned_df, stats = clean_traffic(raw_df, rules, ["city"] if by_city else [])
    silver_df, _ = run_together(
        spark,
        lambda: write_parquet(cleaned_df.to(rules.schema), f"{output}/silver"),
        lambda: stats.save(f"{output}/statistics"),
    )
    if csv:
        write_csv(silver_df, f"{output}/silver_csv")
    return silver_df


def run_cleaning_report(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Report what cleaning would change in each measure and save the fitted ``statistics``."""
    raw_df = repartition_small_scan(
        read_raw_feed(spark, source, TRAFFIC_RAW, output).select(TRAFFIC_MEASURES)
    )
    numeric_df = stage(cleaning.coerce_to_double(raw_df, TRAFFIC_MEASURES))
    valid_df = numeric_df.withColumn(
        "avg_speed_kmh", null_out_of_range("avg_speed_kmh", low=0)
    )
    stats = fit_medians_and_bounds(valid_df, TRAFFIC_MEASURES)
    stats.save(f"{output}/statistics")

    is_negative_speed = "(column_name = 'avg_speed_kmh' AND value < 0)"
    change_counts_df = (
        unpivot_with_stats(numeric_df, TRAFFIC_MEASURES, stats.table)
        .groupBy("column_name")
        .agg(
            F.expr(f"count_if({is_negative_speed}) AS negatives_nulled"),
            F.expr(
                f"count_if(value < lower_fence AND NOT {is_negative_speed}) AS raised"
            ),
            F.expr("count_if(value > upper_fence) AS lowered"),
        )
    )
    return (
        stats.table.join(change_counts_df, "column_name", "left")
        .fillna(0, ["negatives_nulled", "raised", "lowered"])
        .selectExpr(
            "column_name",
            "n_missing - negatives_nulled AS not_numbers",
            "negatives_nulled",
            "median",
            "lower_fence",
            "upper_fence",
            "raised",
            "lowered",
        )
    )
