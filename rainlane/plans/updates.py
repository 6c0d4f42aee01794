"""Apply late and corrected traffic readings to the stored silver and gold tables.

A reading is versioned by its delivery's ``received_at``, then its ``delivery_id``. The applied
version of each reading is persisted, so updates are idempotent and batches may arrive out of
order. Data files are sorted by id, so lookups for a batch can skip unrelated data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainlane.functions.calendar import round_to_hour, year_month
from rainlane.operators.joins import lookup_join, estimate_size_bytes
from rainlane.operators.pruning import build_range_filter
from rainlane.plans.gold import build_gold, merge_readings
from rainlane.runtime import run_together
from rainlane.schemas import (
    GOLD,
    LONG,
    TEXT,
    TIME,
    TRAFFIC_SILVER,
    TRAFFIC_UPDATES,
    WEATHER_SILVER,
    build_schema,
)
from rainlane.sources.files import read_table
from rainlane.sources.snapshots import SnapshotTable
from rainlane.sources.workspace import stage

VERSION_EXPR = "struct(received_at, delivery_id)"
STORED_SILVER_SCHEMA = build_schema(TRAFFIC_UPDATES, origin=TEXT)
APPLIED_VERSIONS_SCHEMA = build_schema(
    traffic_id=LONG, received_at=TIME, delivery_id=LONG
)

# Number of consecutive ids in each range partition of the applied versions table.
IDS_PER_PARTITION = 1 << 24


def month_partitioned_table(
    spark: SparkSession, path: str, schema: StructType
) -> SnapshotTable:
    """Return a snapshot table of readings, partitioned by the month of ``date_time``."""
    return SnapshotTable(
        spark, path, schema, year_month("date_time"), order="traffic_id"
    )


def id_range_partition(width: int) -> Column:
    """Return a partition expression that buckets ``traffic_id`` into ranges of ``width`` ids."""
    return F.expr(f"traffic_id DIV {int(width)}")


def get_latest_versions(updates: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest row per ``traffic_id``, with extra ``aggregates`` over all its rows.

    Uses an aggregate rather than a window so that frequently updated ids are reduced map-side.
    """
    latest = F.expr(
        f"max_by(struct({', '.join(TRAFFIC_UPDATES.names)}), {VERSION_EXPR}) AS _newest"
    )
    grouped = updates.filter("traffic_id IS NOT NULL").groupBy(
        F.col("traffic_id").alias("_id")
    )
    return (
        grouped.agg(latest, *aggregates).select("_newest.*", "*").drop("_id", "_newest")
    )


class SilverStore:
    """The silver traffic table under ``root``, plus a quarantine for updates with a null id."""

    def __init__(self, spark: SparkSession, root: str):
        self.silver = month_partitioned_table(
            spark, f"{root}/silver", STORED_SILVER_SCHEMA
        )
        self.quarantine = SnapshotTable(spark, f"{root}/quarantine", TRAFFIC_UPDATES)

    def initialise(self, traffic: DataFrame) -> None:
        """Write the initial snapshot if none exists."""
        if not self.silver.version:
            initial_df = traffic.withColumn("origin", F.lit("kept"))
            self.silver.commit(
                self.silver.read().unionByName(initial_df, allowMissingColumns=True)
            )

    def read(self) -> DataFrame:
        """Return the readings with their ``origin``: ``kept``, ``replaced`` or ``inserted``."""
        return self.silver.read().select(*TRAFFIC_SILVER.names, "origin")

    def upsert(self, updates: DataFrame) -> None:
        """Upsert the latest version of each id, rewriting only the affected month partitions."""
        run_together(
            self.silver.spark,
            lambda: self._replace(updates),
            lambda: self._set_aside(updates),
        )

    def _replace(self, updates: DataFrame) -> None:
        latest_df = stage(get_latest_versions(updates))
        batch_ids = _BatchIds(latest_df)
        applied_df = (
            batch_ids.found_in(self.silver.read())
            .groupBy("traffic_id")
            .agg(
                F.expr(f"max({VERSION_EXPR}) AS applied"),
                F.expr("bool_or(origin != 'inserted') AS known"),
                F.collect_set(self.silver.partition).alias("months"),
            )
        )
        upserts_df = stage(
            _filter_newer_versions(latest_df, applied_df).withColumn(
                "origin", F.expr("IF(known, 'replaced', 'inserted')")
            )
        )
        affected_months = F.array_append(
            F.coalesce("months", F.array()), self.silver.partition
        )
        months = [
            row[0]
            for row in upserts_df.select(F.explode(affected_months))
            .distinct()
            .collect()
        ]
        if months:
            unchanged_df = batch_ids.removed_from(self.silver.read(months), upserts_df)
            self.silver.commit(
                unchanged_df.unionByName(upserts_df.select(unchanged_df.columns)),
                months,
            )

    def _set_aside(self, updates: DataFrame) -> None:
        null_id_df = updates.filter("traffic_id IS NULL").distinct()
        new_rejects_df = null_id_df.join(self.quarantine.read(), "delivery_id", "anti")
        if not new_rejects_df.isEmpty():
            self.quarantine.commit(new_rejects_df)


class GoldStore:
    """The gold table under ``root``, plus the applied version of each corrected reading.

    Versions are stored separately because a corrected reading may have no gold row. They are
    committed after gold, so a batch that fails between the two commits can be safely reapplied.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.gold = month_partitioned_table(spark, f"{root}/gold", GOLD)
        self.versions = SnapshotTable(
            spark,
            f"{root}/versions",
            APPLIED_VERSIONS_SCHEMA,
            id_range_partition(IDS_PER_PARTITION),
            "traffic_id",
        )

    def initialise(self, traffic: DataFrame, weather: DataFrame) -> None:
        """Build and write the initial snapshot if none exists."""
        if not self.gold.version:
            self.gold.commit(build_gold(traffic, weather))

    def refresh(self, updates: DataFrame, weather: DataFrame) -> None:
        """Rejoin corrected readings to weather, rewriting only the affected month partitions."""
        batch_ids = _BatchIds(updates)
        history_df = batch_ids.found_in(
            self.versions.read(self.versions.partitions_of(updates))
        )
        applied_df = history_df.groupBy("traffic_id").agg(
            F.expr(f"max({VERSION_EXPR}) AS applied")
        )
        upserts_df = stage(
            _filter_newer_versions(get_latest_versions(updates), applied_df)
        )
        if upserts_df.isEmpty():
            return
        corrected_df = upserts_df.select(TRAFFIC_SILVER.names)
        new_gold_df, stale_months = run_together(
            self.gold.spark,
            lambda: merge_readings(
                corrected_df, _prune_weather_for_batch(corrected_df, weather)
            ),
            lambda: self.gold.partitions_of(
                batch_ids.found_in(self.gold.read(), upserts_df)
            ),
        )
        unchanged_df = batch_ids.removed_from(self.gold.read(stale_months), upserts_df)
        self.gold.commit(unchanged_df.unionByName(new_gold_df), stale_months)
        self.versions.commit(upserts_df)


def run_upsert(
    spark: SparkSession, traffic: str, updates: Sequence[str], output: str
) -> DataFrame:
    """Initialise the silver traffic table on the first run, then upsert each update batch."""
    store = SilverStore(spark, output)
    store.initialise(read_table(spark, traffic, TRAFFIC_SILVER))
    for batch in updates:
        store.upsert(read_table(spark, batch, TRAFFIC_UPDATES))
    return store.read()


def run_gold_refresh(
    spark: SparkSession, traffic: str, weather: str, updates: Sequence[str], output: str
) -> DataFrame:
    """Build gold on the first run, then refresh it incrementally with each traffic update batch."""
    store = GoldStore(spark, output)
    weather_df = read_table(spark, weather, WEATHER_SILVER)
    store.initialise(read_table(spark, traffic, TRAFFIC_SILVER), weather_df)
    for batch in updates:
        store.refresh(read_table(spark, batch, TRAFFIC_UPDATES), weather_df)
    return store.gold.read()


def _filter_newer_versions(latest_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Keep updates whose id has no applied version or an older one."""
    joined_df = latest_df.join(applied_df, "traffic_id", "left")
    return joined_df.filter(f"applied IS NULL OR {VERSION_EXPR} > applied")


def _prune_weather_for_batch(batch: DataFrame, weather: DataFrame) -> DataFrame:
    """Filter weather to the batch's join keys in one scan, so unmatched rows are not shuffled."""
    hour = round_to_hour("date_time").alias("_hour")
    join_keys_df = batch.select("city", hour).distinct()
    matched_df = lookup_join(
        weather.select("*", hour), join_keys_df, join_keys_df.columns, "semi"
    )
    return stage(matched_df.drop("_hour"))


class _BatchIds:
    """A batch's ids, with a size estimate and range filter computed once for all lookups."""

    def __init__(self, batch: DataFrame):
        self._ids = batch.select("traffic_id").dropna()
        self._bytes, self._near = run_together(
            batch.sparkSession,
            lambda: self._ids.select(estimate_size_bytes()).first()[0],
            lambda: build_range_filter(self._ids, "traffic_id"),
        )

    def found_in(
        self, stored_df: DataFrame, subset_df: DataFrame | None = None
    ) -> DataFrame:
        """Semi-join to the batch's ids or ``subset_df``, pushing the id ranges down to the scan."""
        ids_df = (
            self._ids.distinct()
            if subset_df is None
            else subset_df.select("traffic_id")
        )
        return lookup_join(
            stored_df.filter(self._near), ids_df, ["traffic_id"], "semi", self._bytes
        )

    def removed_from(self, stored_df: DataFrame, subset_df: DataFrame) -> DataFrame:
        """Return the stored rows whose ids are not in ``subset_df``."""
        return lookup_join(
            stored_df,
            subset_df.select("traffic_id"),
            ["traffic_id"],
            "anti",
            self._bytes,
        )
