"""Streaming ingestion and cleaning of incoming files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.operators.cleaning import fit_iqr_fences
from rainlane.operators.pruning import build_range_filter
from rainlane.operators.statistics import Statistics
from rainlane.plans.ingest import SOURCE_COLUMNS, split_malformed_records
from rainlane.plans.traffic import (
    IQR_MULTIPLIER,
    build_impute_and_clip_steps,
    parse_traffic,
)
from rainlane.runtime import (
    cached,
    run_together,
    session_settings,
    create_local_df,
    repartition_small_scan,
)
from rainlane.schemas import (
    LONG,
    TEXT,
    TRAFFIC_MEASURES,
    TRAFFIC_RAW,
    TRAFFIC_SILVER,
    build_schema,
)
from rainlane.sources.deliveries import (
    file_headers,
    read_file_lines,
    parse_file_records,
)
from rainlane.sources.files import read_table
from rainlane.sources.snapshots import SnapshotTable
from rainlane.streaming.feeds import FileSource, StreamSink

OVERLONG_LINES = build_schema(upload_id=LONG, line=TEXT)

# Maximum batch size, in rows, for which the 8-byte row hashes are broadcast.
BROADCAST_HASHES = 2_000_000

# Spark's default file open cost is 4 MB, which would launch a task for every few small files.
_SMALL_FILES = {"spark.sql.files.openCostInBytes": "64k"}

# Lookups read whole Parquet pages (20,000 rows by default), including each file's null-ID page.
_PAGE_ROWS = 2_000


def stream_csv_ingest(
    target: StreamSink, source: FileSource, kind: str = "weather"
) -> DataFrame:
    """Append each CSV file to ``raw`` exactly once; lines with extra fields go to ``quarantine``."""
    spark = target.spark
    columns = SOURCE_COLUMNS[kind]
    raw_table = target.table(
        "raw", build_schema(upload_id=LONG, **dict.fromkeys(columns, TEXT))
    )
    quarantine_table = target.table("quarantine", OVERLONG_LINES)

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        with cached(lines_df), cached(file_headers(lines_df, columns)) as headers_df:
            valid_df, malformed_df = split_malformed_records(
                parse_file_records(lines_df, columns, headers_df), columns
            )
            run_together(
                spark,
                lambda: raw_table.commit(valid_df, batch=batch_id),
                lambda: quarantine_table.commit(malformed_df, batch=batch_id),
            )

    with session_settings(spark, _SMALL_FILES):
        target.follow(
            read_file_lines(source.reader(spark), source.folder), process_batch
        )
    return raw_table.read()


def stream_traffic_cleaning(
    target: StreamSink, source: FileSource, history: str
) -> DataFrame:
    """Clean raw traffic into ``silver``, using statistics fitted once on historical silver data.

    Rows without a parseable timestamp are written to ``quarantine`` unchanged.
    """
    spark = target.spark

    def fit_statistics() -> Statistics:
        history_df = read_table(spark, history, TRAFFIC_SILVER)
        return fit_iqr_fences(history_df, TRAFFIC_MEASURES, IQR_MULTIPLIER)

    stats = target.frozen("statistics", Statistics, fit_statistics)
    silver_table = target.table(
        "silver", TRAFFIC_SILVER, target.period("date_time"), "traffic_id"
    )
    quarantine_table = target.table("quarantine", TRAFFIC_RAW)
    rejected_record = F.when(F.isnull("date_time"), F.col("rejected"))
    cleaning_steps = build_impute_and_clip_steps(stats)

    def process_batch(raw_df: DataFrame, batch_id: int) -> None:
        # Micro-batches run in the stream's own session, so the caller's config is unaffected.
        raw_df.sparkSession.conf.set("parquet.page.row.count.limit", _PAGE_ROWS)
        parsed_df = parse_traffic(
            repartition_small_scan(raw_df).withColumn("rejected", F.struct("*"))
        )
        with cached(parsed_df.withColumn("rejected", rejected_record)) as rows:
            valid_df = stats.apply(
                rows.filter("date_time IS NOT NULL").drop("rejected"), *cleaning_steps
            )
            rejected_df = rows.filter("date_time IS NULL").select("rejected.*")
            # This materializes the cache; otherwise both concurrent writes would parse the batch.
            ranges_df, n_rows = _compute_daily_ranges(valid_df)
            run_together(
                spark,
                lambda: silver_table.commit(
                    _filter_new_rows(valid_df, ranges_df, n_rows, silver_table),
                    batch=batch_id,
                ),
                lambda: quarantine_table.commit(rejected_df, batch=batch_id),
            )

    target.follow(source.parquet(spark, TRAFFIC_RAW), process_batch)
    return silver_table.read()


def _compute_daily_ranges(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return a local DataFrame of daily min/max timestamps and IDs, and the total row count.

    IDs are also grouped by digit count, so that a placeholder such as 0 does not widen a range.
    """
    ranges_df = rows.groupBy(
        F.to_date("date_time"), F.floor(F.log10("traffic_id"))
    ).agg(
        F.expr("min(date_time) AS date_time"),
        F.expr("max(date_time) AS last_time"),
        F.expr("min(traffic_id) AS traffic_id"),
        F.expr("max(traffic_id) AS last_id"),
        F.expr("count(1) AS n_rows"),
    )
    range_rows = ranges_df.collect()
    local_df = create_local_df(
        rows.sparkSession, range_rows, ranges_df.schema
    ).coalesce(1)
    return local_df, sum(row.n_rows for row in range_rows)


def _filter_new_rows(
    rows: DataFrame, ranges_df: DataFrame, n_rows: int, table: SnapshotTable
) -> DataFrame:
    """Return the distinct ``rows`` not already in ``table``, given their ``_compute_daily_ranges``.

    Duplicates share a timestamp and ID, so only the batch's partitions, time ranges and ID ranges
    are scanned. Spark can skip Parquet pages by ID but not by TIMESTAMP_NTZ, which is why the
    table's files are sorted by ID. For small batches, a broadcast semi join on the row hash
    filters the existing rows during the scan, to avoid shuffling them.
    """
    partitions = table.partitions_of(ranges_df)
    if not partitions:
        return rows.distinct()
    time_filter = build_range_filter(ranges_df, "date_time", until="last_time")
    id_filter = build_range_filter(ranges_df, "traffic_id", until="last_id") | F.isnull(
        "traffic_id"
    )
    row_hash = F.xxhash64(*rows.columns).alias("code")
    existing_df = (
        table.read(partitions).filter(id_filter & time_filter).select("*", row_hash)
    )
    if n_rows <= BROADCAST_HASHES:
        existing_df = existing_df.join(
            F.broadcast(rows.select(row_hash)), "code", "semi"
        )
    combined_df = rows.unionByName(existing_df, allowMissingColumns=True)
    match_counts_df = combined_df.groupBy(rows.columns).agg(
        F.count("code").alias("stored")
    )
    return match_counts_df.filter("stored = 0").drop("stored")
