"""Read and write CSV tables whose files all have the same header.

Every cell is read as a string and cast individually, so column types never depend on row order.
Malformed records that cannot be mapped to the header's columns are never returned as valid rows.
"""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

from rainlane.functions.names import column, quoted, sql_text
from rainlane.functions.numeric import parse_bigint, parse_double
from rainlane.functions.text import (
    CSV_FIELD_PATTERN,
    MISSING_TOKENS,
    WHITE_SPACE,
    trim_text,
)
from rainlane.operators.validation import InvalidInputError
from rainlane.schemas import TEXT, build_schema
from rainlane.sources.filesystem import exists, write_bytes, write_report
from rainlane.sources.workspace import stage

log = logging.getLogger(__name__)

# Set to true if externally produced CSV files contain line breaks inside quoted fields.
MULTILINE_CONF_KEY = "spark.rainlane.csv.multiline"

# Use RFC 4180 quoting, and preserve whitespace and microsecond precision.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Output directories get this marker file because their cells may contain line breaks. Multiline
# files are not splittable, so the number of rows per file is capped.
_MULTILINE_MARKER = "_multiline"
_ROWS_PER_FILE = 1_000_000

_LINE = "_csv_line"
_REASON = "_csv_reason"
_FILE = "_csv_file"
_MISFITS = "_csv_misfits"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV directory at ``path``. Lossless, except that empty strings read back as null."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        emptyValue="",
        timestampNTZFormat=_TIME_FORMAT,
        maxRecordsPerFile=_ROWS_PER_FILE,
    ).csv(path)
    write_bytes(df.sparkSession, f"{path}/{_MULTILINE_MARKER}", b"")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Lazily read CSV files with trimmed column names, failing on any malformed record or cast error.

    Columns are matched to ``schema`` by name, in any order; unmatched columns remain strings. In
    typed columns, missing-value tokens such as ``N/A`` become null, and ``7.0`` is accepted as the
    integer 7. Short records are padded with nulls.

    Large files are read in parallel unless multiline mode is enabled. If ``multiline`` is None, the
    mode is enabled when ``MULTILINE_CONF_KEY`` is true or the files were written by ``write_csv``.
    """
    records_df, column_names = _parse_records(spark, path, schema, multiline)
    cast_error = F.concat(F.get(_MISFITS, 0), F.lit(" does not fit its type"))
    error_message = F.coalesce(F.concat(_REASON, F.lit(" record")), cast_error)
    raise_expr = F.raise_error(F.concat(F.lit(f"{path}: "), error_message))
    validated_df = records_df.filter(
        F.when(error_message.isNull(), True).otherwise(raise_expr)
    )
    return validated_df.select(*map(column, column_names))


def load_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Like ``read_csv``, but stage the parsed data as Parquet and optionally quarantine bad records.

    Records with too many fields or an unclosed quote are written to ``<quarantine_path>/records``,
    cells that fail to cast become null, and ``<quarantine_path>/report.json`` counts both. If the
    input has no errors, the quarantine directory is only reset if it already exists. Without a
    ``quarantine_path``, any error raises ``InvalidInputError``.
    """
    records_df, column_names = _parse_records(spark, path, schema, multiline=None)
    is_valid = F.isnull(_REASON)
    observation = Observation()
    staged_df = stage(
        records_df.observe(
            observation,
            F.count_if(is_valid).alias("kept_records"),
            F.count_if(~is_valid).alias("rejected_records"),
            F.sum(F.when(is_valid, F.size(_MISFITS))).alias("unreadable_cells"),
        )
    )
    report = {name: count or 0 for name, count in observation.get.items()}
    has_errors = report["rejected_records"] or report["unreadable_cells"]
    if has_errors:
        error_template = (
            "{rejected_records} broken records and {unreadable_cells} unreadable cells"
        )
        if quarantine_path is None:
            raise InvalidInputError(f"{path} has {error_template.format(**report)}")
        log.warning(
            "%s has %s; see %s", path, error_template.format(**report), quarantine_path
        )
    if quarantine_path and (has_errors or exists(spark, quarantine_path)):
        rejected_df = staged_df.filter(~is_valid).select(_FILE, _REASON, _LINE)
        rejected_df.toDF("file", "reason", "line").write.parquet(
            f"{quarantine_path}/records", "overwrite"
        )
        write_report(spark, quarantine_path, {"source": path, **report})
    return staged_df.filter(is_valid).select(*map(column, column_names))


def _parse_records(
    spark: SparkSession, path: str, schema: StructType | None, multiline: bool | None
) -> tuple[DataFrame, list[str]]:
    """Parse CSV files and return the typed records and the trimmed column names.

    Each record includes its source file, any rejection reason and the columns that failed to cast.
    """
    if multiline is None:
        multiline_configured = (
            spark.conf.get(MULTILINE_CONF_KEY, "false").lower() == "true"
        )
        multiline = multiline_configured or exists(spark, f"{path}/{_MULTILINE_MARKER}")
    options = {**_CSV_OPTIONS, "multiLine": multiline}
    header = spark.read.options(**options).csv(path).columns
    column_names = [name.strip(WHITE_SPACE) for name in header]
    raw_df = (
        spark.read.options(
            **options, enforceSchema=False, columnNameOfCorruptRecord=_LINE
        )
        .schema(build_schema(**dict.fromkeys([*header, _LINE], TEXT)))
        .csv(path)
        .select("*", "_metadata.file_path")
        .toDF(*column_names, _LINE, _FILE)
    )

    # Spark populates the corrupt record column for records with too few or too many fields, but
    # only if all columns are parsed. This expression cannot be constant-folded, which prevents
    # column pruning.
    column_count_sql = f"size(reverse(array({', '.join(map(quoted, column_names))})))"
    reason_sql = f"""CASE
        WHEN regexp_count({_LINE} || ',', {sql_text(CSV_FIELD_PATTERN)}) > {column_count_sql} THEN 'overlong'
        WHEN regexp_count({_LINE}, '"') % 2 = 1 THEN 'half-quoted' END"""
    dtypes = {
        f.name: f.dataType
        for f in schema or ()
        if f.name in column_names and f.dataType != TEXT
    }
    populated_columns = [F.when(_has_value(column(name)), name) for name in dtypes]
    typed_df = raw_df.withColumns(
        {
            **{name: _cast_cell(column(name), dtype) for name, dtype in dtypes.items()},
            _REASON: F.expr(reason_sql),
            _MISFITS: F.array(*populated_columns).cast("array<string>"),
        }
    )
    failed_casts = [
        F.when(column(name).isNull(), F.col(_MISFITS)[i])
        for i, name in enumerate(dtypes)
    ]
    return (
        typed_df.withColumn(
            _MISFITS, F.array_compact(F.array(*failed_casts).cast("array<string>"))
        ),
        column_names,
    )


def _has_value(cell: Column) -> Column:
    return ~trim_text(cell).isin(*MISSING_TOKENS)


def _cast_cell(cell: Column, dtype: DataType) -> Column:
    """Cast a string cell to ``dtype``, or null on failure. Spark's NaN and infinity literals are valid."""
    if isinstance(dtype, IntegralType):
        return parse_bigint(cell).try_cast(dtype)
    if isinstance(dtype, FractionalType):
        is_non_finite = cell.isin("NaN", "Infinity", "-Infinity", "inf", "-inf")
        return F.when(
            is_non_finite | parse_double(cell).isNotNull(),
            trim_text(cell).try_cast(dtype),
        )
    return trim_text(cell).try_cast(dtype)
