"""Parse uploaded CSV files whose headers vary from file to file.

Spark's CSV source applies one column order to all files and cannot distinguish a short record
from a complete one. Uploaded files may reorder, drop or add columns, so they are parsed into
*records*, one row per line. Each record has its ``upload_id`` and ``file``, the raw ``line``, its
``fields`` before unquoting, an ``overlong`` flag (more fields than the header), and the values of
the requested columns along with their ``positions`` in the header (-1 if absent).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rainlane.functions.names import quoted, sql_text
from rainlane.functions.text import CSV_FIELD_PATTERN, WHITE_SPACE
from rainlane.operators.columns import null_missing_tokens, with_column_no_pushdown
from rainlane.operators.joins import lookup_join
from rainlane.runtime import get_shuffle_partitions
from rainlane.sources.workspace import checkpoint_reliably

# Lines from uploads larger than this are repartitioned so that they can be parsed in parallel.
LARGE_FILE_BYTES = 1 << 20
_LINES_PER_CHUNK = 2_000

# Matches an optional byte order mark and any blank lines before the header.
_PREAMBLE_PATTERN = r"\A\x{FEFF}?+(?:[ \t\r]*+(?:\n|\z))*+"
_NON_BLANK_PATTERN = r"[^ \t\r]"

_FILE_COLUMNS = ("upload_id", "file", "positions")


def parse_upload_records(
    uploads_df: DataFrame,
    columns: Sequence[str] = (),
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Parse records from a table that stores each CSV file in its ``content`` column.

    Small files are parsed in their input partition. Only lines from large files are shuffled.
    """
    lines = _split_upload_lines(uploads_df, columns, large_file_bytes)
    return _parse_records(lines.filter("number > 0"), columns)


def parse_uploads_with_headers(
    uploads_df: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Like ``parse_upload_records``, but also return one ``header`` row per file from the same scan.

    ``header`` is an empty array for an empty file and null for data records. ``overlong`` is null
    for header rows.
    """
    parsed_df = _parse_records(
        _split_upload_lines(uploads_df, columns, LARGE_FILE_BYTES),
        columns,
        keep=["header"],
    )
    return parsed_df.withColumn(
        "overlong", F.expr("IF(header IS NULL, overlong, NULL)")
    )


def read_file_lines(
    reader: DataFrameReader | DataStreamReader, directory: str
) -> DataFrame:
    """Read a directory's files line by line, as a batch or stream. Large files are read in parallel."""
    text_df = reader.options(lineSep="\n", recursiveFileLookup=True).text(directory)
    return text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def file_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the header position and column layout of each file in a ``read_file_lines`` batch.

    ``upload_id`` is parsed from a file name such as ``17.csv`` or a parent directory such as
    ``upload_id=17``, falling back to a hash of the file path.
    """
    id_candidates = (
        F.regexp_extract("file", pattern, 1).try_cast("bigint")
        for pattern in (r"/(-?[0-9]++)\.csv\z", r"/upload_id=(-?[0-9]++)/[^/]++\z")
    )
    first_lines_df = (
        _placed(lines)
        .filter(F.col("line").rlike(_NON_BLANK_PATTERN))
        .groupBy("file")
        .agg(F.min(F.struct("place", "line")).alias("first"))
    )
    headers_df = first_lines_df.select(
        "file",
        F.coalesce(*id_candidates, F.xxhash64("file")).alias("upload_id"),
        F.col("first.place").alias("header_place"),
        _parse_header_names("first.line").alias("header"),
    )
    return _with_column_positions(headers_df, columns).drop("header")


def parse_file_records(
    lines: DataFrame, columns: Sequence[str], headers_df: DataFrame | None = None
) -> DataFrame:
    """Parse a ``read_file_lines`` batch into records. Streaming jobs pass cached ``file_headers``."""
    if headers_df is None:
        headers_df = checkpoint_reliably(file_headers(lines, columns))
    joined_df = lookup_join(_placed(lines), headers_df, ["file"])
    non_blank_df = joined_df.filter(F.col("line").rlike(_NON_BLANK_PATTERN))
    return _parse_records(non_blank_df.filter("place != header_place"), columns)


def explode_cells(parsed_df: DataFrame) -> DataFrame:
    """Explode the output of ``parse_uploads_with_headers`` into one row per field.

    Each row has an ``upload_id`` and a 1-based ``position``. Header fields populate ``column_name``
    and record fields populate ``cell``, which is null for missing values.
    """
    fields_df = parsed_df.selectExpr(
        "upload_id", "header IS NOT NULL AS is_name", "posexplode(nvl(header, fields))"
    )
    cells_df = fields_df.selectExpr(
        "upload_id",
        "pos + 1 AS position",
        "IF(is_name, col, NULL) AS column_name",
        f"IF(is_name, NULL, {_unquote_field('col')}) AS cell",
    )
    return null_missing_tokens(cells_df, ["cell"])


def _split_upload_lines(
    uploads_df: DataFrame, columns: Sequence[str], large_file_bytes: int
) -> DataFrame:
    """Split each upload into a ``header`` row (line ``number`` 0) and its non-blank data lines."""
    content_lines = F.split(F.regexp_replace("content", _PREAMBLE_PATTERN, ""), "\n")
    file_name = (
        F.col("file_name")
        if "file_name" in uploads_df.columns
        else F.lit(None).cast("string")
    )
    files_df = _with_header(
        uploads_df.fillna({"content": ""}).withColumn("file", file_name)
    )
    is_large = F.octet_length("content") > large_file_bytes
    is_header = F.col("number") == 0
    small_df, large_df = (
        _with_column_positions(files_df, columns)
        .filter(size_filter)
        .select(
            *_FILE_COLUMNS,
            "width",
            "header",
            F.posexplode(content_lines).alias("number", "line"),
        )
        .withColumn("header", F.when(is_header, F.col("header")))
        .filter(is_header | F.col("line").rlike(_NON_BLANK_PATTERN))
        for size_filter in (~is_large, is_large)
    )
    chunk_id = F.expr(f"number DIV {_LINES_PER_CHUNK}")
    repartitioned_df = large_df.repartition(
        get_shuffle_partitions(uploads_df.sparkSession), "upload_id", chunk_id
    )
    return small_df.union(repartitioned_df)


def _with_header(uploads_df: DataFrame) -> DataFrame:
    first_line = F.regexp_extract("content", _PREAMBLE_PATTERN + r"([^\n]*+)", 1)
    header_names = F.when(
        F.col("header") != "", _parse_header_names("header")
    ).otherwise(F.array())
    return with_column_no_pushdown(
        uploads_df.withColumn("header", first_line), "header", header_names
    )


def _placed(lines: DataFrame) -> DataFrame:
    return lines.withColumn("place", F.struct("block", F.monotonically_increasing_id()))


def _strip_carriage_return(line: str) -> str:
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def _split_fields(line: str) -> str:
    regex_split_sql = (
        f"regexp_extract_all({line} || ',', {sql_text(CSV_FIELD_PATTERN)}, 1)"
    )
    return f"""IF(contains({line}, '"'), {regex_split_sql}, split({line}, ','))"""


def _unquote_field(field: str) -> str:
    is_quoted = f"""startswith({field}, '"') AND endswith({field}, '"') AND length({field}) > 1"""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"IF({is_quoted}, {unquoted}, {field})"


def _parse_header_names(line: str) -> Column:
    name_sql = f"btrim({_unquote_field('field')}, {sql_text(WHITE_SPACE)})"
    return F.expr(
        f"transform({_split_fields(_strip_carriage_return(line))}, field -> {name_sql})"
    )


def _with_column_positions(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the header's field count (``width``) and the ``positions`` of ``columns`` (-1 if absent)."""
    index_exprs = (
        f"int(array_position(header, {sql_text(name)})) - 1" for name in columns
    )
    positions_sql = f"array({', '.join(index_exprs)}) AS positions"
    return files_df.selectExpr("*", "size(header) AS width", positions_sql)


def _parse_records(
    lines: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    quoted_names = [quoted(name) for name in columns]
    base_columns = [*_FILE_COLUMNS, *keep, "line", "fields", "overlong"]
    stripped_df = lines.withColumn("line", F.expr(_strip_carriage_return("line")))
    records_df = (
        with_column_no_pushdown(stripped_df, "fields", F.expr(_split_fields("line")))
        .withColumn("overlong", F.expr("size(fields) > width"))
        .selectExpr(
            *base_columns,
            *[
                f"get(fields, positions[{i}]) AS {c}"
                for i, c in enumerate(quoted_names)
            ],
        )
        .selectExpr(
            *base_columns,
            *[f"{_unquote_field(name)} AS {name}" for name in quoted_names],
        )
    )
    return null_missing_tokens(records_df, columns)
