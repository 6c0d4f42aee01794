"""Data profiling for flat tables: null counts, cardinality, duplicates and frequent values.

Unpartitioned windows in this module only rank one row per column or a few example rows.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainlane.functions.names import column, quoted, sql_text
from rainlane.functions.numeric import (
    coerce_numeric,
    compatible_type_mask,
    narrowest_type,
)
from rainlane.functions.text import is_digits, trim_text
from rainlane.operators.cleaning import parse_time_column
from rainlane.operators.columns import null_nans, unpivot_text, summarise_columns
from rainlane.operators.joins import lookup_join
from rainlane.runtime import create_local_df
from rainlane.sources.workspace import checkpoint_reliably

_NUMERIC_TYPE = r"\A(tinyint|smallint|int|bigint|float|double|decimal.*)\z"

# Maximum copies of a row per task; more frequent rows are split across tasks to avoid skew.
COPIES_PER_TASK = 100_000

# The audit broadcasts two numbers per key bucket: at most 32 MiB, regardless of table size.
AUDIT_BUCKETS = 1 << 19


def table_audit(df: DataFrame, key: str | None = None) -> DataFrame:
    """Return one row with the table's shape and its null, duplicate row and duplicate key counts.

    ``key`` defaults to the first column. NaN counts as null, and nulls compare equal.

    Only candidate duplicates are shuffled as full rows. Each row hashes to one bit of a 64-bit
    mask, so a key with as many set bits as rows has no duplicate rows. The remaining keys are
    hashed into a fixed number of buckets, and rows whose bit is set in their bucket's mask are
    compared in full. Hash collisions only add candidates, so all counts are exact.
    """
    normalised_df = null_nans(df)
    key = key or df.columns[0]
    null_count_sql = " + ".join(f"int({quoted(name)} IS NULL)" for name in df.columns)
    row_bit = F.expr(f"shiftleft(1L, {_hash_bucket_sql(df, df.columns, 64)})")
    bucket = F.expr(_hash_bucket_sql(df, [key], AUDIT_BUCKETS))

    key_stats = normalised_df.groupBy(column(key)).agg(
        F.expr("count(1) AS _rows"),
        F.expr(f"sum({null_count_sql}) AS _nulls"),
        F.bit_or(row_bit).alias("_marks"),
    )
    may_have_duplicates = F.bit_count("_marks") < F.col("_rows")
    buckets = checkpoint_reliably(
        key_stats.groupBy(F.when(may_have_duplicates, bucket).alias("_bucket")).agg(
            F.expr("count(1) AS _keys"),
            F.expr("sum(_rows) AS _rows"),
            F.expr("sum(_nulls) AS _nulls"),
            F.expr("bit_or(_marks) AS _marks"),
        )
    )
    is_candidate = (bucket == F.col("_bucket")) & (
        row_bit.bitwiseAND(F.col("_marks")) != 0
    )
    candidates = normalised_df.join(
        F.broadcast(buckets.select("_bucket", "_marks")), is_candidate, "semi"
    )
    duplicate_count = (
        _count_row_occurrences(candidates)
        .selectExpr("coalesce(sum(_copies - 1), 0)")
        .scalar()
    )
    return buckets.select(
        F.expr("coalesce(sum(_rows), 0) AS n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        F.expr("coalesce(sum(_nulls), 0) AS null_cells"),
        duplicate_count.alias("duplicate_rows"),
        F.expr("coalesce(sum(_rows - _keys), 0) AS duplicate_ids"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's null count and percentage, ranked by descending null count."""
    counts = summarise_columns(
        null_nans(df), df.columns, n_rows="count(1)", non_null="count({c})"
    )
    return _with_null_stats(counts)


def column_role_expr(
    name: Column, data_type: Column, roles_by_name: Mapping[str, str]
) -> Column:
    """Look up a column's role by name, else use ``numeric``, ``time`` or ``categorical`` by type."""
    by_name = [
        F.when(name == col_name, role) for col_name, role in roles_by_name.items()
    ]
    by_type = (
        F.when(data_type.rlike(_NUMERIC_TYPE), "numeric")
        .when(data_type.rlike(r"\A(date|timestamp)"), "time")
        .otherwise("categorical")
    )
    return F.coalesce(*by_name, by_type)


def group_columns_by_role(
    df: DataFrame, roles_by_name: Mapping[str, str]
) -> dict[str, list[str]]:
    """Group column names by role, using only the schema. Roles without columns are omitted."""
    role_expr = column_role_expr(
        F.col("column_name"), F.col("data_type"), roles_by_name
    )
    columns_by_role: dict[str, list[str]] = {}
    for name, role in _column_metadata(df).select("column_name", role_expr).collect():
        columns_by_role.setdefault(role, []).append(name)
    return columns_by_role


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's position, type, null and non-null counts, and exact ``n_distinct``.

    Values are unpivoted into one slot per data type, so the width of a shuffled row depends on
    the number of types. Multiple ``count_distinct`` calls would make it as wide as the table.
    """
    types = dict.fromkeys(dtype for _, dtype in df.dtypes)
    stack_args = ", ".join(
        ", ".join(
            [str(position), *[quoted(name) if t == dtype else "NULL" for t in types]]
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    slots = [f"slot_{index}" for index in range(len(types))]
    stacked = null_nans(df).selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (position, {', '.join(slots)})"
    )
    is_not_null = " OR ".join(f"{slot} IS NOT NULL" for slot in slots)
    counts = (
        _count_row_occurrences(stacked)
        .groupBy("position")
        .agg(
            F.expr(f"sum(IF({is_not_null}, _copies, 0)) AS non_null"),
            F.expr(f"sum(IF({is_not_null}, 0, _copies)) AS nulls"),
            F.expr(f"count_if({is_not_null}) AS n_distinct"),
        )
    )
    column_stats = _column_metadata(df).join(counts, "position", "left").fillna(0)
    return column_stats.withColumn("distinct_rank", _rank_columns_by("n_distinct"))


def column_summary(df: DataFrame, roles_by_name: Mapping[str, str]) -> DataFrame:
    """Return each column's data type, dashboard role, null count and cardinality."""
    role = column_role_expr(F.col("column_name"), F.col("data_type"), roles_by_name)
    count_columns = ["non_null", "nulls", "n_distinct", "distinct_rank"]
    return distinct_counts(df).select(
        "column_name", "position", "data_type", role.alias("role"), *count_columns
    )


def approximate_distinct_counts(df: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate each column's cardinality with HyperLogLog (0.6% standard error at 15 bits).

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    sketch = (
        f"hll_sketch_agg(IF({{c}} IS NULL, NULL, xxhash64({{c}})), {precision_bits})"
    )
    return summarise_columns(
        df,
        df.columns,
        non_null="count({c})",
        approx_distinct=f"hll_sketch_estimate({sketch})",
    )


def infer_types(text: DataFrame) -> DataFrame:
    """Cast each column of an all-string table to the narrowest type that fits all its values."""
    grouped = unpivot_text(text, text.columns).groupBy("column_name")
    types = dict(
        grouped.agg(narrowest_type(F.bit_and(compatible_type_mask("value")))).collect()
    )
    casts = {
        name: trim_text(name).cast(dtype)
        for name, dtype in types.items()
        if dtype != "string"
    }
    return text.withColumns(casts)


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` per ``column_name`` and string ``value``, including null."""
    unpivoted = unpivot_text(df, columns)
    return unpivoted.groupBy("column_name", "value").agg(F.expr("count(1) AS n_rows"))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of each column, including null."""
    return unpivot_text(df, columns).distinct()


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each value's ``n_rows`` and its ``share`` of all rows, including null.

    Every row is counted once per column, so the total row count is derived from the counts.
    """
    counts = value_frequencies(df, columns)
    total = counts.selectExpr(f"sum(n_rows) DIV {len(columns)}").scalar()
    return counts.withColumn("share", F.col("n_rows") / total)


def top_values(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Return each column's ``k`` most frequent non-null values, with ties in ascending order."""
    counts = value_frequencies(df, columns).filter("value IS NOT NULL")
    ranked = top_k_per_group(
        counts, ["column_name"], [F.desc("n_rows"), F.asc("value")], k
    )
    return ranked.select("column_name", "position", "value", "n_rows")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``position``.

    Spark limits each group to ``k`` rows per task before the window's shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(f"position <= {int(k)}")


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's row and null counts, exact cardinality, and mode with its frequency."""
    counts = value_frequencies(df, columns)
    zero_counts = create_local_df(
        df.sparkSession, [(name, None, 0) for name in columns], counts.schema
    )
    summary = (
        counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(IF(value IS NULL, 0, n_rows)) AS non_null"),
            F.expr("count(value) AS n_distinct"),
            F.expr(
                "min(IF(value IS NULL, NULL, struct(-n_rows AS rarity, value))) AS top"
            ),
        )
    )
    return _with_null_stats(summary).selectExpr(
        "column_name",
        "n_rows",
        "non_null",
        "nulls",
        "null_pct",
        "n_distinct",
        "top.value AS top_value",
        "coalesce(-top.rarity, 0) AS top_count",
        "null_rank",
    )


def nested_counts(df: DataFrame, parent: str, child: str) -> DataFrame:
    """Return row counts and shares per ``parent`` value and per ``child`` value within it."""
    pairs = df.select(
        column(parent).alias("parent"), column(child).alias("child")
    ).dropna()
    child_counts = checkpoint_reliably(
        pairs.groupBy("parent", "child").agg(F.expr("count(1) AS n_rows"))
    )
    parent_counts = child_counts.groupBy("parent").agg(
        F.expr("sum(n_rows) AS parent_rows")
    )
    total = child_counts.selectExpr("sum(n_rows)").scalar()
    child_level = lookup_join(child_counts, parent_counts, ["parent"]).selectExpr(
        sql_text(child), "parent", "child", "n_rows", "n_rows / parent_rows"
    )
    parent_level = parent_counts.select(
        F.lit(parent),
        "parent",
        F.lit(None),
        "parent_rows",
        F.col("parent_rows") / total,
    )
    return child_level.union(parent_level).toDF(
        "level", parent, child, "n_rows", "share_of_parent"
    )


def pair_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count co-occurrences ``n`` of non-null values for each pair of ``columns``, in name order.

    Rows are pre-aggregated by all columns, so only distinct combinations are expanded into pairs.
    """
    pairs = [
        f"{sql_text(a)}, string({quoted(a)}), {sql_text(b)}, string({quoted(b)})"
        for a, b in combinations(sorted(columns), 2)
    ]
    pair_columns = ["column_a", "value_a", "column_b", "value_b"]
    return (
        _count_row_occurrences(df.select(*map(column, columns)))
        .selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS ({', '.join(pair_columns)})",
            "_copies",
        )
        .dropna()
        .groupBy(pair_columns)
        .agg(F.sum("_copies").alias("n"))
    )


def duplicate_rows(df: DataFrame, copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Return all duplicate rows, excluding the first occurrence of each."""
    chunks = (
        _count_row_occurrences(df)
        .filter("_copies > 1")
        .selectExpr("*", f"explode(sequence(2, _copies, {copies_per_task})) AS _first")
        .hint("rebalance")
    )
    explode_sql = (
        f"explode(sequence(_first, least(_first + {copies_per_task} - 1, _copies)))"
    )
    return chunks.selectExpr("*", explode_sql + " AS _copy").select(
        *map(column, df.columns)
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys and whether their rows conflict. Null keys form one group."""
    return (
        _count_row_occurrences(df)
        .groupBy(column(key))
        .agg(F.expr("sum(_copies) - 1 AS surplus"), F.expr("count(1) AS versions"))
        .filter("surplus > 0")
        .selectExpr("*", "versions > 1 AS conflicting")
    )


def numeric_text_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count missing, numeric, unparseable and digit-only values per string column.

    Also returns each column's numeric range. Values are aggregated first, so each distinct
    string is parsed once.
    """
    counts = value_frequencies(df, columns)
    zero_counts = create_local_df(
        df.sparkSession, [(name, None, 0) for name in columns], counts.schema
    )
    parsed = counts.union(zero_counts).withColumns(
        {"number": coerce_numeric("value"), "digits": is_digits("value")}
    )
    return parsed.groupBy("column_name").agg(
        F.expr("sum(IF(value IS NULL, n_rows, 0)) AS missing_cells"),
        F.expr("sum(IF(number IS NOT NULL, n_rows, 0)) AS number_cells"),
        F.expr(
            "sum(IF(value IS NOT NULL AND number IS NULL, n_rows, 0)) AS junk_cells"
        ),
        F.expr("min(number) AS min_value"),
        F.expr("max(number) AS max_value"),
        F.expr("sum(IF(digits, n_rows, 0)) AS digit_cells"),
        F.expr("sum(IF(digits, 0, n_rows)) AS non_digit_cells"),
    )


def invalid_timestamp_report(
    df: DataFrame, key: str, time_column: str, max_examples: int = 10
) -> DataFrame:
    """Return the first rows with invalid timestamps, with the overall invalid count and percentage."""
    flagged = parse_time_column(
        df.select(key, time_column), time_column, "_parsed"
    ).selectExpr(
        "_parsed IS NULL AS invalid",
        *[
            f"IF(_parsed IS NULL, {name}, NULL) AS {name}"
            for name in map(quoted, (key, time_column))
        ],
    )
    counts = checkpoint_reliably(_count_row_occurrences(flagged))
    totals = counts.selectExpr(
        "struct(sum(IF(invalid, _copies, 0)) AS bad, sum(_copies) AS n)"
    )
    order = [F.asc_nulls_last(key), F.asc_nulls_last(time_column)]
    return (
        counts.filter("invalid")
        .selectExpr(
            key, time_column, f"explode(sequence(1, least(_copies, {max_examples})))"
        )
        .orderBy(*order)
        .limit(max_examples)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
        .withColumn("_all", totals.scalar())
        .selectExpr(
            "position",
            key,
            time_column,
            "_all.bad AS invalid_rows",
            "100 * _all.bad / _all.n AS invalid_pct",
        )
    )


def _column_metadata(df: DataFrame) -> DataFrame:
    rows = [
        (position, name, dtype)
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return create_local_df(
        df.sparkSession, rows, "position int, column_name string, data_type string"
    )


def _count_row_occurrences(df: DataFrame) -> DataFrame:
    return df.groupBy(*map(quoted, df.columns)).agg(F.expr("count(1) AS _copies"))


def _hash_bucket_sql(df: DataFrame, columns: Sequence[str], n_values: int) -> str:
    """Build SQL that hashes ``columns`` into one of ``n_values`` buckets.

    Maps and collated strings are excluded because equal values may hash differently.
    """
    hashable = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "collate" not in dtype
    ]
    hash_args = ", ".join(quoted(name) for name in hashable if name in columns)
    return f"int(pmod(xxhash64({hash_args or 0}), {n_values}))"


def _rank_columns_by(figure: str) -> Column:
    return F.expr(f"row_number() OVER (ORDER BY {figure} DESC, column_name)")


def _with_null_stats(counts: DataFrame) -> DataFrame:
    with_nulls = counts.selectExpr("*", "n_rows - non_null AS nulls")
    return with_nulls.withColumns(
        {
            "null_pct": F.expr("try_divide(100 * nulls, n_rows)"),
            "null_rank": _rank_columns_by("nulls"),
        }
    )
