"""Z-scores, cross products and correlations of numeric columns."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.functions.names import column, quoted, sql_double
from rainlane.operators.columns import null_non_finite, summarise_columns
from rainlane.operators.statistics import Statistics
from rainlane.runtime import create_local_df


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> Statistics:
    """Compute ``n_values``, ``mean`` and population ``deviation`` of each column's finite values.

    A constant column's standard deviation is exactly 0, regardless of floating-point error.
    """
    stats_df = summarise_columns(
        null_non_finite(df),
        columns,
        n_values="count({c})",
        mean="avg(double({c}))",
        deviation="IF(min({c}) = max({c}), 0D, stddev_pop({c}))",
    )
    return Statistics(
        create_local_df(df.sparkSession, stats_df.collect(), stats_df.schema), columns
    )


def z_score_sql(name: str, scaling: Statistics) -> str:
    """Return SQL for a column's z-score: 0 for a constant column, null for non-finite values."""
    mean = scaling.value(name, "mean")
    std_dev = scaling.value(name, "deviation")
    value = quoted(name)
    score = (
        f"({value} - {sql_double(mean)}) / {sql_double(std_dev)}" if std_dev else "0D"
    )
    return f"IF(abs({value}) < double('inf'), {score}, NULL)"


def standardize(
    df: DataFrame, columns: Sequence[str], scaling: Statistics | None = None
) -> DataFrame:
    """Replace columns with their z-scores, fitting ``scaling`` on ``df`` if it is not given."""
    scaling = scaling or fit_scaling(df, columns)
    return df.withColumns(
        {name: F.expr(z_score_sql(name, scaling)) for name in columns}
    )


def cross_product_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return aggregates for ``n_rows``, ``sums`` and ``products``.

    ``products`` is the upper triangle of X'X in row-major order. Plain sums stay within
    whole-stage codegen, unlike dozens of ``covar_pop`` buffers, and are additive across groups.
    Centre the columns first to avoid losing precision.
    """
    names = [quoted(name) for name in columns]
    products = (f"sum({a} * {b})" for a, b in combinations_with_replacement(names, 2))
    return [
        F.expr("count(1) AS n_rows"),
        F.expr(f"array({', '.join(f'sum({name})' for name in names)}) AS sums"),
        F.expr(f"array({', '.join(products)}) AS products"),
    ]


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair, using rows where both are finite.

    Rows are aggregated by null pattern. Each pair then sums the patterns in which both of its
    columns are non-null, so the per-row cost is the same as for a table without nulls.
    """
    scaling = fit_scaling(df, columns)
    names = [quoted(name) for name in columns]
    centred = null_non_finite(df.select(*names)).select(
        *[(column(name) - scaling.of(name, "mean")).alias(name) for name in columns]
    )
    null_pattern_sums = centred.groupBy(
        *[F.expr(f"{name} IS NULL") for name in names]
    ).agg(
        *cross_product_aggregates(columns),
        F.expr(f"array({', '.join(f'min({name})' for name in names)}) AS lows"),
        F.expr(f"array({', '.join(f'max({name})' for name in names)}) AS highs"),
    )
    pairs = combinations_with_replacement(range(len(columns)), 2)
    pairs_sql = ", ".join(
        f"struct({a} AS a, {b} AS b, {k} AS k)" for k, (a, b) in enumerate(pairs)
    )
    pair_sums = (
        null_pattern_sums.selectExpr("*", f"inline(array({pairs_sql}))")
        .filter("products[k] IS NOT NULL")
        .groupBy("a", "b")
        .agg(
            F.expr("sum(n_rows) AS n"),
            F.expr(
                "min(lows[a]) < max(highs[a]) AND min(lows[b]) < max(highs[b]) AS varies"
            ),
            _centred_cross_product("a", "b", len(columns)).alias("ab"),
            _centred_cross_product("a", "a", len(columns)).alias("aa"),
            _centred_cross_product("b", "b", len(columns)).alias("bb"),
        )
    )
    ordered_pairs = create_local_df(
        df.sparkSession,
        [
            (x, y, *sorted((a, b)))
            for a, x in enumerate(columns)
            for b, y in enumerate(columns)
        ],
        "variable_a string, variable_b string, a int, b int",
    )
    pearson_sql = "greatest(-1D, least(1D, try_divide(ab, sqrt(aa) * sqrt(bb))))"
    return ordered_pairs.join(pair_sums, ["a", "b"], "left").selectExpr(
        "variable_a",
        "variable_b",
        "coalesce(n, 0) AS n_rows",
        f"IF(varies, IF(a = b, 1D, {pearson_sql}), NULL) AS correlation",
    )


def _centred_cross_product(a: str, b: str, n_columns: int) -> Column:
    """Return the mean-centred sum of products for the column indexes held in ``a`` <= ``b``."""
    flat_index = f"int({a} * (2 * {n_columns} - {a} - 1) DIV 2 + {b})"
    return F.expr(
        f"sum(products[{flat_index}]) - sum(sums[{a}]) * sum(sums[{b}]) / sum(n_rows)"
    )
