"""First row, last row and rank within groups that may be too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itinera.operators.joins import skew_join

# Log-scale ranges have a relative width of 0.1%, so a group has at most 2,000 ranges per factor of e.
_RANGES_PER_LOG_UNIT = 1000


def _extreme_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *value_columns)).alias("picked")
    )
    return aggregated.select(*keys, "picked.*").select(*df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. With partial aggregation, each task shuffles only one row per key."""
    return _extreme_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key. With partial aggregation, each task shuffles only one row per key."""
    return _extreme_per_key(df, keys, order_by, F.max)


def with_descending_rank(
    df: DataFrame, group_col: str, exact_col: str, approx_col: str
) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group with a greater ``exact_col``, or null for null values.

    ``approx_col`` must be a double that is a non-decreasing function of ``exact_col``. It buckets each
    group into narrow ranges, which are ranked in parallel and offset by the row counts of the higher
    ranges. Ties are aggregated first, so a frequent value becomes a single row.
    """
    value = F.col(approx_col)
    value_range = F.struct(
        F.signum(value).alias("sign"),
        F.coalesce(
            F.floor(F.signum(value) * F.log(F.abs(value)) * _RANGES_PER_LOG_UNIT),
            F.lit(0),
        ),
    )
    value_counts = (
        df.filter(F.isnotnull(exact_col))
        .groupBy(group_col, exact_col, value_range.alias("range"))
        .agg(F.count("*").alias("n"))
    )

    def count_preceding_rows(partition_by: Sequence[str], order_by: str) -> Column:
        return F.sum("n").over(
            Window.partitionBy(*partition_by).orderBy(F.desc(order_by))
        ) - F.col("n")

    range_counts = value_counts.groupBy(group_col, "range").agg(F.sum("n").alias("n"))
    offsets = range_counts.select(
        group_col, "range", count_preceding_rows([group_col], "range").alias("offset")
    )
    rank = 1 + F.col("offset") + count_preceding_rows([group_col, "range"], exact_col)
    ranks = value_counts.join(offsets, [group_col, "range"]).select(
        group_col, exact_col, rank.alias("rank")
    )
    return skew_join(df, ranks, [group_col, exact_col], "left")
