"""Joins that keep partitions balanced when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    short_keys: bool = False,
) -> DataFrame:
    """Join ``left``, whose keys may be skewed, to ``right``, which has few rows per key.

    Spark broadcasts ``right`` if it is small enough. Otherwise, adaptive query execution (AQE) splits
    skewed partitions, but only when both sides come directly from a shuffle, and a side that was just
    aggregated by the join keys reuses its partitioning. Adding the key hash to the join condition
    forces Spark to reshuffle that (small) side, so the skew optimisation still applies.

    The hash is stored in a column so that long keys are hashed only once. With ``short_keys`` it is
    recomputed after the shuffle instead, which saves eight incompressible bytes per row.
    """
    key_hash = F.xxhash64(*keys)
    if short_keys:
        right_keys = {key: f"_side_{key}" for key in keys}
        hash_condition = key_hash == F.xxhash64(*right_keys.values())
        key_conditions = [
            F.col(key) == F.col(right_key) for key, right_key in right_keys.items()
        ]
        joined = left.join(
            right.withColumnsRenamed(right_keys), [hash_condition, *key_conditions], how
        )
        return joined.drop(*right_keys.values())
    hashed_left, hashed_right = (
        df.withColumn("_key_hash", key_hash) for df in (left, right)
    )
    return hashed_left.join(hashed_right, ["_key_hash", *keys], how).drop("_key_hash")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], short_keys: bool = False, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, without moving a whole group to one task as a window would."""
    group_totals = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return skew_join(df, group_totals, keys, short_keys=short_keys)
