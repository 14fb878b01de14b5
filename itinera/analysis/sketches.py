"""Approximate aggregations using fixed-size sketches, which need one scan and a small shuffle at any scale."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.functions.geo import is_quadkey
from itinera.operators.flows import by_date
from itinera.session import materialize_with_metrics, pickle_module_by_value
from itinera.sources.datasets import MOVEMENT, TILE_MOVEMENT

# 2**15 HyperLogLog registers give a standard error of 0.6%. The quantile rank error is at most 0.05%.
HLL_LOG_REGISTERS = 15
QUANTILE_ACCURACY = 2000


def count_distinct_routes(movement: DataFrame) -> DataFrame:
    """Return each date's row count and approximate distinct polygon routes for the day and the trailing week."""
    daily_sketches = (
        movement.dropna(subset=list(MOVEMENT.keys))
        .groupBy(by_date())
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64(*MOVEMENT.keys), HLL_LOG_REGISTERS).alias(
                "routes"
            ),
        )
    )
    is_current_day = F.col("shift") == 0
    exploded = daily_sketches.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    estimates = exploded.groupBy(F.date_add("date", "shift").alias("date")).agg(
        F.max(F.when(is_current_day, F.col("n_rows"))).alias("n_rows"),
        F.max(F.when(is_current_day, F.hll_sketch_estimate("routes"))).alias(
            "day_routes"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("week_routes"),
    )
    return estimates.dropna(subset="n_rows").withColumn(
        "week_routes", F.greatest("day_routes", "week_routes")
    )


def flow_quantiles(movement: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 of flows between different polygons for each date."""
    start, end = MOVEMENT.keys
    daily_stats = (
        movement.filter(F.col(start) != F.col(end))
        .groupBy(by_date())
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx(
                F.col("n_crisis").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
            ).alias("found"),
        )
    )
    quantiles = [
        F.col("found")[index].alias(name)
        for index, name in enumerate(("p50", "p90", "p99"))
    ]
    return daily_stats.select("date", "n_rows", *quantiles)


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], weight_col: str, min_share: float, error: float
) -> DataFrame:
    """Return the keys with at least ``min_share`` of the total weight, and their ``volume``.

    Weights must be positive. Each task keeps a Misra-Gries summary of ``1 / error`` counters, so the
    long tail of low-weight keys is never shuffled. Volumes are underestimated by at most ``error``
    times the total, and keys less than ``error`` below ``min_share`` may appear as false positives.
    """
    n_counters = round(1 / error)

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters, total = [], 0.0
        for batch in batches:
            total += pc.sum(batch["volume"]).as_py()
            merged = pa.concat_tables(
                [*counters, pa.Table.from_batches([batch])], promote_options="default"
            )
            summed = merged.group_by(keys, use_threads=False).aggregate(
                [("volume", "sum")]
            )
            volumes = summed["volume_sum"]
            if len(summed) > n_counters:
                volumes = pc.subtract(
                    volumes,
                    pc.min(volumes.take(pc.top_k_unstable(volumes, n_counters + 1))),
                )
            counters = [
                summed.select(keys)
                .append_column("volume", volumes)
                .filter(pc.greater(volumes, 0))
            ]
        for table in counters:
            yield from table.to_batches()
            # Emit the dropped weight under a null key so that it still counts towards the total.
            dropped_weight = total - (pc.sum(table["volume"]).as_py() or 0.0)
            yield pa.RecordBatch.from_pylist([{"volume": dropped_weight}], table.schema)

    weighted = df.select(*keys, F.col(weight_col).cast("double").alias("volume"))
    summaries = weighted.mapInArrow(summarise_partition, weighted.schema.toNullable())
    merged, metrics = materialize_with_metrics(
        summaries.groupBy(*keys).agg(F.sum("volume").alias("volume")),
        total=F.sum("volume"),
    )
    return merged.dropna().filter(
        F.col("volume") >= (min_share - error) * (metrics["total"] or 0.0)
    )


def find_heavy_hitter_routes(
    tile_movement: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the routes between different tiles that carry at least ``min_share`` of all travellers."""
    start, end = (F.col(key) for key in TILE_MOVEMENT.keys)
    trips = tile_movement.filter(
        (F.col("n_crisis") > 0) & (start != end) & is_quadkey(start) & is_quadkey(end)
    )
    return find_heavy_hitters(
        trips, list(TILE_MOVEMENT.keys), "n_crisis", min_share, error=min_share / 20
    )


pickle_module_by_value(__name__)
