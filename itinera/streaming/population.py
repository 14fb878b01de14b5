"""Streaming jobs for the population feed, on its own and combined with the movement feed."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from itinera.functions.numeric import positive_or_null, ratio, sum_where
from itinera.functions.periods import day_of, is_slot, slot_number, slot_time
from itinera.operators.cleaning import clean
from itinera.operators.flows import by_date
from itinera.operators.provinces import movement_by_province, population_by_province
from itinera.operators.ranking import last_per_key
from itinera.operators.series import with_run_id
from itinera.sources.datasets import ARRIVAL_ORDER, MOVEMENT, POPULATION
from itinera.sources.merged import MergedTable
from itinera.sources.warehouse import Warehouse
from itinera.streaming.batches import SlotSums, start

LATEST = "population_latest"
ALERTS = "population_alerts"
OUTFLOW_PER_CAPITA = "outflow_per_head"
LOW_PERCENT = 85
ALERT_SLOTS = 3

_LATEST_SCHEMA = "polygon_name string, date_time timestamp_ntz, n_baseline float, n_crisis float, delivered_at timestamp_ntz"
_ALERT_SCHEMA = "province_id string, run_start timestamp_ntz, alert_time timestamp_ntz, n_slots bigint"


def maintain_latest_population(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each polygon. A late row with an older event time never replaces a newer one."""
    table = MergedTable(
        warehouse, LATEST, f"{_LATEST_SCHEMA}, file_name string, line_no bigint"
    )
    records = clean(raw, POPULATION, carry=ARRIVAL_ORDER).dropna(subset="polygon_name")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        order_by = ["date_time", *ARRIVAL_ORDER]
        table.change(
            lambda: last_per_key(
                table.read().unionByName(batch_df), ["polygon_name"], order_by
            ),
            batch_id,
        )

    return start(
        records.drop("density_baseline", "density_crisis"),
        warehouse,
        LATEST,
        process_batch,
        every,
    )


def stored_latest_population(warehouse: Warehouse) -> DataFrame:
    """Read the table written by :func:`maintain_latest_population`."""
    return warehouse.read(LATEST, _LATEST_SCHEMA)


def _recompute_alerts(
    alerts: DataFrame, population: DataFrame, dates: Collection[date]
) -> DataFrame:
    """Return the updated alerts after recomputing the low-population slots for the given dates."""
    start_slot = slot_number("run_start")
    alert_slots = alerts.select(
        "province_id",
        F.explode(F.sequence(start_slot, start_slot + F.col("n_slots") - 1)).alias(
            "slot"
        ),
    )
    unaffected = alert_slots.filter(~day_of(slot_time(F.col("slot"))).isin(list(dates)))
    is_low = (F.col("n_baseline") > 0) & (
        100 * F.col("n_crisis") < LOW_PERCENT * F.col("n_baseline")
    )
    recomputed = population.filter(is_slot("date_time") & is_low).select(
        "province_id", slot_number("date_time")
    )
    low_slots = with_run_id(
        unaffected.union(recomputed), ["province_id"], F.col("slot")
    )
    runs = low_slots.groupBy("province_id", "run").agg(
        slot_time(F.min("slot")).alias("run_start"),
        slot_time(F.min("slot") + ALERT_SLOTS - 1).alias("alert_time"),
        F.count("*").alias("n_slots"),
    )
    return runs.filter(F.col("n_slots") >= ALERT_SLOTS)


def maintain_drop_alerts(
    raw: DataFrame, lookup: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Alert on provinces whose population stays below 85% of its baseline for three consecutive slots.

    Late rows can create, merge and retract alerts. A run too short for an alert spans less than a
    day, so it is enough to recompute the affected dates plus one day on either side.
    """
    table = MergedTable(warehouse, ALERTS, _ALERT_SCHEMA)
    slot_sums = SlotSums(warehouse, ALERTS, ["province_id"], ["n_baseline", "n_crisis"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if affected_dates := slot_sums.add(
            population_by_province(batch_df, lookup), batch_id
        ):
            dates = {
                day + timedelta(offset)
                for day in affected_dates
                for offset in (-1, 0, 1)
            }
            table.change(
                lambda: _recompute_alerts(
                    table.read(), slot_sums.rounded(dates), dates
                ),
                batch_id,
            )

    return start(clean(raw, POPULATION), warehouse, ALERTS, process_batch, every)


def stored_alerts(warehouse: Warehouse) -> DataFrame:
    """Read the alerts as of the latest batch of :func:`maintain_drop_alerts`."""
    return warehouse.read(ALERTS, _ALERT_SCHEMA)


def _union_by_province(
    movement: DataFrame, population: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Union movement and population rows, keyed by ``province_id``. Population rows have a null ``end_id``."""
    departures = movement_by_province(movement, lookup).withColumnRenamed(
        "start_id", "province_id"
    )
    province_population = population_by_province(population, lookup)
    return departures.unionByName(province_population, allowMissingColumns=True)


def _compute_outflow_per_capita(totals: DataFrame) -> DataFrame:
    slot_totals = totals.groupBy("date_time", "province_id").agg(
        sum_where(F.col("end_id") != F.col("province_id"), "n_crisis").alias("outflow"),
        F.max(F.when(F.isnull("end_id"), F.col("n_crisis"))).alias("population"),
        F.count("end_id").alias("n_flows"),
    )
    matched = slot_totals.filter(
        F.isnotnull("population") & (F.col("n_flows") > 0)
    ).drop("n_flows")
    return matched.select(
        "*",
        ratio("outflow", positive_or_null("population")).alias("outflow_per_head"),
        by_date(),
    )


def maintain_outflow_per_capita(
    raw_movement: DataFrame,
    raw_population: DataFrame,
    lookup: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update per-capita outflow by province and slot, regardless of which feed arrives first.

    Both feeds are aggregated into one table, which matches them without the unbounded state of a
    stream-stream join.
    """
    slot_sums = SlotSums(
        warehouse, OUTFLOW_PER_CAPITA, ["province_id", "end_id"], ["n_crisis"]
    )
    # Map each feed before the union so a batch is read only once. Spark splits skewed keys in stateless streams.
    combined = _union_by_province(
        clean(raw_movement, MOVEMENT), clean(raw_population, POPULATION), lookup
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if dates := slot_sums.add(batch_df, batch_id):
            warehouse.replace_partitions(
                OUTFLOW_PER_CAPITA,
                _compute_outflow_per_capita(slot_sums.rounded(dates)),
                ["date"],
            )

    counts = combined.select("date_time", *slot_sums.keys, *slot_sums.measures)
    return start(counts, warehouse, OUTFLOW_PER_CAPITA, process_batch, every)


def stored_outflow_per_capita(warehouse: Warehouse) -> DataFrame:
    """Read the table written by :func:`maintain_outflow_per_capita`."""
    schema = "date_time timestamp_ntz, province_id string, outflow bigint, population bigint, outflow_per_head double"
    return warehouse.read(OUTFLOW_PER_CAPITA, schema)
