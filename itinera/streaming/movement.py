"""Streaming jobs for the movement feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from itinera.functions.periods import SLOT_HOURS
from itinera.operators import flows
from itinera.operators.cleaning import clean, row_time
from itinera.operators.provinces import FLOW_MEASURES, movement_by_province
from itinera.plans.resumable import ResumableLoad
from itinera.sources.datasets import MOVEMENT, Dataset
from itinera.sources.folders import DeliveryFolder
from itinera.sources.warehouse import Warehouse
from itinera.streaming.batches import SlotSums, start

DAILY_FLOWS = "live_daily_flows"
DISTINCT_RECORDS = "movement_distinct"
DELAYS = "delivery_delays"
LATE_AFTER_HOURS = 72

_WRITER = "stream"


def ingest_files(
    delivery: DeliveryFolder,
    dataset: Dataset,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Ingest each new file in a mobility dataset's folder into its typed table exactly once.

    Spark's file source skips hidden and empty files, so the stream only serves as a timer. Each
    batch compares the folder's manifest with the ledger of a :class:`ResumableLoad`, which is the
    only state needed for a restart.
    """
    load = ResumableLoad(delivery, dataset, warehouse, files_per_batch, _WRITER)
    warehouse.require_sole_writer(dataset.table, _WRITER)
    ticks = (
        delivery.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start(
        ticks,
        Warehouse.at(delivery.spark),
        dataset.table,
        lambda _, __: load.run(),
        every,
    )


def maintain_daily_flows(
    raw: DataFrame, lookup: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the daily province flows, overwriting the date partitions affected by each batch."""
    slot_sums = SlotSums(warehouse, DAILY_FLOWS, flows.PAIR_KEYS, FLOW_MEASURES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if dates := slot_sums.add(movement_by_province(batch_df, lookup), batch_id):
            warehouse.replace_partitions(
                DAILY_FLOWS, flows.daily(slot_sums.rounded(dates)), ["date"]
            )

    return start(clean(raw, MOVEMENT), warehouse, DAILY_FLOWS, process_batch, every)


def stored_daily_flows(warehouse: Warehouse) -> DataFrame:
    """Read the table written by :func:`maintain_daily_flows`."""
    return warehouse.read(DAILY_FLOWS, flows.DAILY_SCHEMA)


def append_distinct_records(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and append movement records, regardless of how late the duplicates arrive.

    The output table is the deduplication state: each batch is anti-joined with earlier batches for its dates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = batch_df.distinct().select("*", flows.by_date()).persist()
        try:
            dates = [row.date for row in records.select("date").distinct().collect()]
            stored = warehouse.read_dates(
                DISTINCT_RECORDS, f"{MOVEMENT.schema}, batch bigint", dates
            )
            existing = stored.filter(F.col("batch") < batch_id)
            is_duplicate = [
                records[name].eqNullSafe(existing[name]) for name in MOVEMENT.columns
            ]
            warehouse.append_batch(
                DISTINCT_RECORDS,
                records.join(existing, is_duplicate, "left_anti"),
                batch_id,
            )
        finally:
            records.unpersist()

    return start(
        clean(raw, MOVEMENT), warehouse, DISTINCT_RECORDS, process_batch, every
    )


def stored_distinct_records(warehouse: Warehouse) -> DataFrame:
    """Read the table written by :func:`append_distinct_records`."""
    return warehouse.read(DISTINCT_RECORDS, MOVEMENT.schema)


def monitor_delays(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Track delivered row counts and delays over 24-hour sliding windows, one starting at each slot.

    The state is only one small row per slot, so it is kept in Spark's state store. Each batch rolls
    the slots up into the sliding windows and overwrites the entire table.
    """
    timestamps = raw.select("delivered_at", row_time(MOVEMENT).alias("date_time"))
    delay = F.col("delivered_at") - F.col("date_time")
    slot_duration = f"{SLOT_HOURS} hours"
    slot_stats = timestamps.groupBy(
        F.window("delivered_at", slot_duration).alias("slot")
    ).agg(
        F.count("date_time").alias("n_rows"),
        F.count_if(delay > F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")).alias(
            "n_late"
        ),
        F.max(delay).alias("max_delay"),
        F.min("date_time").alias("oldest_time"),
        F.max("date_time").alias("newest_time"),
    )

    def process_batch(all_slots: DataFrame, _: int) -> None:
        windowed = all_slots.filter(F.col("n_rows") > 0).withColumn(
            "day", F.window("slot.start", "24 hours", slot_duration)
        )
        report = windowed.groupBy(F.col("day.start").alias("window_start")).agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_late").alias("n_late"),
            F.floor(F.max("max_delay").cast("decimal(19,6)"))
            .cast("bigint")
            .alias("max_delay_seconds"),
            F.min("oldest_time").alias("oldest_time"),
            F.max("newest_time").alias("newest_time"),
        )
        warehouse.write(DELAYS, report)

    return start(
        slot_stats, warehouse, DELAYS, process_batch, every, output_mode="complete"
    )


def stored_delays(warehouse: Warehouse) -> DataFrame:
    """Read the table written by :func:`monitor_delays`."""
    metrics_ddl = "n_rows bigint, n_late bigint, max_delay_seconds bigint"
    return warehouse.read(
        DELAYS,
        f"window_start timestamp_ntz, {metrics_ddl}, oldest_time timestamp_ntz, newest_time timestamp_ntz",
    )
