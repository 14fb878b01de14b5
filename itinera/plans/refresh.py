"""Incrementally refresh the daily flows table by rebuilding only the date partitions affected by new rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.operators import flows, provinces
from itinera.operators.cleaning import clean
from itinera.sources.datasets import MOVEMENT
from itinera.sources.warehouse import Warehouse

DAILY_TABLE = "movement_prov_daily"
_SCHEMA = f"{flows.DAILY_SCHEMA}, refreshed boolean"


def delivered_since(cutoff: datetime) -> Column:
    """Return a predicate matching raw rows delivered at or after ``cutoff``."""
    return F.col("delivered_at") >= F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def _daily_flows(raw_df: DataFrame, lookup: DataFrame, refreshed: bool) -> DataFrame:
    daily_df = flows.daily(provinces.consolidate_flows(clean(raw_df, MOVEMENT), lookup))
    return daily_df.withColumn("refreshed", F.lit(refreshed))


def rebuild_daily_flows(
    raw_df: DataFrame, lookup: DataFrame, warehouse: Warehouse
) -> None:
    """Rebuild the full table from raw movement rows, partitioned by date."""
    warehouse.write(
        DAILY_TABLE,
        _daily_flows(raw_df, lookup, refreshed=False),
        partition_by=["date"],
    )


def refresh_daily_flows(
    raw_df: DataFrame, lookup: DataFrame, warehouse: Warehouse, since: datetime
) -> list[str]:
    """Rebuild partitions with valid, province-mapped rows delivered at or after ``since``, and return their dates.

    Each partition is recomputed from all its raw rows, because late-arriving rows must be added to
    their time slot's sum before rounding. The target table is never read, so the refresh is idempotent.
    """
    new_rows_df = provinces.movement_by_province(
        clean(raw_df.filter(delivered_since(since)), MOVEMENT), lookup
    )
    dates = sorted(
        row.date.isoformat()
        for row in new_rows_df.select(flows.by_date()).distinct().collect()
    )
    if dates:
        event_time = F.col("date_time")
        is_affected_date = event_time.between(
            dates[0], f"{dates[-1]} 23:59"
        ) & F.substring(event_time, 1, 10).isin(dates)
        rebuilt_df = _daily_flows(
            raw_df.filter(is_affected_date), lookup, refreshed=True
        )
        warehouse.replace_partitions(DAILY_TABLE, rebuilt_df, partition_by=["date"])
    return dates


def stored_daily_flows(warehouse: Warehouse) -> DataFrame:
    """Read the daily flows table. ``refreshed`` flags the dates rewritten since the last full rebuild."""
    return warehouse.read(DAILY_TABLE, _SCHEMA)
