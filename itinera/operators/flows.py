"""Totals and probabilities of the flows between provinces.

``flows`` has ``date_time``, ``start_id``, ``end_id``, ``n_crisis`` and ``n_baseline``, one row per timestamp
and origin-destination pair. Windows are partitioned by pair, so the date range bounds their size. An origin can
have flows to every province, so its totals are aggregated and joined back instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itinera.functions.numeric import ratio
from itinera.functions.periods import day_of, week_start
from itinera.operators.joins import with_group_totals
from itinera.operators.provinces import FLOW_MEASURES, sum_by_key

PAIR_KEYS = ("start_id", "end_id")
DAILY_SCHEMA = (
    "date date, start_id string, end_id string, n_crisis bigint, n_baseline bigint"
)


def by_date() -> Column:
    """Return the ``date`` grouping column."""
    return day_of("date_time").alias("date")


def by_week() -> Column:
    """Return the ``week_start`` grouping column."""
    return week_start(day_of("date_time")).alias("week_start")


def is_interprovincial() -> Column:
    """Return a predicate matching flows between two different provinces."""
    return F.col("start_id") != F.col("end_id")


def slot_outflows(flows: DataFrame) -> DataFrame:
    """Sum flows by timestamp and origin province, including flows within the province."""
    return sum_by_key(flows, ["date_time", "start_id"], FLOW_MEASURES)


def daily(flows: DataFrame) -> DataFrame:
    """Sum flows by calendar date and pair."""
    return sum_by_key(flows, [by_date(), *PAIR_KEYS], FLOW_MEASURES)


def daily_series(flows: DataFrame) -> DataFrame:
    """Like :func:`daily`, but partitioned by pair so that time series operations need no further shuffle.

    Daily totals use windows over a single sort. An aggregation after the shuffle would hold them in two hash tables.
    """
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy("date")
    day_window = pair_window.rangeBetween(Window.currentRow, Window.currentRow)
    totals = [F.sum(name).over(day_window).alias(name) for name in FLOW_MEASURES]
    is_first = F.rank().over(pair_window) == F.row_number().over(pair_window)
    slots = flows.select(by_date(), *PAIR_KEYS, *FLOW_MEASURES).select(
        "date", *PAIR_KEYS, *totals, is_first.alias("is_first")
    )
    return slots.filter("is_first").drop("is_first")


def daily_outflows(flows: DataFrame) -> DataFrame:
    """Sum flows by date and origin province, including flows within the province."""
    return sum_by_key(flows, [by_date(), "start_id"], FLOW_MEASURES)


def _probabilities(pair_totals: DataFrame, origin_keys: Sequence[str]) -> DataFrame:
    totals = {f"{name}_total": F.sum(name) for name in FLOW_MEASURES}
    shares = [
        ratio(name, f"{name}_total").alias(f"{name}_prob") for name in FLOW_MEASURES
    ]
    return with_group_totals(pair_totals, origin_keys, **totals).select(
        *origin_keys, "end_id", *shares
    )


def daily_probabilities(flows: DataFrame) -> DataFrame:
    """Return each pair's share of its origin's daily total, or null where the total is 0."""
    return _probabilities(daily(flows), ["date", "start_id"])


def overall_probabilities(flows: DataFrame) -> DataFrame:
    """Return each pair's share of its origin's all-time total, or null where the total is 0."""
    return _probabilities(sum_by_key(flows, PAIR_KEYS, FLOW_MEASURES), ["start_id"])


def daily_with_week_shares(flows: DataFrame) -> DataFrame:
    """Return daily flows with their share of the pair's total over a centred seven-day window.

    The window spans three calendar days on either side, so missing days add nothing and don't widen it.
    """
    week_window = (
        Window.partitionBy(*PAIR_KEYS).orderBy(F.unix_date("date")).rangeBetween(-3, 3)
    )
    shares = {
        f"{name}_7ddprob": ratio(name, F.sum(name).over(week_window))
        for name in FLOW_MEASURES
    }
    return daily_series(flows).withColumns(shares)


def week_shares(flows: DataFrame) -> DataFrame:
    """Return the shares from :func:`daily_with_week_shares` without the flow counts."""
    return daily_with_week_shares(flows).drop(*FLOW_MEASURES)


def positive_totals(flows: DataFrame, *periods: Column) -> DataFrame:
    """Sum ``n_crisis`` by period and pair, keeping positive totals as the edges of the travel network."""
    return sum_by_key(flows, [*periods, *PAIR_KEYS], ["n_crisis"]).filter(
        F.col("n_crisis") > 0
    )


def with_origin_share(totals: DataFrame, *periods: str) -> DataFrame:
    """Add ``origin_total``, the origin's ``n_crisis`` in the period, and the row's ``share`` of it."""
    joined = with_group_totals(
        totals, [*periods, "start_id"], origin_total=F.sum("n_crisis")
    )
    return joined.withColumn("share", ratio("n_crisis", "origin_total"))
