"""Mobility volume, timing and destination metrics. Inputs are province-level flows per time slot."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itinera.functions.evaluation import evaluate_once
from itinera.functions.numeric import positive_or_null, ratio, sum_where
from itinera.operators.flows import (
    PAIR_KEYS,
    by_date,
    by_week,
    daily_series,
    is_interprovincial,
    positive_totals,
)
from itinera.operators.joins import skew_join, with_group_totals
from itinera.operators.provinces import FLOW_MEASURES, sum_by_key
from itinera.operators.series import calendar_window, value_at_day_offset, with_run_id
from itinera.session import materialize


def rolling_transfer_matrix(flows: DataFrame, days_either_side: int = 3) -> DataFrame:
    """Compute movement probabilities over a centred rolling window, for each date on which the origin has a flow."""
    daily_flows = daily_series(flows)
    shifted = daily_flows.withColumn(
        "shift",
        F.explode(F.sequence(F.lit(-days_either_side), F.lit(days_either_side))),
    )
    pair_totals = sum_by_key(
        shifted, [F.date_add("date", "shift").alias("date"), *PAIR_KEYS], FLOW_MEASURES
    )
    window = calendar_window(["start_id"]).rangeBetween(
        -days_either_side, days_either_side
    )
    totals = [F.sum(name).over(window).alias(f"{name}_total") for name in FLOW_MEASURES]
    origin_totals = sum_by_key(daily_flows, ["date", "start_id"], FLOW_MEASURES).select(
        "date", "start_id", *totals
    )
    shares = [
        ratio(name, f"{name}_total").alias(f"{name}_prob") for name in FLOW_MEASURES
    ]
    return skew_join(
        pair_totals, origin_totals, ["date", "start_id"], short_keys=True
    ).select("date", *PAIR_KEYS, *shares)


def _daily_travel(flows: DataFrame) -> DataFrame:
    """Aggregate stays, departures, observed and baseline travel, and the mobility ratio per date and origin."""
    is_comparable = is_interprovincial() & F.isnotnull("n_baseline")
    totals = flows.groupBy(by_date(), F.col("start_id").alias("province_id")).agg(
        sum_where(~is_interprovincial(), "n_crisis").alias("n_stay"),
        sum_where(is_interprovincial(), "n_crisis").alias("n_away"),
        sum_where(is_comparable, "n_crisis").alias("observed"),
        sum_where(is_comparable, "n_baseline").alias("usual"),
    )
    return totals.withColumn(
        "mobility_ratio", ratio("observed", positive_or_null("usual"))
    )


def mobility_change(flows: DataFrame) -> DataFrame:
    """Compute the share who stayed and the ratio of outbound travel to its baseline, per date and province."""
    stay_share = ratio("n_stay", F.col("n_stay") + F.col("n_away")).alias("stay_share")
    return _daily_travel(flows).select(
        "date", "province_id", "n_stay", "n_away", stay_share, "mobility_ratio"
    )


def mobility_ratios(flows: DataFrame) -> DataFrame:
    """Return ``mobility_ratio`` (``observed`` / ``usual``) for each province and date with a positive baseline."""
    ratios = _daily_travel(flows.filter(is_interprovincial())).filter(
        F.col("usual") > 0
    )
    return ratios.select("province_id", "date", "observed", "usual", "mobility_ratio")


def daily_balance(flows: DataFrame) -> DataFrame:
    """Aggregate daily ``n_stay``, ``outflow`` and ``inflow`` for every origin or destination province."""
    endpoints = flows.select(
        "*", F.posexplode(F.array(*PAIR_KEYS)).alias("end", "province_id")
    )
    is_origin = F.col("end") == 0
    return endpoints.groupBy(by_date(), "province_id").agg(
        sum_where(~is_interprovincial() & is_origin, "n_crisis").alias("n_stay"),
        sum_where(is_interprovincial() & is_origin, "n_crisis").alias("outflow"),
        sum_where(is_interprovincial() & ~is_origin, "n_crisis").alias("inflow"),
    )


def net_flows(flows: DataFrame) -> DataFrame:
    """Compute each province's daily net flow (inflow minus outflow) and its running total."""
    balance = daily_balance(flows.filter(is_interprovincial())).select(
        "date",
        "province_id",
        "inflow",
        "outflow",
        (F.col("inflow") - F.col("outflow")).alias("net_flow"),
    )
    return balance.withColumn(
        "running_net", F.sum("net_flow").over(calendar_window(["province_id"]))
    )


def rank_destinations(flows: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each origin's top destinations per week, with their previous week's rank, even if outside the top N.

    Spark limits each task to its top rows before the final ranking. The previous rank is computed by
    counting higher-ranked pairs, which avoids sorting all of an origin's destinations in a single task.
    """
    origin_keys = ["week_start", "start_id"]
    weekly = materialize(positive_totals(flows.filter(is_interprovincial()), by_week()))
    rank = F.row_number().over(
        Window.partitionBy(*origin_keys).orderBy(F.desc("n_crisis"), "end_id")
    )
    top_pairs = weekly.withColumn("end_rank", rank).filter(F.col("end_rank") <= top_n)
    prev_week = weekly.withColumn("week_start", F.date_add("week_start", 7))
    top_pairs = top_pairs.join(
        prev_week.withColumnRenamed("n_crisis", "n_before"),
        [*origin_keys, "end_id"],
        "left",
    )
    top_pairs = top_pairs.join(
        weekly.groupBy(*origin_keys).agg(F.sum("n_crisis").alias("origin_total")),
        origin_keys,
    )
    top_pairs = materialize(top_pairs)

    prev_sort_keys = prev_week.select(
        *origin_keys, F.struct(-F.col("n_crisis"), "end_id").alias("rival")
    )
    comparisons = skew_join(
        prev_sort_keys, top_pairs.filter(F.isnotnull("n_before")), origin_keys
    )
    prev_ranks = (
        comparisons.filter(F.col("rival") <= F.struct(-F.col("n_before"), "end_id"))
        .groupBy(*origin_keys, "end_rank")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return top_pairs.join(prev_ranks, [*origin_keys, "end_rank"], "left").select(
        *origin_keys,
        "end_rank",
        "end_id",
        "n_crisis",
        ratio("n_crisis", "origin_total").alias("share"),
        "previous_rank",
    )


def weekly_departure_stats(flows: DataFrame) -> DataFrame:
    """Compute slot count and mean, median and maximum departures per province, weekday (1 is Monday) and hour."""
    departures = sum_by_key(
        flows.filter(is_interprovincial()), ["date_time", "start_id"], ["n_crisis"]
    )
    return departures.groupBy(
        F.col("start_id").alias("province_id"),
        (F.weekday("date_time") + 1).alias("weekday"),
        F.hour("date_time").alias("hour_of_day"),
    ).agg(
        F.count("*").alias("n_slots"),
        F.avg("n_crisis").alias("mean_departures"),
        F.median("n_crisis").alias("median_departures"),
        F.max("n_crisis").alias("max_departures"),
    )


def matrix_drift(flows: DataFrame, lag_days: int = 7) -> DataFrame:
    """Compute the total variation distance between an origin's movement probabilities and those ``lag_days`` earlier.

    Both distributions sum to 1, so the distance equals the sum of the positive changes. Dropped
    destinations therefore need no rows: their number is derived from the earlier day's count.
    """
    n_crisis = F.col("n_crisis")
    lagged = (
        daily_series(flows)
        .filter(n_crisis > 0)
        .withColumn("earlier", value_at_day_offset(n_crisis, -lag_days, PAIR_KEYS))
    )
    totals = {
        "total": F.sum(n_crisis),
        "earlier_total": value_at_day_offset(F.sum(n_crisis), -lag_days, ["start_id"]),
        "n_earlier": value_at_day_offset(F.count("*"), -lag_days, ["start_id"]),
    }
    with_totals = with_group_totals(
        lagged, ["date", "start_id"], short_keys=True, **totals
    )
    change = ratio(n_crisis, "total") - ratio(F.zeroifnull("earlier"), "earlier_total")
    return (
        with_totals.filter(F.isnotnull("earlier_total"))
        .groupBy("date", "start_id")
        .agg(
            F.least(sum_where(change > 0, change), F.lit(1.0)).alias("drift"),
            F.count_if(F.isnull("earlier")).alias("n_new"),
            (F.max("n_earlier") - F.count("earlier")).alias("n_gone"),
        )
    )


def find_low_mobility_episodes(
    flows: DataFrame, threshold: float = 0.6, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with a province's mobility ratio below ``threshold``."""
    low_days = mobility_ratios(flows).filter(F.col("mobility_ratio") < threshold)
    runs = (
        with_run_id(low_days, ["province_id"], F.unix_date("date"))
        .groupBy("province_id", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("n_days"),
            F.min("mobility_ratio").alias("lowest_ratio"),
            F.min_by("date", F.struct("mobility_ratio", "date")).alias("lowest_date"),
        )
    )
    return runs.filter(F.col("n_days") >= min_days).drop("run")


def _exact_product(*factors: Column) -> Column:
    first, second, third = (factor.cast("decimal(19,0)") for factor in factors)
    return first * second * third


def detect_anomalies(
    flows: DataFrame, factor: int = 2, min_neighbours: int = 4
) -> DataFrame:
    """Find days whose mobility ratio deviates by more than a factor from the median of three days either side.

    Ratios are compared by exact integer cross-multiplication, so a day exactly at the threshold is not flagged.
    """
    day_stats = F.struct("mobility_ratio", "observed", "usual")
    preceding, following = (
        F.collect_list(day_stats).over(
            calendar_window(["province_id"]).rangeBetween(*frame)
        )
        for frame in ((-3, -1), (1, 3))
    )
    ratios = mobility_ratios(flows).withColumn(
        "around", F.sort_array(F.concat(preceding, following))
    )
    n_neighbours = F.size("around")
    median_bounds = evaluate_once(
        F.get("around", F.shiftright(n_neighbours - 1, 1)).alias("lower"),
        F.get("around", F.shiftright(n_neighbours, 1)).alias("upper"),
    )
    medians = ratios.filter(n_neighbours >= min_neighbours).select("*", median_bounds)
    lower = F.col("lower")
    upper = F.col("upper")
    usual = F.col("usual")
    # Scale both the day's ratio and the median by twice the product of the denominators to avoid division.
    scaled_ratio = 2 * _exact_product(F.col("observed"), lower.usual, upper.usual)
    scaled_median = _exact_product(usual, lower.observed, upper.usual) + _exact_product(
        usual, lower.usual, upper.observed
    )
    direction = F.when(scaled_ratio > factor * scaled_median, "up").when(
        factor * scaled_ratio < scaled_median, "down"
    )
    return medians.filter((scaled_median > 0) & direction.isNotNull()).select(
        "province_id",
        "date",
        "mobility_ratio",
        ((lower.mobility_ratio + upper.mobility_ratio) / 2).alias("typical_ratio"),
        direction.alias("direction"),
    )


def compute_destination_diversity(flows: DataFrame) -> DataFrame:
    """Compute the destination count, effective number of destinations and reciprocity per week and origin."""
    weekly = positive_totals(flows.filter(is_interprovincial()), by_week())
    pair_window = Window.partitionBy(
        "week_start", F.least(*PAIR_KEYS), F.greatest(*PAIR_KEYS)
    )
    reciprocal_flow = F.when(
        F.count("*").over(pair_window) == 2, F.min("n_crisis").over(pair_window)
    ).otherwise(0)
    total = F.sum("n_crisis")
    n_destinations = F.count("*")
    entropy = F.log(total) - F.sum(F.col("n_crisis") * F.log("n_crisis")) / total
    return (
        weekly.withColumn("returned", reciprocal_flow)
        .groupBy("week_start", "start_id")
        .agg(
            n_destinations.alias("n_destinations"),
            F.least(F.greatest(F.exp(entropy), F.lit(1.0)), n_destinations).alias(
                "effective_destinations"
            ),
            ratio(F.sum("returned"), total).alias("reciprocity"),
        )
    )
