"""Province-level epidemic metrics and their relationship to population and mobility.

The ``cases`` input has columns ``province_id``, ``date_time`` and ``cases``, with one row per province and day.
"""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itinera.analysis.mobility import daily_balance, mobility_ratios
from itinera.functions.file_names import INDICATORS
from itinera.functions.numeric import (
    fraction_digits,
    positive_or_null,
    ratio,
    rounded,
    sum_where,
)
from itinera.operators.flows import PAIR_KEYS, by_date, is_interprovincial
from itinera.operators.joins import skew_join
from itinera.operators.provinces import health_by_province, sum_by_key
from itinera.operators.ranking import with_descending_rank
from itinera.operators.series import calendar_window, value_at_day_offset, join_as_of
from itinera.session import materialize, materialize_with_metrics

PROVINCE_DAY_KEYS = ("date", "province_id")

# Gamma distribution parameters for the serial interval in days, estimated for Lombardy (Cereda et al., 2020).
SERIAL_INTERVAL_SHAPE = 1.87
SERIAL_INTERVAL_RATE = 0.28
# Gamma prior on the reproduction number, with mean 1 (neither growth nor decline) and standard deviation 1.
_PRIOR_SHAPE, _PRIOR_RATE = 1, 1


def daily_cases(cases: DataFrame) -> DataFrame:
    """Return case counts keyed by province and ``date``."""
    return cases.select("province_id", by_date(), "cases")


def daily_population(population: DataFrame) -> DataFrame:
    """Compute the mean population present per date and province."""
    return population.groupBy(by_date(), "province_id").agg(
        F.avg("n_crisis").alias("population")
    )


def full_outer_join_tables(*tables: DataFrame) -> DataFrame:
    """Full outer join the tables in a single shuffle. Each must have one row per date and province."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    agg_exprs = [
        F.max(name).alias(name)
        for name in unioned.columns
        if name not in PROVINCE_DAY_KEYS
    ]
    return unioned.groupBy(*PROVINCE_DAY_KEYS).agg(*agg_exprs)


def build_daily_panel(
    flows: DataFrame, population: DataFrame, cases: DataFrame
) -> DataFrame:
    """Join population, movement and cases by date and province, with nulls where a source has no data."""
    return full_outer_join_tables(
        daily_population(population), daily_balance(flows), daily_cases(cases)
    )


def build_indicator_panel(health: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pivot the four health indicators per province and date, and add hospital admissions per case."""
    totals = [
        rounded(F.sum(F.when(F.col("indicator") == name, F.col("cases")))).alias(name)
        for name in INDICATORS
    ]
    panel = (
        health_by_province(health, lookup)
        .groupBy("province_id", by_date())
        .agg(*totals)
    )
    return panel.withColumn(
        "admission_ratio", ratio("ricoveri", positive_or_null("positivi"))
    )


def compute_incidence(cases: DataFrame, population: DataFrame) -> DataFrame:
    """Compute cases per 100,000 residents using the baseline population as of each date, and rank provinces per date."""
    baselines = (
        population.filter(F.isnotnull("n_baseline"))
        .groupBy("province_id", by_date())
        .agg(
            F.sum("n_baseline").alias("baseline_total"), F.count("*").alias("n_reports")
        )
    )
    joined = join_as_of(daily_cases(cases), baselines, ["province_id"], "date")
    scaled_cases = F.col("cases") * F.col("n_reports")
    baseline_total = positive_or_null("baseline_total")
    rates = joined.select(
        *PROVINCE_DAY_KEYS,
        "cases",
        ratio("baseline_total", "n_reports").alias("residents"),
        ratio(100_000 * scaled_cases, baseline_total).alias("incidence"),
        F.when(
            baseline_total.isNotNull(), fraction_digits(scaled_cases, baseline_total)
        ).alias("exact"),
    )
    ranked = with_descending_rank(materialize(rates), "date", "exact", "incidence")
    return ranked.select(
        *PROVINCE_DAY_KEYS,
        "cases",
        "residents",
        "incidence",
        F.col("rank").alias("incidence_rank"),
    )


def weekly_growth(cases: DataFrame) -> DataFrame:
    """Compute the ratio of cases to those exactly seven days earlier, and the implied doubling time in days."""
    lagged = daily_cases(cases).withColumn(
        "cases_week_before", value_at_day_offset("cases", -7, ["province_id"])
    )
    with_growth = lagged.withColumn(
        "growth",
        ratio(positive_or_null("cases"), positive_or_null("cases_week_before")),
    )
    return with_growth.withColumn(
        "doubling_days", ratio(F.lit(7 * math.log(2)), F.log("growth"))
    )


def estimate_reproduction_numbers(
    cases: DataFrame,
    infectious_days: int = 14,
    min_coverage: float = 0.8,
    min_pressure: float = 4.5,
) -> DataFrame:
    """Estimate the effective reproduction number over a trailing 7-day window (Cori et al., 2013).

    Infection ``pressure`` is the mean of the preceding days' cases, weighted by the serial interval. Missing days
    are treated as unknown rather than 0, so a day is included only if at least ``min_coverage`` of that weight
    was reported. Every day with a value gets an output row. The estimate is null if the window's total pressure
    is below ``min_pressure``, as there are then too few prior cases to attribute transmission to.
    """
    lags = range(1, infectious_days + 1)
    density = [
        lag ** (SERIAL_INTERVAL_SHAPE - 1) * math.exp(-SERIAL_INTERVAL_RATE * lag)
        for lag in lags
    ]
    weight = F.element_at(
        F.lit([value / sum(density) for value in density]),
        F.datediff("date", "earlier.date"),
    )
    province_window = calendar_window(["province_id"])
    is_valid = F.col("cases") >= 0
    valid_report = F.when(is_valid, F.struct("date", "cases"))
    prior_reports = F.collect_list(valid_report).over(
        province_window.rangeBetween(-infectious_days, -1)
    )
    exploded = (
        daily_cases(cases)
        .withColumn("before", prior_reports)
        .withColumn("earlier", F.explode_outer("before"))
    )
    pressure = F.when(
        is_valid & (F.sum(weight) >= min_coverage),
        F.sum(weight * F.col("earlier.cases")) / F.sum(weight),
    )
    pressures = exploded.groupBy("province_id", "date", "cases").agg(
        pressure.alias("pressure")
    )
    window_7d = province_window.rangeBetween(-6, 0)
    case_sum = F.sum(F.when(F.isnotnull("pressure"), F.col("cases"))).over(window_7d)
    pressure_sum = F.sum("pressure").over(window_7d)
    shape = _PRIOR_SHAPE + case_sum
    rate = F.when(pressure_sum >= min_pressure, _PRIOR_RATE + pressure_sum)
    return pressures.select(
        "province_id",
        "date",
        (shape / rate).alias("reproduction_number"),
        (F.sqrt(shape) / rate).alias("std_error"),
    )


def wave_timing(cases: DataFrame) -> DataFrame:
    """Find the dates when each province's cases first reached 10% of their peak, peaked, and fell to half the peak."""
    peak_window = Window.partitionBy("province_id").orderBy(F.desc("cases"), "date")
    with_peaks = daily_cases(cases).withColumns(
        {
            "peak_cases": F.first("cases").over(peak_window),
            "peak_date": F.first("date").over(peak_window),
        }
    )
    date = F.col("date")
    count = F.col("cases")
    peak = F.col("peak_cases")
    waves, metrics = materialize_with_metrics(
        with_peaks.filter(peak > 0)
        .groupBy("province_id")
        .agg(
            F.min(F.when(10 * count >= peak, date)).alias("onset_date"),
            F.min("peak_date").alias("peak_date"),
            F.min(peak).alias("peak_cases"),
            F.min(
                F.when((date > F.col("peak_date")) & (2 * count <= peak), date)
            ).alias("halved_date"),
            F.sum(count).alias("total_cases"),
        ),
        first_peak=F.min(F.unix_date("peak_date")),
    )
    return waves.withColumn(
        "days_behind_first",
        F.unix_date("peak_date") - F.lit(metrics["first_peak"]).cast("int"),
    )


def estimate_imported_cases(
    flows: DataFrame, population: DataFrame, cases: DataFrame
) -> DataFrame:
    """Estimate daily imported cases per province, assuming travellers have their origin's per-capita case rate."""
    rates = (
        daily_population(population)
        .filter(F.col("population") > 0)
        .join(daily_cases(cases), list(PROVINCE_DAY_KEYS))
        .select(
            "date",
            F.col("province_id").alias("start_id"),
            ratio("cases", "population").alias("rate"),
        )
    )
    trips = sum_by_key(
        flows.filter(is_interprovincial()), [by_date(), *PAIR_KEYS], ["n_crisis"]
    )
    arrivals = skew_join(trips, rates, ["date", "start_id"], "left")
    return arrivals.groupBy("date", F.col("end_id").alias("province_id")).agg(
        F.sum("n_crisis").alias("inflow"),
        sum_where(F.isnotnull("rate"), "n_crisis").alias("covered_inflow"),
        F.sum(F.col("n_crisis") * F.col("rate")).alias("imported_cases"),
    )


def lag_correlation(
    flows: DataFrame, cases: DataFrame, max_lag_days: int = 21, min_pairs: int = 7
) -> DataFrame:
    """Compute the correlation between the mobility ratio and subsequent case growth, per province and lag.

    Lags are exploded and aggregated within each province's partition, so the exploded rows are never shuffled.
    """
    series = full_outer_join_tables(
        mobility_ratios(flows).select(*PROVINCE_DAY_KEYS, "mobility_ratio"),
        weekly_growth(cases).select(*PROVINCE_DAY_KEYS, "growth"),
    )
    growth = F.when(
        F.isnotnull("growth"), F.struct(F.col("date").alias("later"), "growth")
    )
    future_growth = F.collect_list(growth).over(
        calendar_window(["province_id"]).rangeBetween(0, max_lag_days)
    )
    pairs = (
        series.withColumn("ahead", future_growth)
        .filter(F.isnotnull("mobility_ratio"))
        .select(*PROVINCE_DAY_KEYS, "mobility_ratio", F.inline("ahead"))
    )
    corr_cols = ("mobility_ratio", "growth")
    stddev_x, stddev_y = (
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in corr_cols
    )
    correlations = pairs.groupBy(
        "province_id", F.datediff("later", "date").alias("lag_days")
    ).agg(
        F.count("*").alias("n_pairs"),
        ratio(F.covar_pop(*corr_cols), stddev_x * stddev_y).alias("correlation"),
    )
    return correlations.filter(F.col("n_pairs") >= min_pairs)
