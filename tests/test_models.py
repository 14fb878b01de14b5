"""Test the models on synthetic data with known ground truth."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from itinera.analysis import clusters, forecast, imputation, lockdown, regimes
from itinera.sources.datasets import MOVEMENT
from tests.support import (
    FLOW_SCHEMA,
    assert_rows_equal,
    at,
    query_cleaned_tables,
    create_df,
    date_for_day,
    collect_rows,
    sample_folder,
)

CASES_SCHEMA = "province_id string, date_time timestamp_ntz, cases bigint"
POPULATION_SCHEMA = (
    "date_time timestamp_ntz, province_id string, n_baseline bigint, n_crisis bigint"
)


def simulate_epidemic(spark, effect: float, lag_days: int = 7, n_days: int = 56):
    """Return flow, population and case DataFrames where each province's daily case growth depends on lagged mobility."""
    rng = np.random.default_rng(0)
    flows = []
    population = []
    cases = []
    for province in map(str, range(60)):
        lockdown_start = rng.integers(15, 35)
        lockdown_mobility = rng.uniform(0.2, 0.6)
        log_cases = math.log(300)
        base_growth = rng.normal(-0.05, 0.01)
        population.append((at(0), province, 1000, 1000))
        for day in range(n_days):
            log_cases += (
                base_growth
                + 0.02 * math.sin(day / 5)
                + effect
                * (lockdown_mobility if day - lag_days >= lockdown_start else 1)
            )
            flows.append(
                (
                    at(day),
                    province,
                    "elsewhere",
                    round(1000 * (lockdown_mobility if day >= lockdown_start else 1)),
                    1000,
                )
            )
            cases.append((province, at(day), int(rng.poisson(math.exp(log_cases)))))
    tables = [
        (flows, FLOW_SCHEMA),
        (population, POPULATION_SCHEMA),
        (cases, CASES_SCHEMA),
    ]
    return [create_df(spark, rows, schema) for rows, schema in tables]


def test_recovers_lockdown_effect_and_lag(spark):
    best_fit = (
        lockdown.estimate_lockdown_effect(*simulate_epidemic(spark, effect=0.12))
        .orderBy(F.desc("r_squared"))
        .first()
    )
    assert (best_fit.lag_days, best_fit.n_provinces) == (7, 60)
    assert best_fit.effect == pytest.approx(0.12, rel=0.05)
    assert best_fit.travel_fall == pytest.approx(0.6, abs=0.05)
    assert (
        0
        < best_fit.reduction_low
        < 0.12 * best_fit.travel_fall
        < best_fit.reduction_high
    )


def test_confidence_interval_contains_zero_when_lockdown_has_no_effect(spark):
    fit = lockdown.estimate_lockdown_effect(
        *simulate_epidemic(spark, effect=0), lags=[7]
    ).first()
    assert fit.reduction_low < 0 < fit.reduction_high


def test_standard_error_is_null_with_only_two_provinces(spark):
    flows_df, population_df, cases_df = simulate_epidemic(spark, effect=0.12)
    fit = lockdown.estimate_lockdown_effect(
        flows_df, population_df, cases_df.where("province_id IN ('0', '1')"), lags=[7]
    ).first()
    assert (fit.n_provinces, fit.std_error, fit.reduction_low) == (2, None, None)


@pytest.mark.query("lockdown_effect_on_cases")
def test_lockdown_query_estimates_are_within_confidence_intervals(result, data_dir):
    assert len(result) > 0 or data_dir != sample_folder("sf0.01")
    for fit in result.to_pandas().itertuples():
        assert fit.reduction_low < fit.growth_reduction < fit.reduction_high


def test_forecast_outperforms_naive_baseline_without_holdout_leakage(spark):
    flows_df, _, cases_df = simulate_epidemic(spark, effect=0.12, n_days=45)
    forecast_rows = collect_rows(forecast.forecast_holdout(flows_df, cases_df))
    assert sum(abs(row[4] - row[2]) for row in forecast_rows) < sum(
        abs(row[3] - row[2]) for row in forecast_rows
    )
    holdout_scale = F.when(
        F.col("date_time").cast("date") >= date_for_day(38), 9
    ).otherwise(1)
    perturbed_forecast_df = forecast.forecast_holdout(
        flows_df.withColumn("n_crisis", F.col("n_crisis") * holdout_scale),
        cases_df.withColumn("cases", F.col("cases") * holdout_scale),
    )
    assert_rows_equal(
        perturbed_forecast_df.drop("actual"),
        [row[:2] + row[3:] for row in forecast_rows],
    )


def test_forecast_uses_damped_trend_after_province_stops_reporting(spark):
    history_rows = [
        ("A", date_for_day(day), round(1000 * 1.05**day), None) for day in range(20)
    ]
    history_df = create_df(
        spark,
        history_rows,
        "province_id string, date date, cases bigint, mobility_ratio double",
    )
    targets_df = create_df(
        spark,
        [("A", date_for_day(day)) for day in range(26, 32)],
        "province_id string, date date",
    )
    growth_rates = np.diff(
        np.log(
            [
                row[-1]
                for row in sorted(
                    collect_rows(forecast.forecast(history_df, targets_df))
                )
            ]
        )
    )
    assert (growth_rates > 0).all() and (np.diff(growth_rates) < 0).all()


def test_imputation_of_withheld_counts_outperforms_naive_baselines(spark):
    rng = np.random.default_rng(0)
    ground_truth = {}
    records = []
    for origin, destination in np.ndindex(20, 25):
        baseline = round(rng.lognormal(3.5, 1)) + 1
        for day in range(20):
            key = (at(day), f"o{origin}", f"d{destination}")
            count = int(rng.poisson(baseline * (1 - day / 25)))
            if rng.random() < (0.6 if count < 10 else 0.01):
                ground_truth[key], count = count, None
            records.append((*key, baseline, count))
    imputed_df = imputation.with_estimates(
        create_df(spark, records, MOVEMENT.schema)
    ).dropna(subset="estimate")
    actual, baseline, estimate = np.array(
        [(ground_truth[row[:3]], row[3], row[5]) for row in collect_rows(imputed_df)]
    ).T
    assert len(actual) == len(ground_truth)
    assert estimate.sum() == pytest.approx(actual.sum(), rel=0.08)
    assert abs(estimate - actual).mean() < 0.75 * min(
        abs(fill_value - actual).mean() for fill_value in (0, 5, baseline)
    )


@pytest.mark.query("withheld_flow_imputation")
def test_completed_outflows_equal_observed_plus_imputed_totals(result, data_dir):
    outflows = list(result.to_pandas().itertuples(index=False))
    daily_totals = query_cleaned_tables(
        data_dir, "SELECT date, start_id, sum(n_crisis)::BIGINT FROM flows GROUP BY ALL"
    )
    assert_rows_equal(
        [row[:3] for row in outflows if row.observed],
        [row for row in daily_totals if row[2]],
    )
    assert all(row.completed == row.observed + row.imputed for row in outflows)
    assert all((row.imputed > 0) == (row.n_withheld > 0) for row in outflows)


@pytest.mark.parametrize(
    ("leaving", "phases"),
    [
        ([1, 1], [1, 2]),
        ([1, 1, 1, 1, 1], [1, 2, 3, 3, 3]),
        ([1, 1, 1, 6, 6], [1, 2, 2, 3, 3]),
        ([1, 1, 6, 6, 2], [1, 1, 2, 2, 3]),
    ],
)
def test_segmentation_breaks_ties_by_earliest_breakpoints(spark, leaving, phases):
    rows = [
        (at(2 * day), "A", end, n, None)
        for day, outflow in enumerate(leaving)
        for end, n in (("A", 2), ("B", outflow))
    ]
    expected = [(date_for_day(2 * day), phase) for day, phase in enumerate(phases)]
    assert_rows_equal(
        regimes.segment_phases(create_df(spark, rows, FLOW_SCHEMA)), expected
    )


def test_assigns_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    rows = [
        (at(0), "B", "X", 1, 5),
        (at(1), "A", "X", 1, 9),
        (at(5, 16), "C", "X", 1, 2),
        (at(0), "D", "D", 1, 2),
    ]
    actual_df = clusters.cluster_profiles(
        clusters.build_departure_profiles(create_df(spark, rows, FLOW_SCHEMA))
    )
    assert_rows_equal(actual_df, [("A", "A", 0), ("B", "A", 0), ("C", "C", 0)])
