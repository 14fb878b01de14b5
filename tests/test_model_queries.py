"""Test approximate queries and fitted models against exact counts, exhaustive search and holdout data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

from itinera.analysis import queries
from tests.support import (
    assert_rows_equal,
    query_cleaned_tables,
    great_circle_km,
    collect_rows,
)


@pytest.mark.query("approx_distinct_routes")
def test_approx_distinct_routes(result, data_dir):
    rows = query_cleaned_tables(
        data_dir,
        "SELECT date_time::DATE, start_polygon_id, end_polygon_id FROM movement",
    )
    routes_by_date = defaultdict(list)
    for date, *route in rows:
        if None not in route:
            routes_by_date[date].append(tuple(route))
    actual = collect_rows(result)
    assert_rows_equal(
        [row[:2] for row in actual],
        [(date, len(routes)) for date, routes in routes_by_date.items()],
    )
    for date, _, daily_estimate, weekly_estimate in actual:
        weekly_routes = {
            route
            for lag_days in range(7)
            for route in routes_by_date.get(date - timedelta(lag_days), [])
        }
        assert daily_estimate == pytest.approx(len(set(routes_by_date[date])), rel=0.03)
        assert weekly_estimate == pytest.approx(len(weekly_routes), rel=0.03)


@pytest.mark.query("approx_flow_quantiles")
def test_approx_flow_quantiles(result, data_dir):
    statement = """
        SELECT date_time::DATE, list(n_crisis) FROM movement WHERE start_polygon_id <> end_polygon_id GROUP BY ALL
    """
    flows_by_date = {
        date: np.array(values)
        for date, values in query_cleaned_tables(data_dir, statement)
    }
    actual = collect_rows(result)
    assert_rows_equal(
        [row[:2] for row in actual],
        [(date, len(values)) for date, values in flows_by_date.items()],
    )
    for date, _, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in flows_by_date[date]
            assert (flows_by_date[date] < value).mean() <= probability + 0.005
            assert (flows_by_date[date] <= value).mean() >= probability - 0.005


@pytest.mark.query("approx_heavy_tile_routes")
def test_approx_heavy_tile_routes(result, data_dir):
    statement = """
        SELECT start_quadkey, end_quadkey, sum(n_crisis) FROM tile_movement
        WHERE n_crisis > 0 AND start_quadkey <> end_quadkey
            AND regexp_full_match(start_quadkey, '[0-3]{14}') AND regexp_full_match(end_quadkey, '[0-3]{14}')
        GROUP BY ALL
    """
    exact_volumes = Counter(
        {row[:2]: row[2] for row in query_cleaned_tables(data_dir, statement)}
    )
    estimated_volumes = {row[:2]: row[2] for row in collect_rows(result)}
    assert {
        route
        for route, volume in exact_volumes.items()
        if volume >= 0.005 * exact_volumes.total()
    } <= set(estimated_volumes)
    for route, volume in estimated_volumes.items():
        assert exact_volumes[route] >= 0.004 * exact_volumes.total()
        assert volume == pytest.approx(
            exact_volumes[route], abs=0.001 * exact_volumes.total()
        )


@pytest.mark.query("gravity_model_fit")
def test_gravity_model_fit(result, data_dir):
    statement = """
        SELECT date_trunc('week', date_time)::DATE, start_polygon_id, end_polygon_id, avg(n_crisis)
        FROM movement WHERE n_crisis > 0 GROUP BY ALL
    """
    flows = {row[:3]: row[3] for row in query_cleaned_tables(data_dir, statement)}
    region_rows = query_cleaned_tables(
        data_dir, "SELECT polygon_id, latitude, longitude FROM placed_regions"
    )
    coordinates = {row[0]: row[1:] for row in region_rows}
    observations = defaultdict(list)
    for (week, *endpoints), flow in flows.items():
        masses = [flows.get((week, region, region)) for region in endpoints]
        if (
            all(masses)
            and set(endpoints) <= set(coordinates)
            and (distance_km := great_circle_km(*map(coordinates.get, endpoints)))
        ):
            observations[week].append(np.log([math.e, *masses, distance_km, flow]))
    expected = []
    for week, log_values in observations.items():
        features = np.array(log_values)[:, :-1]
        target = np.array(log_values)[:, -1]
        coefficients, _, rank, _ = np.linalg.lstsq(features, target)
        if rank == 4:
            r_squared = 1 - (target - features @ coefficients).var() / target.var()
            expected.append(
                (week, len(log_values), *coefficients.tolist(), float(r_squared))
            )
    assert_rows_equal(result, expected)


def scatter(points: np.ndarray) -> float:
    return float(((points - points.mean(axis=0)) ** 2).sum()) if len(points) else 0.0


def best_kmeans_inertia(points: np.ndarray, n_clusters: int) -> float:
    """Return the lowest inertia across random restarts of Lloyd's algorithm."""
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(200):
        centroids = rng.choice(points, n_clusters, replace=False)
        for _ in range(15):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_inertia = min(
            best_inertia, sum(scatter(points[labels == label]) for label in set(labels))
        )
    return best_inertia


@pytest.mark.query("province_mobility_clusters")
def test_province_mobility_clusters(result, data_dir):
    statement = """
        SELECT start_id, 3 * (isodow(date_time) > 5)::INT + hour(date_time) // 8, sum(n_baseline)::BIGINT
        FROM flows WHERE start_id <> end_id AND n_baseline > 0 GROUP BY ALL
    """
    baseline_totals = defaultdict(lambda: np.zeros(6))
    for province, period, total in query_cleaned_tables(data_dir, statement):
        baseline_totals[province][period] = total
    profiles = {
        province: totals / totals.sum() for province, totals in baseline_totals.items()
    }
    actual = collect_rows(result)
    clusters = defaultdict(list)
    for province, cluster, _ in actual:
        clusters[cluster].append(province)
    assert sorted(row[0] for row in actual) == sorted(profiles)
    assert len(clusters) == min(
        4, len({tuple(profile) for profile in profiles.values()})
    )
    for province, cluster, distance in actual:
        centroid = np.mean([profiles[member] for member in clusters[cluster]], axis=0)
        assert cluster == min(clusters[cluster])
        assert distance == pytest.approx(
            np.linalg.norm(profiles[province] - centroid), abs=1e-12
        )
    if profiles:
        points = np.array(list(profiles.values()))
        assert sum(row[2] ** 2 for row in actual) <= best_kmeans_inertia(
            points, len(clusters)
        ) + 0.03 * scatter(points)


@pytest.mark.query("mobility_regimes")
def test_mobility_regimes(result, data_dir):
    shares = query_cleaned_tables(
        data_dir,
        "SELECT date, dense_rank() OVER (ORDER BY start_id, end_id), share FROM day_shares",
    )
    dates = sorted({row[0] for row in shares})
    vectors = np.zeros((len(dates), max((row[1] for row in shares), default=0)))
    for date, pair_rank, share in shares:
        vectors[dates.index(date), pair_rank - 1] = share
    candidate_breakpoints = combinations(range(1, len(dates)), 2)
    best_breakpoints = min(
        candidate_breakpoints,
        key=lambda breakpoints: sum(map(scatter, np.split(vectors, breakpoints))),
        default=range(1, len(dates)),
    )
    expected = [
        (date, 1 + sum(boundary <= index for boundary in best_breakpoints))
        for index, date in enumerate(dates)
    ]
    assert_rows_equal(result, expected)


def test_case_forecast_model(spark, data_dir, warehouse):
    statement = """
        WITH cut AS (SELECT max(date) - 7 AS cut_off FROM day_cases),
        known AS (
            SELECT province_id, arg_max(cases, date) AS naive FROM day_cases, cut WHERE date <= cut_off GROUP BY ALL
        )
        SELECT province_id, date, cases, naive FROM day_cases JOIN known USING (province_id), cut WHERE date > cut_off
    """
    forecast_rows = collect_rows(
        queries.case_forecast_model(spark, data_dir, warehouse.folder)
    )
    assert_rows_equal(
        [row[:4] for row in forecast_rows], query_cleaned_tables(data_dir, statement)
    )
    assert all(0 <= row[4] < math.inf for row in forecast_rows)
    if (
        query_cleaned_tables(data_dir, "SELECT count(DISTINCT date) FROM day_cases")[0][
            0
        ]
        >= 42
    ):
        model_mae, naive_mae = (
            np.mean([abs(row[column] - row[2]) for row in forecast_rows])
            for column in (4, 3)
        )
        assert model_mae < naive_mae
        assert_rows_equal(
            warehouse.read("case_forecast_errors"),
            [(len(forecast_rows), float(model_mae), float(naive_mae))],
        )
