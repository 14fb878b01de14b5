"""Tests for queries that deduplicate their input, using synthetic deliveries with hand-computed results."""

import math

import pytest

from itinera import catalog
from tests.made_up_tables import write_tables
from tests.support import assert_rows_equal, at, date_for_day, collect_rows

LOOKUP = [
    ("1|2", "North|Twin", "a", "A"),
    ("3", "South", "b", "B"),
    ("4", None, "c", "C"),
]


def make_series_rows(
    health_name: str, values: list[float], first_day: int = 0
) -> list[tuple]:
    file_name = f"iss_bydate_{health_name}_positivi.csv"
    return [
        (file_name, str(date_for_day(day)), str(value))
        for day, value in enumerate(values, first_day)
    ]


def add_ingestion_metadata(records: list[tuple], ingestion_day: int) -> list[tuple]:
    return [
        (file_name, line_no, at(ingestion_day), *fields)
        for line_no, (file_name, *fields) in enumerate(records, 2)
    ]


@pytest.fixture(params=["once", "partly_redelivered"])
def run(request, spark, tmp_path):
    """Return a query runner. The redelivered variant duplicates the first file on the same day and a day later."""

    def build_raw_rows(records: list[tuple]) -> list[tuple]:
        redelivered = [
            record
            for record in records
            if record[0] == records[0][0] and request.param != "once"
        ]
        return (
            add_ingestion_metadata(records, 90)
            + add_ingestion_metadata(redelivered, 90)
            + add_ingestion_metadata(redelivered, 91) * 2
        )

    def run_query(query_name: str, **tables: list[tuple]) -> list[tuple]:
        raw_tables = {
            table_name: build_raw_rows(records)
            for table_name, records in tables.items()
        }
        data_dir = write_tables(
            tmp_path,
            province_lookup=LOOKUP,
            province_allow_list=[("a,b,c",)],
            **raw_tables,
        )
        return collect_rows(catalog.discover_queries()[query_name](spark, data_dir))

    return run_query


def test_corrected_flows_use_latest_record_per_key(run):
    records = [
        ("a.csv", "1", "3", "10"),
        ("a.csv", "2", "3", "5"),
        ("a.csv", "1", "3", "20"),
        ("b.csv", "3", "3", "7"),
    ]
    movement = [
        (file_name, "IT", "2024-02-05 08:00", origin, destination, "1", count)
        for file_name, origin, destination, count in records
    ]
    expected = [(date_for_day(0), "A", "B", 25, 2), (date_for_day(0), "B", "B", 7, 1)]
    assert_rows_equal(run("corrected_daily_flows", movement_rows=movement), expected)


POPULATION = [
    ("a.csv", "IT", "2024-02-05 00:00", "Twin", "100", "25", "10", "2.5"),
    ("a.csv", "IT", "2024-02-05 00:00", "Twin", "100", "25", "10", "2.5"),
    ("b.csv", "IT", "2024-02-05 00:00", "North", "400", "150", "5", "1.875"),
    ("b.csv", "IT", "2024-02-05 00:00", "South", "400", "300", "40", "30"),
]


def test_density_is_total_population_over_total_area(run):
    # Province A covers 10 + 10 + 80 square kilometres.
    expected = [(at(0), "A", 6, 2), (at(0), "B", 40, 30)]
    assert_rows_equal(
        run("province_population_density", population_rows=POPULATION), expected
    )


def test_displacement_counts_polygons_with_same_name_and_adjusts_for_coverage(run):
    # Overall coverage is 50%, so the 200 people observed in A scale to 400, against a baseline of 600.
    expected = [(date_for_day(0), "A", 2 / 3, -200), (date_for_day(0), "B", 1.5, 200)]
    assert_rows_equal(
        run("overnight_displacement", population_rows=POPULATION), expected
    )


def test_exposure_includes_every_week_with_colocation_links(run):
    links = [
        ("x_2024-02-05.csv", "1", "1", "0.5"),
        ("x_2024-02-05.csv", "1", "3", "0.25"),
    ]
    links += [
        ("y_2024-02-05.csv", "2", "3", "0.75"),
        ("y_2024-02-05.csv", "1", "4", "1"),
    ]
    links += [("x_2024-02-12.csv", "1", "3", "1")]
    actual = run(
        "colocation_case_exposure",
        colocation_rows=[
            (file_name, "IT", *link, None, None, None) for file_name, *link in links
        ],
        health_rows=make_series_rows("a", [10, 30], first_day=3)
        + make_series_rows("b", [8]),
    )
    assert_rows_equal(
        actual,
        [
            (date_for_day(0), "A", 10, 4, 1, 2 / 3),
            (date_for_day(7), "A", None, None, 0, 0),
        ],
    )


def test_reproduction_number_matches_known_value_and_is_null_without_cases(run):
    weights = [lag**0.87 * math.exp(-0.28 * lag) for lag in range(1, 15)]
    growing_cases = [1000.0] * 14
    while len(growing_cases) < 30:
        growing_cases.append(
            1.5
            * sum(weight * cases for weight, cases in zip(weights, growing_cases[::-1]))
            / sum(weights)
        )
    actual = run(
        "reproduction_number",
        health_rows=make_series_rows("a", growing_cases)
        + make_series_rows("b", [0] * 30)
        + make_series_rows("c", [9] * 30),
    )
    estimates = {
        (province, (date - date_for_day(0)).days): estimate
        for province, date, estimate, _ in actual
    }
    assert len(actual) == len(estimates) == 90
    assert [estimates["A", day] for day in range(20, 30)] == pytest.approx(
        [1.5] * 10, rel=1e-3
    )
    assert {estimates["B", day] for day in range(30)} == {None} and estimates[
        "A", 0
    ] is None
    assert estimates["C", 29] == pytest.approx(1)
