"""Tests that streaming queries converge to the batch result regardless of micro-batch boundaries or restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from itinera.sources.datasets import MOVEMENT, POPULATION
from itinera.sources.raw_tables import LOOKUP_SCHEMA
from itinera.streaming import movement, population, queries
from tests.support import create_arrow_table, assert_rows_equal, at


def append_parquet_file(data_dir: Path, table_name: str, arrow_table) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def test_late_rows_create_merge_and_retract_alerts(spark, tmp_path, warehouse):
    def ingest_and_get_alerts(slots, n_crisis: str):
        rows = [
            (
                "x",
                2,
                at(9),
                "IT",
                f"{at(0, 8 * slot):%F %R}",
                "Lodi",
                "100",
                n_crisis,
                "",
                "",
            )
            for slot in slots
        ]
        append_parquet_file(
            tmp_path,
            POPULATION.raw_table,
            create_arrow_table(rows, POPULATION.raw_schema),
        )
        alerts = queries.stream_population_drop_alerts(
            spark, str(tmp_path), warehouse.folder
        )
        return alerts.select("run_start", "n_slots")

    pq.write_table(
        create_arrow_table([(None, "Lodi", None, "LO")], LOOKUP_SCHEMA),
        tmp_path / "province_lookup.parquet",
    )
    assert_rows_equal(
        ingest_and_get_alerts([1, 2, *range(4, 16)], "84"), [(at(1, 8), 12)]
    )
    assert_rows_equal(ingest_and_get_alerts([3], "84"), [(at(0, 8), 15)])
    assert_rows_equal(ingest_and_get_alerts(range(0, 16, 3), "86"), [])


def test_outflow_per_capita_handles_missing_keys_duplicates_and_late_fractional_counts(
    spark, tmp_path, warehouse
):
    def ingest_and_get_outflow(trips, population_rows):
        for dataset, records, extra_fields in (
            (MOVEMENT, trips, ()),
            (POPULATION, population_rows, ("", "")),
        ):
            rows = [
                (
                    "x",
                    2,
                    at(9),
                    "IT",
                    f"{at(day):%F %R}",
                    *keys,
                    "",
                    n_crisis,
                    *extra_fields,
                )
                for day, *keys, n_crisis in records
            ]
            append_parquet_file(
                tmp_path,
                dataset.raw_table,
                create_arrow_table(rows, dataset.raw_schema),
            )
        return queries.stream_outflow_per_head(spark, str(tmp_path), warehouse.folder)

    lookup = [
        ("1||3", "Lodi|", None, "LO"),
        ("2", "Pavia|Pavia", None, "PV"),
        (None, None, None, "MI"),
    ]
    pq.write_table(
        create_arrow_table(lookup, LOOKUP_SCHEMA), tmp_path / "province_lookup.parquet"
    )
    assert_rows_equal(ingest_and_get_outflow([], []), [])
    invalid_trips = [
        (0, None, "2", "9"),
        (0, "1", None, "9"),
        (0, "", "2", "9"),
        (0, "1", "2", None),
    ]
    assert_rows_equal(
        ingest_and_get_outflow(
            invalid_trips, [(0, None, "9"), (0, "", "9"), (0, "Como", "9")]
        ),
        [],
    )
    trips = [*[(0, "1", "2", "1.25")] * 2, (0, "2", "2", "7"), (1, "2", "3", "1.5")]
    unchanged_rows = [(at(0), "PV", 0, 0, None), (at(1), "PV", 2, 8, 0.25)]
    population_rows = [
        (0, "Lodi", "10"),
        (0, "Pavia", "0"),
        (1, "Pavia", "4"),
        (2, "Lodi", "5"),
    ]
    assert_rows_equal(
        ingest_and_get_outflow(trips, population_rows),
        [*unchanged_rows, (at(0), "LO", 2, 10, 0.2)],
    )
    updated_outflow = ingest_and_get_outflow(
        [(0, "3", "2", "0.5"), (3, "1", "2", "1")], [(3, "Lodi", "2")]
    )
    assert_rows_equal(
        updated_outflow,
        [*unchanged_rows, (at(0), "LO", 3, 10, 0.3), (at(3), "LO", 1, 2, 0.5)],
    )
