"""Tests for batch job outputs and idempotency."""

from datetime import datetime
from pathlib import Path

import pytest

from itinera import catalog, sql_equivalents
from itinera.plans import export, prepare, queries, refresh
from itinera.sources.datasets import MOVEMENT
from itinera.sources.raw_tables import LOOKUP_SCHEMA
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    create_df,
    date_for_day,
)

STATEMENTS = sql_equivalents.load_statements()
ALIAS_TABLES = ["fbid2id", "fbname2id", "issname2id"]


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        (
            "prepare_analysis_tables",
            ["covid_prov", *ALIAS_TABLES, "movement_prov", "population_prov"],
        ),
        ("clean_tile_movement", ["movement_tile", "movement_tile_quarantine"]),
        ("refresh_changed_flow_days", ["movement_prov_daily"]),
        (
            "export_daily_transfer_matrices",
            ["transfer_matrices", "transfer_matrices_manifest"],
        ),
    ],
)
def test_job_is_idempotent(spark, dirty_dir, warehouse, name, tables):
    query = catalog.discover_queries()[name]
    query(spark, dirty_dir, warehouse.folder)
    assert_matches_sql(
        query(spark, dirty_dir, warehouse.folder), dirty_dir, STATEMENTS[name]
    )
    assert warehouse.tables() == tables


def test_movement_views_read_from_flows_table(spark, dirty_dir, warehouse):
    queries.prepare_analysis_tables(spark, dirty_dir, warehouse.folder)
    for view in prepare.MOVEMENT_VIEWS:
        assert set(spark.table(view).inputFiles()) == set(
            warehouse.read(prepare.FLOWS_TABLE).inputFiles()
        )


def test_refresh_merges_late_rows_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    def make_raw_row(
        day: int, delivered_at: datetime, end_polygon_id: str = "1"
    ) -> tuple:
        return (
            f"{day}.csv",
            2,
            delivered_at,
            "IT",
            f"{at(day):%F %R}",
            "1",
            end_polygon_id,
            "",
            "0.5",
        )

    lookup_df = create_df(spark, [("1", None, None, "A")], LOOKUP_SCHEMA)
    initial_rows = [make_raw_row(0, at(2)), make_raw_row(1, at(2))]
    late_rows = [
        make_raw_row(1, at(5)),
        make_raw_row(4, at(6)),
        make_raw_row(0, at(6), end_polygon_id="unmapped"),
    ]
    refresh.rebuild_daily_flows(
        create_df(spark, initial_rows, MOVEMENT.raw_schema), lookup_df, warehouse
    )
    first_partition = Path(
        warehouse.path(refresh.DAILY_TABLE), f"date={date_for_day(0)}"
    )
    files_before = set(first_partition.iterdir())
    refresh.refresh_daily_flows(
        create_df(spark, initial_rows + late_rows, MOVEMENT.raw_schema),
        lookup_df,
        warehouse,
        since=at(5),
    )
    stored_df = refresh.stored_daily_flows(warehouse).select(
        "date", "n_crisis", "refreshed"
    )
    assert_rows_equal(
        stored_df,
        [
            (date_for_day(0), 0, False),
            (date_for_day(1), 1, True),
            (date_for_day(4), 0, True),
        ],
    )
    assert set(first_partition.iterdir()) == files_before


def test_export_rejects_probabilities_that_do_not_sum_to_one(spark):
    matrix_df = create_df(
        spark,
        [(date_for_day(0), "A", 0.5), (date_for_day(0), "A", 0.4)],
        "date date, start_id string, probability double",
    )
    with pytest.raises(ValueError, match="add up to 0.9"):
        export.check_row_sums(matrix_df)
