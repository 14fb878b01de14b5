"""Tests for query plan properties that affect scalability but are not visible in the results."""

import re
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera import catalog, session
from itinera.analysis import imputation, mobility
from itinera.operators import flows, graphs, markov, provinces
from itinera.sources.datasets import MOVEMENT, POPULATION
from itinera.sources.raw_tables import LOOKUP_SCHEMA, RawTables
from itinera.streaming import population
from itinera.streaming.batches import SlotSums
from tests.support import (
    FLOW_SCHEMA,
    assert_rows_equal,
    at,
    create_df,
    date_for_day,
    settings,
)

# Make Spark plan a few hundred thousand rows as it would a table too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "100",
}


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the input column names of the plan's shuffle exchanges."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput.*", plan)))
    )


def create_skewed_origin_df(spark, origin_col: str, destination_col: str) -> DataFrame:
    """Create a DataFrame in which one origin accounts for a third of the rows."""
    return spark.range(0, 200_000, numPartitions=8).selectExpr(
        "TIMESTAMP_NTZ '2024-02-05 08:00:00' AS date_time",
        f"string(IF(id % 3 = 0, 0, id % 2000)) AS {origin_col}",
        f"string(id div 3) AS {destination_col}",
        "id AS n_baseline",
        "id AS n_crisis",
    )


def test_province_mapping_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark):
    lookup = create_df(
        spark,
        [(str(index), None, None, f"P{index}") for index in range(2000)],
        LOOKUP_SCHEMA,
    )
    with settings(spark, LARGE_SCALE_CONF):
        movement = create_skewed_origin_df(spark, "start_polygon_id", "end_polygon_id")
        plan = get_final_plan(provinces.consolidate_flows(movement, lookup))
    assert "Broadcast" not in plan
    assert "skew=true" in plan


def test_overall_probabilities_use_skew_join(spark):
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_final_plan(
            flows.overall_probabilities(
                create_skewed_origin_df(spark, "start_id", "end_id")
            )
        )


@pytest.mark.parametrize(
    ("name", "max_shuffles"),
    [
        ("daily_flows", 2),
        ("centred_week_flow_shares", 2),
        ("daily_movement_probabilities", 5),
        ("rolling_week_transfer_matrix", 6),
        ("transfer_matrix_drift", 6),
        ("approx_flow_quantiles", 1),
    ],
)
def test_movement_is_scanned_once_with_predicate_pushdown_and_column_pruning(
    spark, dirty_dir, name, max_shuffles
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(catalog.discover_queries()[name](spark, dirty_dir))
    (scan,) = re.findall(r"FileScan.*movement_rows.*", plan)
    assert "EqualTo(country,IT)" in scan
    assert "file_name" not in scan
    assert len(re.findall(r"- Exchange ", plan)) <= max_shuffles
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_markov_propagation_salts_hub_joins_with_one_shuffle_per_step(spark):
    nodes = spark.range(3000).select(
        F.col("id").alias("node"), F.lit(1.0).alias("amount_0")
    )
    matrix = spark.range(3000).selectExpr(
        "stack(3, 0L, id, 1 / 3000, false, id, 0L, 0.5D, false, id, id, 0D, true)"
    )
    matrix = matrix.toDF("src", "dst", "weight", "carries")
    nodes = session.materialize(
        markov.with_copy_counts(nodes, matrix, edges_per_copy=300)
    )
    salted_matrix = session.materialize(markov.split_hubs(matrix, nodes))
    assert (
        salted_matrix.groupBy("src", "src_copy").count().agg(F.max("count")).first()[0]
        < 400
    )
    propagated = markov.propagate_steps(
        markov.explode_copies(nodes), salted_matrix, [F.col("weight")] * 2
    )
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_final_plan(propagated)
    assert len(re.findall(r"Join.* \[src#\w+, src_copy#", plan)) == 2
    assert len(re.findall(r"- Exchange hashpartitioning\(dst", plan)) == 2
    amounts = propagated.filter("copy = 0 AND node < 2").drop("copy")
    hub_amount = 1500 + 1 / 3000
    assert_rows_equal(
        amounts,
        [
            (0, 1, hub_amount, hub_amount / 3000 + (hub_amount + 2999 / 3000) / 2),
            (1, 1, 1 / 3000, hub_amount / 3000),
        ],
    )


def test_date_range_read_prunes_partitions(spark, warehouse):
    rows = [(at(day, 8), "A", "B", day, None) for day in range(10)]
    assert_rows_equal(
        warehouse.replace_by_day("flows", create_df(spark, rows, FLOW_SCHEMA)), rows
    )
    filtered_flows = replace(warehouse, days=(date_for_day(2), date_for_day(4))).read(
        "flows"
    )
    assert_rows_equal(filtered_flows, rows[2:5])
    assert re.search(
        r"PartitionFilters: \[[^]]*day#\d+ >= 2024-02-07",
        get_final_plan(filtered_flows),
    )


def test_iterative_job_keeps_only_last_checkpoint(spark, tmp_path):
    edges = create_df(
        spark,
        [(str(n), str(n + 1), 1.0) for n in range(4)],
        "src string, dst string, length double",
    )
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            distances = graphs.shortest_paths(
                create_df(spark, [("0",)], "node string"), edges
            )
    assert distances.count() == 5
    assert len(list(tmp_path.glob("*/step-*"))) == 1


def test_drop_materialized_does_not_delete_warehouse_tables(spark, warehouse):
    session.drop_materialized(warehouse.replace("kept", spark.range(3)))
    assert Path(warehouse.path("kept")).exists()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = session.materialize(spark.range(0, 1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_shared_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_folder(spark)


def test_imputation_joins_scales_once_and_preserves_observed_counts(spark):
    rows = [
        (at(0), "1", "2", 100, 50),
        (at(0), "1", "3", None, None),
        (at(1), "1", "2", None, 7),
    ]
    estimated = imputation.with_estimates(create_df(spark, rows, MOVEMENT.schema))
    assert not re.search("Join|Exchange", get_final_plan(estimated))
    assert_rows_equal(
        estimated, [(*row, 5.0 if row[-1] is None else None) for row in rows]
    )


def test_spelling_patterns_of_small_lookup_are_not_broadcast(spark, dirty_dir):
    plan = get_final_plan(
        catalog.discover_queries()["suggest_alias_matches"](spark, dirty_dir)
    )
    assert re.findall(r"(\w+Join).*pattern#", plan) == ["SortMergeJoin"]


def test_drift_avoids_hash_aggregate_by_pair_and_day(spark):
    trips = [
        (0, 0, "B", 1),
        (0, 8, "B", 2),
        (0, 0, "C", 1),
        (7, 0, "B", 1),
        (7, 8, "D", 1),
        (7, 0, "C", 0),
    ]
    rows = [
        (at(day, hour), "A", destination, count, None)
        for day, hour, destination, count in trips
    ]
    drift = mobility.matrix_drift(create_df(spark, rows, FLOW_SCHEMA))
    assert not re.search(r"HashAggregate\(keys=\[[^]]*end_id", get_final_plan(drift))
    assert_rows_equal(drift, [(date_for_day(7), "A", 0.5, 1, 1)])


def test_rolling_matrix_uses_skew_join_without_shuffling_key_hash(spark):
    with settings(spark, LARGE_SCALE_CONF):
        matrix = mobility.rolling_transfer_matrix(
            create_skewed_origin_df(spark, "start_id", "end_id"), days_either_side=1
        )
        shuffled_columns = get_shuffled_columns(matrix)
        plan = get_final_plan(matrix)
    assert "n_crisis_total" in shuffled_columns
    assert "_key_hash" not in shuffled_columns
    assert "skew=true" in plan
    assert "Broadcast" not in plan


def test_rolling_matrix_handles_null_keys_duplicates_and_zero_totals(spark):
    rows = [
        *[(at(0), "A", "B", 1, None)] * 2,
        (at(3, 8), "A", None, 6, 5),
        (at(4), "A", "C", -6, None),
        (at(0), "", "A", None, 2),
        (at(0), None, "B", 9, 9),
        (None, "A", "B", 9, 9),
    ]
    expected = [
        (date_for_day(0), "", "A", None, 1),
        (date_for_day(0), "A", "B", 0.25, None),
        (date_for_day(0), "A", None, 0.75, 1),
        (date_for_day(3), "A", "B", 1, None),
        (date_for_day(3), "A", "C", -3, None),
        (date_for_day(3), "A", None, 3, 1),
        (date_for_day(4), "A", "C", None, None),
        (date_for_day(4), "A", None, None, 1),
    ]
    assert_rows_equal(
        mobility.rolling_transfer_matrix(create_df(spark, rows, FLOW_SCHEMA)), expected
    )
    assert_rows_equal(
        mobility.rolling_transfer_matrix(create_df(spark, [], FLOW_SCHEMA)), []
    )


def test_drift_uses_skew_join_and_joins_only_days_with_flows(spark):
    shifted_date_time = F.expr("date_time + INTERVAL 7 DAYS * (n_crisis div 2000 % 2)")
    with settings(spark, LARGE_SCALE_CONF):
        drift = mobility.matrix_drift(
            create_skewed_origin_df(spark, *flows.PAIR_KEYS).withColumn(
                "date_time", shifted_date_time
            )
        )
        shuffled_columns = get_shuffled_columns(drift)
        plan = get_final_plan(drift)
    assert "Generate" not in plan
    assert "earlier_total" in shuffled_columns
    assert "_key_hash" not in shuffled_columns
    assert "skew=true" in plan
    assert "Broadcast" not in plan


def test_drift_handles_null_keys_duplicates_and_disjoint_destinations(spark):
    trips_by_origin = {
        "steady": [
            (0, "B", 1),
            (0, "B", 1),
            (0, None, 1),
            (7, "B", 6),
            (7, None, 3),
            (None, "B", 9),
        ],
        "moved": [
            (0, "B", 1),
            (0, "C", 2),
            (7, "D", 5),
            (7, "B", None),
            (7, "C", 2),
            (7, "C", -3),
        ],
        "": [(0, "B", 3), (0, "C", 1), (7, "B", 1)],
        "no_week_apart": [(0, "B", 1), (7, "B", 0), (8, "B", 1), (14, "B", 1)],
        None: [(0, "B", 1), (7, "C", 1)],
    }
    rows = [
        (None if day is None else at(day), origin, destination, count, None)
        for origin, trips in trips_by_origin.items()
        for day, destination, count in trips
    ]
    expected = [
        (date_for_day(7), "steady", 0, 0, 0),
        (date_for_day(7), "moved", 1, 1, 2),
        (date_for_day(7), "", 0.25, 0, 1),
    ]
    assert_rows_equal(
        mobility.matrix_drift(create_df(spark, rows, FLOW_SCHEMA)), expected
    )
    assert_rows_equal(mobility.matrix_drift(create_df(spark, [], FLOW_SCHEMA)), [])


def test_outflow_per_capita_scans_batch_once_and_uses_skew_join(
    spark, tmp_path, warehouse
):
    batch_plans = []

    def capture_plan(_, batch_df: DataFrame, __) -> None:
        batch_plans.append(batch_df._jdf.queryExecution().executedPlan().toString())

    movement = create_skewed_origin_df(spark, *MOVEMENT.keys).selectExpr(
        "'IT' AS country",
        "'2024-02-05 08:00' AS date_time",
        *MOVEMENT.keys,
        "string(n_crisis) AS n_crisis",
    )
    movement.write.parquet(f"{tmp_path}/{MOVEMENT.raw_table}.parquet")
    lookup = create_df(
        spark,
        [(str(index), None, None, f"P{index}") for index in range(2000)],
        LOOKUP_SCHEMA,
    )
    input_streams = map(RawTables(spark, str(tmp_path)).stream, (MOVEMENT, POPULATION))
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.files.maxPartitionBytes": "256k"}
    ):
        with mock.patch.object(SlotSums, "add", capture_plan):
            query = population.maintain_outflow_per_capita(
                *input_streams, lookup, warehouse
            )
            query.awaitTermination()
    (plan,) = batch_plans
    assert re.findall(r"\w*Scan", plan) == ["Scan"]
    assert "skew=true" in query._jsq.explainInternal(False)


def test_slot_sums_reaggregate_only_dates_spanning_multiple_batches(spark, warehouse):
    def add_batch(batch_id: int, *rows: tuple) -> None:
        slot_sums.add(
            create_df(
                spark,
                rows,
                "date_time timestamp_ntz, province_id string, n_crisis float",
            ),
            batch_id,
        )

    slot_sums = SlotSums(warehouse, "people", ["province_id"], ["n_crisis"])
    add_batch(
        0,
        (at(0), "A", 0.5),
        (at(1), None, 1.25),
        (at(1), None, 1.25),
        (at(1), "A", None),
    )
    for _ in range(2):
        add_batch(1, (at(0), "A", 0.5), (at(2), "A", 1.5))
    single_batch_rows = [(at(1), None, 2), (at(1), "A", None), (at(2), "A", 2)]
    assert_rows_equal(
        slot_sums.rounded([date_for_day(day) for day in range(4)]),
        [(at(0), "A", 1), *single_batch_rows],
    )
    assert_rows_equal(slot_sums.rounded([]), [])
    assert not re.search(
        "Exchange|Aggregate",
        get_final_plan(slot_sums.rounded([date_for_day(1), date_for_day(2)])),
    )
