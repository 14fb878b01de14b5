"""Tests for checkpoint size and hub splitting in the outbreak simulation."""

from pyspark.sql import DataFrame

from itinera import session
from itinera.analysis import outbreak
from itinera.operators import markov
from tests.support import (
    FLOW_SCHEMA,
    assert_rows_equal,
    at,
    create_df,
    collect_rows,
    settings,
)


def create_ten_province_inputs(spark) -> tuple[DataFrame, DataFrame]:
    """Return three days of flows between all province pairs and the population of each province."""
    pairs = [(start, end) for start in range(10) for end in range(10)]
    flows = [
        (at(day), f"P{start}", f"P{end}", 1 + (start + day) * end, 5 + start)
        for day in (2, 3, 4)
        for start, end in pairs
    ]
    population = [(f"P{index}", 100 + index) for index in range(10)]
    return create_df(spark, flows, FLOW_SCHEMA), create_df(
        spark, population, "province_id string, n_crisis bigint"
    )


def test_flows_are_not_checkpointed_per_scenario_and_step(spark, tmp_path, monkeypatch):
    flows_df, population_df = create_ten_province_inputs(spark)
    monkeypatch.setattr(session, "_remove_work_folder", lambda spark, path: None)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert outbreak.simulate(flows_df, population_df).count() == 60
    assert (
        sum(
            spark.read.parquet(str(step_dir)).count()
            for step_dir in tmp_path.glob("*/step-*")
        )
        < 3 * flows_df.count()
    )


def test_hub_splitting_does_not_change_simulation_results(spark, monkeypatch):
    expected = collect_rows(outbreak.simulate(*create_ten_province_inputs(spark)))
    monkeypatch.setattr(markov, "EDGES_PER_COPY", 4)
    assert_rows_equal(outbreak.simulate(*create_ten_province_inputs(spark)), expected)
