"""Streaming query entry points: each processes all available raw data in a folder and returns its output table.

When rerun with the same ``output_dir``, a query resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from itinera.sources.datasets import MOVEMENT, POPULATION
from itinera.sources.raw_tables import RawTables
from itinera.sources.warehouse import Warehouse
from itinera.streaming import movement, population


def stream_daily_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily province flows from the movement stream, including late-arriving rows."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    movement.maintain_daily_flows(
        raw.stream(MOVEMENT), raw.lookup(), warehouse
    ).awaitTermination()
    return movement.stored_daily_flows(warehouse)


def stream_distinct_movement_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the movement stream so that redelivered records are stored only once."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    movement.append_distinct_records(raw.stream(MOVEMENT), warehouse).awaitTermination()
    return movement.stored_distinct_records(warehouse)


def stream_delivery_delays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the movement feed's row counts and delivery delays over 24-hour sliding windows."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    movement.monitor_delays(raw.stream(MOVEMENT), warehouse).awaitTermination()
    return movement.stored_delays(warehouse)


def stream_latest_population(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current population of every polygon from a stream with late and corrected rows."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    population.maintain_latest_population(
        raw.stream(POPULATION), warehouse
    ).awaitTermination()
    return population.stored_latest_population(warehouse)


def stream_population_drop_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert when a province's population stays well below its baseline for three consecutive slots."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    population.maintain_drop_alerts(
        raw.stream(POPULATION), raw.lookup(), warehouse
    ).awaitTermination()
    return population.stored_alerts(warehouse)


def stream_outflow_per_head(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the movement and population streams to compute per-capita outflow."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    streams = raw.stream(MOVEMENT), raw.stream(POPULATION)
    population.maintain_outflow_per_capita(
        *streams, raw.lookup(), warehouse
    ).awaitTermination()
    return population.stored_outflow_per_capita(warehouse)
