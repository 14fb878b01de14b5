"""Registration of tables and movement views in the Spark catalog, so later sessions can query them by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from itinera.functions.file_names import INDICATORS
from itinera.operators.provinces import ALIAS_KINDS, FLOW_MEASURES
from itinera.plans import ingest, prepare
from itinera.sources import filesystem
from itinera.sources.datasets import (
    DATASETS,
    MOBILITY_DATASETS,
    MOVEMENT,
    POPULATION,
    Dataset,
)
from itinera.sources.folders import DeliveryFolder
from itinera.sources.lookups import LOOKUP_TABLE
from itinera.sources.warehouse import DAY, Warehouse

_PROVINCE_TABLES = (prepare.FLOWS_TABLE, prepare.POPULATION_TABLE, prepare.CASES_TABLE)
_DAY_PARTITIONED_TABLES = (
    *(dataset.table for dataset in MOBILITY_DATASETS),
    *_PROVINCE_TABLES,
)
TABLES = (
    *_DAY_PARTITIONED_TABLES,
    *map(ingest.health_table, INDICATORS),
    LOOKUP_TABLE,
    *(kind.table for kind in ALIAS_KINDS),
)


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _format_per_measure(template: str) -> str:
    return ", ".join(template.format(name) for name in FLOW_MEASURES)


def _view_statements(database: str) -> dict[str, str]:
    """Return SQL definitions of ``prepare.MOVEMENT_VIEWS``, since a catalog can only persist views as SQL.

    Their ``date`` is the partition column of the flows table, so filtering on it prunes partitions.
    """
    flows = _quote_identifier(database, prepare.FLOWS_TABLE)
    daily = _quote_identifier(database, "movement_prov_totalday")
    sums = _format_per_measure("sum({0}) AS {0}")

    def build_probability_query(pairs: str, origin: str) -> str:
        return f"""
            SELECT {origin}, end_id, {_format_per_measure("try_divide(pairs.{0}, totals.{0}) AS {0}_prob")}
            FROM {pairs} pairs JOIN (SELECT {origin}, {sums} FROM {pairs} GROUP BY {origin}) totals USING ({origin})"""

    return {
        "movement_prov_totalfrom": f"SELECT date_time, start_id, {sums} FROM {flows} GROUP BY ALL",
        "movement_prov_totalday": f"SELECT {DAY} AS date, start_id, end_id, {sums} FROM {flows} GROUP BY ALL",
        "movement_prov_totalday_totalfrom": f"SELECT {DAY} AS date, start_id, {sums} FROM {flows} GROUP BY ALL",
        "movement_daily_probabilities": build_probability_query(
            daily, "date, start_id"
        ),
        "movement_total_probabilities": build_probability_query(
            f"(SELECT start_id, end_id, {sums} FROM {flows} GROUP BY ALL)", "start_id"
        ),
        "movement_weekra_probabilities": f"""
            SELECT date, start_id, end_id, {_format_per_measure("try_divide({0}, sum({0}) OVER week) AS {0}_7ddprob")}
            FROM {daily} WINDOW week AS (
                PARTITION BY start_id, end_id ORDER BY unix_date(date) RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING
            )""",
    }


def _register_table(warehouse: Warehouse, database: str, table: str) -> None:
    spark = warehouse.spark
    qualified_name = _quote_identifier(database, table)
    if (
        spark.catalog.tableExists(qualified_name)
        and spark.catalog.getTable(qualified_name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{qualified_name} is not an external table; replacing it could delete its data."
        )
    spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
    location = (
        filesystem.qualify_path(spark, warehouse.path(table))
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    partition_clause = (
        f"PARTITIONED BY ({DAY} date)" if table in _DAY_PARTITIONED_TABLES else ""
    )
    schema_ddl = warehouse.read(table).schema.toDDL()
    spark.sql(
        f"CREATE TABLE {qualified_name} ({schema_ddl}) USING parquet {partition_clause} LOCATION '{location}'"
    )
    if partition_clause:
        spark.catalog.recoverPartitions(qualified_name)


def register(warehouse: Warehouse, database: str) -> None:
    """Register a prepared warehouse's tables and the movement views in a database, replacing existing ones.

    The tables are external, so no data is moved or deleted. Tables partitioned by day expose a ``day`` column.
    """
    spark = warehouse.spark
    location = filesystem.qualify_path(spark, warehouse.folder)
    if filesystem.escape_glob(location) != location:
        raise ValueError(
            f"A catalog would take {location} for a pattern; choose one without brackets or wildcards."
        )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION :location",
        {"location": location},
    )
    for table in filter(warehouse.exists, TABLES):
        _register_table(warehouse, database, table)
    for view, statement in _view_statements(database).items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database, view)} AS {statement}"
        )


def build_database(
    delivery: DeliveryFolder,
    lookup: DataFrame,
    allow_list: DataFrame,
    warehouse: Warehouse,
    database: str,
    datasets: Sequence[Dataset] = DATASETS,
) -> None:
    """Clean a delivery, prepare the province tables, and :func:`register` the result."""
    ingest.load_delivery(delivery, lookup, allow_list, warehouse, datasets)
    prepare.prepare_warehouse(warehouse, warehouse)
    register(warehouse, database)


def report(spark: SparkSession, database: str) -> DataFrame:
    """Return row counts and totals for the province tables, their sources and the views, read from the catalog."""
    source_tables = (MOVEMENT.table, POPULATION.table, ingest.health_table("positivi"))
    table_names = (*source_tables, *_PROVINCE_TABLES, *prepare.MOVEMENT_VIEWS)
    return prepare.summarise(
        {name: spark.table(_quote_identifier(database, name)) for name in table_names}
    )
