"""Preparation stage: build the province tables and movement views from the typed tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.operators import flows, provinces
from itinera.operators.provinces import ALIAS_KINDS, POLYGON_IDS, alias_table
from itinera.plans.ingest import health_table, load_dataset
from itinera.sources.datasets import MOVEMENT, POPULATION, Dataset
from itinera.sources.folders import DeliveryFolder
from itinera.sources.lookups import LOOKUP_TABLE
from itinera.sources.warehouse import Warehouse

FLOWS_TABLE = "movement_prov"
POPULATION_TABLE = "population_prov"
CASES_TABLE = "covid_prov"

MOVEMENT_VIEWS = {
    "movement_prov_totalfrom": flows.slot_outflows,
    "movement_prov_totalday": flows.daily,
    "movement_prov_totalday_totalfrom": flows.daily_outflows,
    "movement_daily_probabilities": flows.daily_probabilities,
    "movement_total_probabilities": flows.overall_probabilities,
    "movement_weekra_probabilities": flows.week_shares,
}
_SAME_GRAIN_VIEWS = {
    "movement_prov_totalday": (
        "movement_daily_probabilities",
        "movement_weekra_probabilities",
    )
}


def publish_view(name: str, province_flows: DataFrame) -> DataFrame:
    """Register the named movement view as a temporary view and return it."""
    view_df = MOVEMENT_VIEWS[name](province_flows)
    view_df.createOrReplaceTempView(name)
    return view_df


def publish_warehouse(warehouse: Warehouse) -> None:
    """Register all warehouse tables as temporary views, plus the movement views if the flows table exists."""
    for table in warehouse.tables():
        warehouse.read(table).createOrReplaceTempView(f"`{table}`")
    if warehouse.exists(FLOWS_TABLE):
        province_flows = warehouse.read(FLOWS_TABLE)
        for name in MOVEMENT_VIEWS:
            publish_view(name, province_flows)


def alias_tables(lookup: DataFrame) -> dict[str, DataFrame]:
    """Return the three tables that map provider IDs or names to province codes, keyed by table name."""
    return {kind.table: alias_table(lookup, kind) for kind in ALIAS_KINDS}


def summarise(dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``kind``, row count and ``total`` people or cases for the given tables and six movement views.

    Views with the same grain as the daily flows reuse that row count instead of being evaluated.
    """

    def build_summary(name: str, df: DataFrame) -> DataFrame:
        measure = next(
            (column for column in ("n_crisis", "cases") if column in df.columns), None
        )
        total = F.sum(measure) if measure else F.lit(None).cast("bigint")
        stats_df = df.select(F.count("*").alias("n_rows"), total.alias("total"))
        exploded_df = stats_df.withColumn(
            "object_name", F.explode(F.lit([name, *_SAME_GRAIN_VIEWS.get(name, ())]))
        )
        kind = F.lit("view" if name in MOVEMENT_VIEWS else "table").alias("kind")
        object_total = F.when(F.col("object_name") == name, F.col("total"))
        return exploded_df.select(
            "object_name", kind, "n_rows", object_total.alias("total")
        )

    same_grain_views = {name for names in _SAME_GRAIN_VIEWS.values() for name in names}
    return reduce(
        DataFrame.union,
        [
            build_summary(name, df)
            for name, df in dfs_by_name.items()
            if name not in same_grain_views
        ],
    )


def prepare(
    movement_df: DataFrame,
    population_df: DataFrame,
    cases_df: DataFrame,
    lookup: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Rebuild the six province tables from typed rows and register the six movement views.

    Returns one row per table and view, with its row count and total people or cases.
    """
    consolidated = {
        FLOWS_TABLE: provinces.consolidate_flows(movement_df, lookup),
        POPULATION_TABLE: provinces.consolidate_population(population_df, lookup),
        CASES_TABLE: provinces.consolidate_cases(cases_df, lookup),
    }
    tables = warehouse.replace_all(
        consolidated | alias_tables(lookup), by_day=consolidated
    )
    return summarise(
        tables
        | {name: publish_view(name, tables[FLOWS_TABLE]) for name in MOVEMENT_VIEWS}
    )


def prepare_warehouse(source: Warehouse, target: Warehouse) -> DataFrame:
    """Run :func:`prepare` on the cleaning stage's output. ``source`` and ``target`` may be the same warehouse."""
    table_names = (
        MOVEMENT.table,
        POPULATION.table,
        health_table("positivi"),
        LOOKUP_TABLE,
    )
    return prepare(*[source.read(name) for name in table_names], target)


def files_to_week_shares(
    delivery: DeliveryFolder,
    lookup: DataFrame,
    warehouse: Warehouse,
    dataset: Dataset = MOVEMENT,
) -> DataFrame:
    """Clean and prepare only the movement data, and return the daily flows with their centred-week shares."""
    movement_df = load_dataset(delivery, dataset, warehouse)
    tables = {
        FLOWS_TABLE: provinces.consolidate_flows(movement_df, lookup),
        POLYGON_IDS.table: alias_table(lookup, POLYGON_IDS),
    }
    return flows.daily_with_week_shares(
        warehouse.replace_all(tables, by_day=[FLOWS_TABLE])[FLOWS_TABLE]
    )
