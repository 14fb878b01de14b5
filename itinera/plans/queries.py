"""Batch jobs exposed as queries over a folder of raw tables.

Jobs that persist tables write them to ``output_dir`` (by default, a new folder under the cluster's
shared folder) and return the written data.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.operators.flows import daily
from itinera.operators.provinces import (
    ALIAS_KINDS,
    consolidate_cases,
    consolidate_flows,
    consolidate_population,
)
from itinera.plans import export, ingest, merge, prepare, refresh
from itinera.plans.inputs import RawInputs, inputs_at
from itinera.sources.datasets import ARRIVAL_ORDER, MOVEMENT, POPULATION, TILE_MOVEMENT
from itinera.sources.warehouse import Warehouse


def prepare_analysis_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the six province tables, register the six movement views and report their sizes."""
    inputs = inputs_at(spark, data_dir)
    typed_dfs = (
        inputs.cleaned(MOVEMENT),
        inputs.cleaned(POPULATION),
        inputs.health(["positivi"]),
    )
    return prepare.prepare(*typed_dfs, inputs.lookup(), Warehouse.at(spark, output_dir))


def province_alias_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode the lookup table into the three tables that map provider IDs and names to provinces."""
    lookup = inputs_at(spark, data_dir).lookup()
    tables = Warehouse.at(spark, output_dir).replace_all(prepare.alias_tables(lookup))
    labelled_dfs = [
        tables[kind.table].select(F.lit(kind.name), kind.column, "province_id")
        for kind in ALIAS_KINDS
    ]
    return reduce(DataFrame.union, labelled_dfs).toDF(
        "alias_kind", "alias", "province_id"
    )


def province_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the flows between provinces per time slot as integer counts."""
    inputs = inputs_at(spark, data_dir)
    flows_df = consolidate_flows(inputs.cleaned(MOVEMENT), inputs.lookup())
    return Warehouse.at(spark, output_dir).replace_by_day(prepare.FLOWS_TABLE, flows_df)


def province_population(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the population of each province per time slot."""
    inputs = inputs_at(spark, data_dir)
    population_df = consolidate_population(inputs.cleaned(POPULATION), inputs.lookup())
    return Warehouse.at(spark, output_dir).replace_by_day(
        prepare.POPULATION_TABLE, population_df
    )


def province_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily cases per province as integer counts."""
    inputs = inputs_at(spark, data_dir)
    cases_df = consolidate_cases(inputs.health(["positivi"]), inputs.lookup())
    return Warehouse.at(spark, output_dir).replace_by_day(prepare.CASES_TABLE, cases_df)


def slot_outflow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of the total outflow per origin province and time slot."""
    return prepare.publish_view(
        "movement_prov_totalfrom", inputs_at(spark, data_dir).flows()
    )


def daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of the flows between provinces per calendar day."""
    return prepare.publish_view(
        "movement_prov_totalday", inputs_at(spark, data_dir).flows()
    )


def daily_outflow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of the total outflow per origin province and day."""
    return prepare.publish_view(
        "movement_prov_totalday_totalfrom", inputs_at(spark, data_dir).flows()
    )


def daily_movement_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of the daily transition probabilities between provinces."""
    return prepare.publish_view(
        "movement_daily_probabilities", inputs_at(spark, data_dir).flows()
    )


def overall_movement_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of the transition probabilities between provinces over the whole period."""
    return prepare.publish_view(
        "movement_total_probabilities", inputs_at(spark, data_dir).flows()
    )


def centred_week_flow_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of each daily flow as a share of its province pair's total over a centred 7-day window."""
    return prepare.publish_view(
        "movement_weekra_probabilities", inputs_at(spark, data_dir).flows()
    )


def corrected_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily province flows after deduplicating to the latest version of each record.

    The stored flows sum all deliveries, so they double-count any file that was delivered twice.
    """
    inputs = RawInputs(spark, data_dir)
    return daily(consolidate_flows(inputs.latest(MOVEMENT), inputs.lookup()))


def clean_tile_movement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed tile movement table and quarantine malformed rows."""
    raw_df = RawInputs(spark, data_dir).rows(TILE_MOVEMENT)
    return ingest.load_rows(raw_df, TILE_MOVEMENT, Warehouse.at(spark, output_dir))


def region_reference_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the reference table of polygon names and coordinates."""
    return Warehouse.at(spark, output_dir).replace(
        ingest.REGIONS_TABLE, RawInputs(spark, data_dir).regions()
    )


def tile_reference_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the reference table of map tile coordinates."""
    return Warehouse.at(spark, output_dir).replace(
        ingest.TILES_TABLE, RawInputs(spark, data_dir).tiles()
    )


def upsert_movement_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly delivered files into the movement table, first creating it from the raw rows if needed."""
    inputs = RawInputs(spark, data_dir)
    table = merge.current_movement(Warehouse.at(spark, output_dir))
    if not table.is_created():
        merge.init_movement_table(inputs.cleaned(MOVEMENT, carry=ARRIVAL_ORDER), table)
    return merge.merge_movement(inputs.files(), table)


def merge_health_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a new publication into the health table and flag the revised values."""
    inputs = RawInputs(spark, data_dir)
    table = merge.current_health(Warehouse.at(spark, output_dir))
    if not table.is_created():
        merge.init_health_table(inputs.health(carry=ARRIVAL_ORDER), table)
    return merge.merge_health(inputs.files(), inputs.allow_list(), table)


def refresh_changed_flow_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = datetime(2024, 3, 10),
) -> DataFrame:
    """Overwrite only the daily flow partitions affected by deliveries at or after ``since``.

    If the table does not exist yet, it is first built from the rows delivered before ``since``.
    """
    inputs = RawInputs(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    raw_df = inputs.rows(MOVEMENT)
    lookup = inputs.lookup()
    if not warehouse.is_complete(refresh.DAILY_TABLE):
        refresh.rebuild_daily_flows(
            raw_df.filter(~refresh.delivered_since(since)), lookup, warehouse
        )
    refresh.refresh_daily_flows(raw_df, lookup, warehouse, since)
    return refresh.stored_daily_flows(warehouse)


def export_daily_transfer_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each day's transition probability matrix to a separate folder, with a manifest."""
    return export.export_transfer_matrices(
        inputs_at(spark, data_dir).flows(), Warehouse.at(spark, output_dir)
    )
