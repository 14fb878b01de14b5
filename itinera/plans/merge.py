"""Upsert new deliveries into existing tables, keeping the latest version of each record.

A merge reads and rewrites only the affected partitions. An interrupted merge leaves the
table readable and is safe to retry.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.operators.csv_lines import ITEM_KEYS, read_health_lines, read_typed_lines
from itinera.operators.flows import by_date
from itinera.operators.ranking import last_per_key
from itinera.session import tidying_up
from itinera.sources.datasets import ARRIVAL_ORDER, HEALTH, MOVEMENT, Dataset
from itinera.sources.deliveries import DeliveredFiles
from itinera.sources.merged import MergedTable
from itinera.sources.warehouse import Warehouse

MOVEMENT_KEY = ("date_time", *MOVEMENT.keys)
HEALTH_KEY = ("indicator", "province", "date")
_LINE_ORDER = ("delivered_at", *ITEM_KEYS, "line_no")


def _latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    valid_df = df.select(*key_cols, *value_cols, *order_cols).dropna(
        subset=list(key_cols)
    )
    return last_per_key(valid_df, key_cols, order_cols).drop(*order_cols)


def _join_old_and_new(
    target_df: DataFrame,
    updates_df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    old_df = target_df.select(*key_cols, F.struct(*value_cols).alias("old"))
    new_df = updates_df.select(*key_cols, F.struct(*value_cols).alias("new"))
    return old_df.join(new_df, list(key_cols), "full").withColumn(
        "current", F.coalesce("new", "old")
    )


def current_movement(warehouse: Warehouse) -> MergedTable:
    """Return the movement table: one row per time slot and polygon pair, with the action from its date's last merge."""
    return MergedTable(
        warehouse,
        "movement_current",
        f"{MOVEMENT.schema}, action string, date date",
        "date",
    )


def deduplicate_movement(movement_df: DataFrame) -> DataFrame:
    """Return the latest cleaned row per time slot and polygon pair. Requires the ``ARRIVAL_ORDER`` columns."""
    return _latest_per_key(movement_df, MOVEMENT_KEY, MOVEMENT.measures, ARRIVAL_ORDER)


def init_movement_table(movement_df: DataFrame, table: MergedTable) -> None:
    """Create the table from the latest cleaned row per key. Requires the ``ARRIVAL_ORDER`` columns."""
    table.create(
        deduplicate_movement(movement_df).select(
            "*", F.lit("kept").alias("action"), by_date()
        )
    )


@tidying_up()
def merge_movement(
    files: DeliveredFiles, table: MergedTable, dataset: Dataset = MOVEMENT
) -> DataFrame:
    """Upsert the latest delivered record for each key into the table.

    Returns the full table; ``action`` indicates whether this merge ``inserted``, ``updated`` or
    ``kept`` each row.
    """

    def upsert(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        action = (
            F.when(F.isnull("new"), "kept")
            .when(F.isnull("old"), "inserted")
            .otherwise("updated")
        )
        joined_df = _join_old_and_new(
            target_df, updates_df, MOVEMENT_KEY, MOVEMENT.measures
        )
        return joined_df.select(
            *MOVEMENT_KEY, "current.*", action.alias("action"), by_date()
        )

    valid_df = read_typed_lines(files.in_folders(dataset), dataset).filter("kept")
    updates_df = _latest_per_key(
        valid_df, MOVEMENT_KEY, MOVEMENT.measures, _LINE_ORDER
    ).select("*", by_date())
    was_merged = F.col("date").isin(table.merge(updates_df, upsert))
    return (
        table.read()
        .withColumn("action", F.when(was_merged, F.col("action")).otherwise("kept"))
        .drop("date")
    )


def current_health(warehouse: Warehouse) -> MergedTable:
    """Return the health table: one row per indicator, province name and date. Publications restate entire series."""
    schema = "indicator string, province string, date date, cases float, previous_cases float, action string"
    return MergedTable(warehouse, "health_current", schema, "indicator")


def init_health_table(health_df: DataFrame, table: MergedTable) -> None:
    """Create the table from the latest cleaned row per key. Requires the ``ARRIVAL_ORDER`` columns."""
    latest_df = _latest_per_key(
        health_df.select("*", by_date()), HEALTH_KEY, ["cases"], ARRIVAL_ORDER
    )
    table.create(
        latest_df.withColumns(
            {"previous_cases": F.col("cases"), "action": F.lit("kept")}
        )
    )


@tidying_up()
def merge_health(
    files: DeliveredFiles,
    allow_list: DataFrame,
    table: MergedTable,
    dataset: Dataset = HEALTH,
) -> DataFrame:
    """Upsert a new publication into the health table. Rows missing from the publication are not deleted.

    Returns the full table, with each row's ``previous_cases`` and whether this merge ``inserted``,
    ``confirmed``, ``revised`` or ``kept`` it.
    """

    def upsert(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        action = (
            F.when(F.isnull("new"), "kept")
            .when(F.isnull("old"), "inserted")
            .when(F.col("old.cases") == F.col("new.cases"), "confirmed")
            .otherwise("revised")
        )
        return _join_old_and_new(target_df, updates_df, HEALTH_KEY, ["cases"]).select(
            *HEALTH_KEY,
            "current.cases",
            F.col("old.cases").alias("previous_cases"),
            action.alias("action"),
        )

    valid_df = read_health_lines(files.in_folders(dataset), allow_list, dataset).filter(
        "kept"
    )
    updates_df = _latest_per_key(
        valid_df.select("*", by_date()), HEALTH_KEY, ["cases"], ["line_no"]
    )
    was_merged = F.col("indicator").isin(table.merge(updates_df, upsert))
    return table.read().withColumns(
        {
            "previous_cases": F.when(was_merged, F.col("previous_cases")).otherwise(
                F.col("cases")
            ),
            "action": F.when(was_merged, F.col("action")).otherwise("kept"),
        }
    )
