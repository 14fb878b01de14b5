"""Cleaning stage: ingest a directory tree of delivered files into typed tables.

For each table ``T``, a load also writes ``T_quarantine`` (malformed lines) and ``T_skipped_files``
(files and archive members that produced no rows). Both record a reason for each entry.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.functions.file_names import INDICATORS, base_name
from itinera.operators.cleaning import validate_rows, clean, expected_health_files
from itinera.operators.csv_lines import (
    ITEM_KEYS,
    read_health_lines,
    find_redelivered_csvs,
    read_raw_lines,
    read_typed_lines,
    with_logged_delivery_times,
)
from itinera.operators.places import region_places, tile_places
from itinera.session import materialize, run_concurrently, tidying_up
from itinera.sources.datasets import (
    COLOCATION,
    DATASETS,
    FILE_ORDER,
    HEALTH,
    TILE_POPULATION,
    Dataset,
)
from itinera.sources.deliveries import WRONG_FOLDER, DeliveredFiles
from itinera.sources.folders import DeliveryFolder, FolderFiles
from itinera.sources.lookups import LOOKUP_TABLE
from itinera.sources.warehouse import Warehouse

T = TypeVar("T")

REGIONS_TABLE = "ref_adm"
TILES_TABLE = "ref_tile"
SKIPPED_FILES_TABLE = "delivery_skipped_files"
DUPLICATE = "duplicate"

log = logging.getLogger(__name__)


def store_and_report(
    lines: DataFrame,
    columns: Sequence[str],
    write_fn: Callable[[DataFrame], T],
    table: str,
    warehouse: Warehouse,
) -> T:
    """Write valid lines with ``write_fn`` and report errors. Materializes to the shared folder to parse only once."""
    reason = F.when(F.col("line_no") == 1, F.col("problem")).otherwise(F.col("defect"))
    # Populate the details only for the few rows with an error, to keep the materialized rows narrow.
    error_details = F.when(
        reason.isNotNull(),
        F.struct(
            *ITEM_KEYS, "line_no", reason.alias("reason"), "line", "absent_columns"
        ),
    )
    parsed_df = lines.filter(F.col("kept") | reason.isNotNull()).select(
        *columns, "kept", error_details.alias("finding")
    )
    parsed_df = materialize(parsed_df)
    errors_df = parsed_df.filter(~F.col("kept")).select("finding.*")
    quarantine_df = errors_df.filter(F.col("line_no") > 1).drop("absent_columns")
    skipped_files_df = errors_df.filter(F.col("line_no") == 1).drop("line_no", "line")
    write_result, *_ = run_concurrently(
        warehouse.spark,
        [
            partial(write_fn, parsed_df.filter("kept").select(*columns)),
            partial(
                warehouse.report,
                f"{table}_quarantine",
                quarantine_df,
                "lines are not well-formed",
            ),
            partial(
                warehouse.report,
                f"{table}_skipped_files",
                skipped_files_df,
                "files were skipped or unreadable",
            ),
        ],
    )
    return write_result


@tidying_up()
def load_files(
    files: DeliveredFiles,
    dataset: Dataset,
    warehouse: Warehouse,
    with_file_path: bool = False,
    leave_out: DataFrame | None = None,
) -> DataFrame:
    """Overwrite a mobility dataset's typed table with the valid lines from ``files`` and return it.

    ``with_file_path`` adds each row's source file path. ``leave_out`` lists the CSVs to skip as
    duplicates, keyed by ``file_path`` and ``member``.
    """

    def flag_duplicates(items_df: DataFrame) -> DataFrame:
        if leave_out is None:
            return items_df
        flagged_df = items_df.join(
            leave_out.select(*ITEM_KEYS, F.lit(DUPLICATE).alias("mark")),
            list(ITEM_KEYS),
            "left",
        )
        return flagged_df.withColumn("verdict", F.coalesce("mark", "verdict")).drop(
            "mark"
        )

    columns = ["file_path", *dataset.columns] if with_file_path else dataset.columns
    write_fn = partial(warehouse.replace_by_day, dataset.table)
    return store_and_report(
        read_typed_lines(files, dataset, flag_duplicates),
        columns,
        write_fn,
        dataset.table,
        warehouse,
    )


def rows_with_file_path(dataset: Dataset, warehouse: Warehouse) -> DataFrame:
    """Read all batches of a typed table that was loaded with a ``file_path`` column."""
    return warehouse.read(dataset.table, f"file_path string, {dataset.schema}")


def _has_files(files: FolderFiles, dataset: Dataset) -> bool:
    return files.manifest.totals(dataset.folder).n_files > 0


def _get_dataset_files(delivery: DeliveryFolder, dataset: Dataset) -> FolderFiles:
    files = delivery.files(dataset)
    if not _has_files(files, dataset):
        log.warning("No files in %s; its table is left empty.", delivery.path(dataset))
    return files


@tidying_up()
def load_dataset(
    delivery: DeliveryFolder, dataset: Dataset, warehouse: Warehouse
) -> DataFrame:
    """Rebuild a mobility dataset's typed table. Redelivered CSVs are not deduplicated."""
    return load_files(_get_dataset_files(delivery, dataset), dataset, warehouse)


@tidying_up()
def load_distinct_files(
    delivery: DeliveryFolder,
    dataset: Dataset,
    warehouse: Warehouse,
    delivery_log: DataFrame | None = None,
) -> DataFrame:
    """Rebuild a typed table from the first copy of each CSV, including each row's source file path.

    Skipped duplicates are reported in ``T_duplicate_files``. ``delivery_log`` (``file_path``,
    ``delivered_at``) provides delivery times when file modification times are unreliable.
    """
    files = _get_dataset_files(delivery, dataset)
    duplicates_df = find_redelivered_csvs(files, dataset, delivery_log)
    table = f"{dataset.table}_duplicate_files"
    warehouse.report(
        table, duplicates_df, "files repeat earlier ones and were left out"
    )
    return load_files(
        files,
        dataset,
        warehouse,
        with_file_path=True,
        leave_out=warehouse.read(table, duplicates_df.schema),
    )


def health_table(indicator: str) -> str:
    """Return the name of the typed table for a health indicator."""
    return f"{HEALTH.table}_{indicator}"


def union_indicator_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-indicator tables, adding an ``indicator`` column."""
    labelled_dfs = [
        df.select(F.lit(indicator).alias("indicator"), "*")
        for indicator, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


@tidying_up()
def load_health(
    delivery: DeliveryFolder,
    allow_list: DataFrame,
    warehouse: Warehouse,
    dataset: Dataset = HEALTH,
) -> dict[str, DataFrame]:
    """Rebuild the health tables from the allow-listed files and return them keyed by indicator.

    Allow-listed files that are missing from the delivery are reported in ``iss_absent_files``.
    """

    def write_indicator_tables(health_df: DataFrame) -> dict[str, DataFrame]:
        tables = {
            health_table(name): health_df.filter(F.col("indicator") == name).drop(
                "indicator"
            )
            for name in INDICATORS
        }
        return dict(zip(INDICATORS, warehouse.replace_all(tables).values()))

    files = _get_dataset_files(delivery, dataset)
    delivered_df = files.listing().select(
        base_name(F.col("file_path")).alias("file_name")
    )
    missing_df = expected_health_files(allow_list).join(
        delivered_df, "file_name", "left_anti"
    )
    warehouse.report(
        f"{dataset.table}_absent_files", missing_df, "expected health files are absent"
    )
    columns = ["indicator", "province", "date_time", "cases"]
    return store_and_report(
        read_health_lines(files, allow_list, dataset),
        columns,
        write_indicator_tables,
        dataset.table,
        warehouse,
    )


@tidying_up()
def load_places(
    delivery: DeliveryFolder,
    warehouse: Warehouse,
    datasets: Sequence[Dataset] = DATASETS,
    delivery_log: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Rebuild the polygon and tile reference tables (names and coordinates) from the relevant ``datasets``.

    Only the country, key and attribute columns are required. The first line for each place is used, ordered
    by CSV name, delivery time, path and line number. ``delivery_log`` (``file_path``, ``delivered_at``)
    provides delivery times when file modification times are unreliable.
    """
    reference_specs = {
        COLOCATION.table: (REGIONS_TABLE, region_places),
        TILE_POPULATION.table: (TILES_TABLE, tile_places),
    }
    order_cols = ("file_name", "delivered_at", "file_path", "line_no")

    def load_reference_table(dataset: Dataset) -> tuple[str, DataFrame]:
        table, extract_places = reference_specs[dataset.table]

        def write_places(valid_df: DataFrame) -> DataFrame:
            return warehouse.replace(
                table,
                extract_places(
                    with_logged_delivery_times(valid_df, delivery_log),
                    dataset,
                    order_cols,
                ),
            )

        required_cols = ("country", dataset.keys[0], *dataset.attributes)
        lines = read_raw_lines(
            delivery.files(dataset), replace(dataset, needs_only=required_cols)
        )
        return table, store_and_report(
            lines, [*order_cols, *required_cols], write_places, table, warehouse
        )

    return dict(
        load_reference_table(dataset)
        for dataset in datasets
        if dataset.table in reference_specs
    )


def load_rows(raw_df: DataFrame, dataset: Dataset, warehouse: Warehouse) -> DataFrame:
    """Rebuild a mobility dataset's typed table and quarantine table from raw rows."""
    invalid_df = validate_rows(raw_df, dataset).filter(F.isnotnull("defect"))
    quarantine_df = invalid_df.select(
        *FILE_ORDER, F.col("defect").alias("reason"), *dataset.needed_columns
    )
    typed_df, _ = run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.replace_by_day, dataset.table, clean(raw_df, dataset)),
            partial(
                warehouse.report,
                f"{dataset.table}_quarantine",
                quarantine_df,
                "rows are not well-formed",
            ),
        ],
    )
    return typed_df


def _table_summary(name: str, df: DataFrame, loaded: bool) -> DataFrame:
    event_time = (
        F.col("date_time")
        if "date_time" in df.columns
        else F.lit(None).cast("timestamp_ntz")
    )
    return df.select(
        F.lit(name).alias("table_name"),
        F.lit("loaded" if loaded else "missing").alias("status"),
        F.count("*").alias("n_rows"),
        F.min(event_time).alias("first_time"),
        F.max(event_time).alias("last_time"),
    )


@tidying_up()
def load_delivery(
    delivery: DeliveryFolder,
    lookup: DataFrame,
    allow_list: DataFrame,
    warehouse: Warehouse,
    datasets: Sequence[Dataset] = DATASETS,
    skip_copies: bool = False,
) -> DataFrame:
    """Rebuild the lookup table and the typed tables of the enabled datasets.

    Returns one row per table with its load status, row count and time range.
    With ``skip_copies``, redelivered mobility CSVs are deduplicated. Files outside the
    enabled datasets' folders are reported in ``delivery_skipped_files``.
    """
    delivery = delivery.listed()
    load_mobility = load_distinct_files if skip_copies else load_dataset

    def load_and_summarise(dataset: Dataset) -> list[DataFrame]:
        if dataset.table == HEALTH.table:
            indicator_dfs = load_health(delivery, allow_list, warehouse, dataset)
            tables = {
                health_table(indicator): df for indicator, df in indicator_dfs.items()
            }
        else:
            tables = {dataset.table: load_mobility(delivery, dataset, warehouse)}
        loaded = _has_files(delivery.files(dataset), dataset)
        return [_table_summary(name, df, loaded) for name, df in tables.items()]

    def copy_lookup_and_report_misplaced_files() -> list[DataFrame]:
        misplaced_df = delivery.strays(datasets).select(
            "file_path", F.lit(WRONG_FOLDER).alias("reason")
        )
        warehouse.report(
            SKIPPED_FILES_TABLE,
            misplaced_df,
            "files lie outside the folders of the enabled datasets",
        )
        return [
            _table_summary(
                LOOKUP_TABLE, warehouse.replace(LOOKUP_TABLE, lookup), loaded=True
            )
        ]

    load_tasks = [partial(load_and_summarise, dataset) for dataset in datasets]
    summaries = run_concurrently(
        warehouse.spark, [*load_tasks, copy_lookup_and_report_misplaced_files]
    )
    return reduce(
        DataFrame.unionByName, [summary for group in summaries for summary in group]
    )
