"""Extraction of a directory tree of delivered files into the raw tables read by audits, merges and streams."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from itinera.operators.csv_lines import read_raw_lines
from itinera.plans.ingest import store_and_report
from itinera.session import run_concurrently, tidying_up
from itinera.sources.datasets import DATASETS, Dataset
from itinera.sources.folders import DeliveryFolder
from itinera.sources.lookups import ALLOW_LIST_TABLE, LOOKUP_TABLE
from itinera.sources.raw_tables import RawTables
from itinera.sources.warehouse import Warehouse


def extract_raw_tables(
    delivery: DeliveryFolder,
    lookup: DataFrame,
    allow_list: DataFrame,
    output_dir: str,
    datasets: Sequence[Dataset] = DATASETS,
) -> RawTables:
    """Overwrite the raw tables in ``output_dir`` with a delivery's records, as strings with source metadata.

    For a raw table ``T``, lines with the wrong field count cannot be parsed and are written to ``T_quarantine``.
    Files that produced no rows are listed in ``T_skipped_files``.
    """
    delivery, warehouse = delivery.listed(), Warehouse(delivery.spark, output_dir)

    @tidying_up()
    def extract_dataset(dataset: Dataset) -> None:
        columns = ["file_name", "line_no", "delivered_at", *dataset.fields]
        write = partial(warehouse.write, f"{dataset.raw_table}.parquet")
        store_and_report(
            read_raw_lines(delivery.files(dataset), dataset),
            columns,
            write,
            dataset.raw_table,
            warehouse,
        )

    run_concurrently(
        delivery.spark, [partial(extract_dataset, dataset) for dataset in datasets]
    )
    warehouse.replace_all(
        {f"{LOOKUP_TABLE}.parquet": lookup, f"{ALLOW_LIST_TABLE}.parquet": allow_list}
    )
    return RawTables(delivery.spark, output_dir)
