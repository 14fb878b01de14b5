"""Command-line interface. Run ``python -m itinera COMMAND``, or ``spark-submit`` with ``itinera/__main__.py``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera import catalog
from itinera.plans import database, extract, ingest, merge, prepare, queries
from itinera.plans.resumable import ResumableLoad
from itinera.quality import files
from itinera.session import build_session
from itinera.sources.datasets import (
    COUNTRY,
    DATASETS,
    HEALTH,
    MOBILITY_DATASETS,
    MOVEMENT,
    Dataset,
)
from itinera.sources.folders import DeliveryFolder
from itinera.sources.lookups import read_allow_list, read_lookup_csv
from itinera.sources.warehouse import Warehouse
from itinera.streaming.movement import ingest_files

_TABLES = [dataset.table for dataset in DATASETS]
_MOBILITY_TABLES = [dataset.table for dataset in MOBILITY_DATASETS]


def _parse_table_folder(text: str) -> tuple[str, str]:
    table, _, folder = text.partition("=")
    if table not in _TABLES or not folder.strip("/"):
        raise argparse.ArgumentTypeError(
            f"expected DATASET=FOLDER, with one of {', '.join(_TABLES)}"
        )
    return table, folder.strip("/")


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


_OPTIONS = {
    "--raw": dict(required=True, help="root folder of the delivered files"),
    "--folder": dict(
        type=_parse_table_folder,
        action="append",
        default=[],
        metavar="DATASET=FOLDER",
        help="a dataset's folder under the root, if not the usual one; may be repeated",
    ),
    "--country": dict(
        default=COUNTRY, help="the country whose rows are kept (default: %(default)s)"
    ),
    "--datasets": dict(
        nargs="+",
        choices=_TABLES,
        default=_TABLES,
        help="the datasets to take (default: all)",
    ),
    "--dataset": dict(
        nargs=1,
        choices=_MOBILITY_TABLES,
        required=True,
        dest="datasets",
        help="the dataset to load",
    ),
    "--lookup": dict(required=True, help="CSV file of the provinces and their aliases"),
    "--allow-list": dict(
        required=True,
        help="text file of the province names whose health series are loaded",
    ),
    "--warehouse": dict(required=True, help="folder of the stored tables"),
    "--skip-copies": dict(
        action="store_true",
        help="load a mobility CSV once, however often it was delivered",
    ),
    "--every": dict(
        help='keep running at an interval such as "10 minutes", rather than stop when caught up'
    ),
    "--data": dict(required=True, help="folder of raw tables, or a prepared warehouse"),
    "--database": dict(
        required=True, help="name of the database in the session's catalog"
    ),
    "--since": dict(
        type=datetime.fromisoformat,
        required=True,
        help="deliveries from this moment on are new",
    ),
    "--days": dict(
        type=date.fromisoformat,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="read only these days",
    ),
    "--output": dict(help="folder to store the results in"),
    "--show": dict(
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print (default: %(default)s)",
    ),
    "--conf": dict(
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting, which overrides the recommended ones; may be repeated",
    ),
    "query": dict(
        choices=catalog.discover_queries(),
        metavar="QUERY",
        help="a name that the command 'list' shows",
    ),
    "statement": dict(
        help="Spark SQL over the warehouse's tables and the movement views"
    ),
}
_RAW_INPUT_OPTIONS = ("--raw", "--folder", "--country")


def _resolve_datasets(options: argparse.Namespace) -> list[Dataset]:
    folders = dict(options.folder)
    return [
        replace(
            dataset,
            folder=folders.get(dataset.table, dataset.folder),
            country=dataset.country and options.country,
        )
        for dataset in DATASETS
        if dataset.table in options.datasets
    ]


def _read_lookups(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return read_lookup_csv(spark, options.lookup), read_allow_list(
        spark, options.allow_list
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Audit raw files without loading them."""
    delivery = DeliveryFolder(spark, options.raw)
    audits = files.build_audits(
        delivery, read_allow_list(spark, options.allow_list), _resolve_datasets(options)
    )
    return (
        Warehouse(spark, options.warehouse)
        .replace_all(audits)[files.INVENTORY_TABLE]
        .groupBy("verdict")
        .count()
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the typed, lookup and place tables from raw files."""
    delivery = DeliveryFolder(spark, options.raw).listed()
    warehouse = Warehouse(spark, options.warehouse)
    datasets = _resolve_datasets(options)
    summary = ingest.load_delivery(
        delivery,
        *_read_lookups(spark, options),
        warehouse,
        datasets,
        options.skip_copies,
    )
    ingest.load_places(delivery, warehouse, datasets)
    return summary


def _resume(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load one dataset incrementally, appending only the files not yet loaded."""
    load = ResumableLoad(
        DeliveryFolder(spark, options.raw),
        *_resolve_datasets(options),
        Warehouse(spark, options.warehouse),
    )
    load.run()
    return load.totals_per_file()


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream one dataset into the warehouse, appending files as they arrive."""
    delivery = DeliveryFolder(spark, options.raw)
    warehouse = Warehouse(spark, options.warehouse)
    ingest_files(
        delivery, *_resolve_datasets(options), warehouse, options.every
    ).awaitTermination()


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract raw files into the raw tables used by row-level audits and streaming queries."""
    delivery = DeliveryFolder(spark, options.raw)
    extract.extract_raw_tables(
        delivery,
        *_read_lookups(spark, options),
        options.data,
        _resolve_datasets(options),
    )


def _prepare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the province tables from the typed tables."""
    source = Warehouse(spark, options.warehouse)
    target = Warehouse(spark, options.output or options.warehouse)
    return prepare.prepare_warehouse(source, target)


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the ingest and prepare stages, and register their tables and views in a persistent database."""
    delivery = DeliveryFolder(spark, options.raw)
    warehouse = Warehouse(spark, options.warehouse)
    database.build_database(
        delivery,
        *_read_lookups(spark, options),
        warehouse,
        options.database,
        _resolve_datasets(options),
    )
    return database.report(spark, options.database)


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Upsert raw movement and health files into the tables that hold the latest version of each record."""
    delivery = DeliveryFolder(spark, options.raw)
    warehouse = Warehouse(spark, options.warehouse)
    allow_list = read_allow_list(spark, options.allow_list)
    merge_results = {}
    for dataset in _resolve_datasets(options):
        if dataset.table == MOVEMENT.table:
            table = merge.current_movement(warehouse)
            merge_results[table.name] = merge.merge_movement(
                delivery.files(dataset), table, dataset
            )
        elif dataset.table == HEALTH.table:
            table = merge.current_health(warehouse)
            merge_results[table.name] = merge.merge_health(
                delivery.files(dataset), allow_list, table, dataset
            )
    counts = [
        df.groupBy(F.lit(name).alias("table_name"), "action").count()
        for name, df in merge_results.items()
    ]
    return reduce(DataFrame.union, counts) if counts else None


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Overwrite the stored daily flows for dates affected by raw rows delivered at or after --since."""
    daily_flows = queries.refresh_changed_flow_days(
        spark, options.data, options.warehouse, options.since
    )
    return daily_flows.filter("refreshed").groupBy("date").count().orderBy("date")


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a query. With --output, write its tables to that folder and its result to _results/QUERY."""
    query = catalog.discover_queries()[options.query]
    writes_tables = "output_dir" in inspect.signature(query).parameters
    result = (
        query(spark, options.data, options.output)
        if writes_tables
        else query(spark, options.data)
    )
    if options.output:
        return Warehouse(spark, f"{options.output}/_results").replace(
            options.query, result
        )
    return result


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a SQL statement against a warehouse."""
    prepare.publish_warehouse(Warehouse(spark, options.warehouse, days=options.days))
    return spark.sql(options.statement)


_COMMANDS: dict[
    str,
    tuple[
        Callable[[SparkSession, argparse.Namespace], DataFrame | None], Sequence[str]
    ],
] = {
    "check": (
        _check,
        [*_RAW_INPUT_OPTIONS, "--datasets", "--allow-list", "--warehouse"],
    ),
    "ingest": (
        _ingest,
        [
            *_RAW_INPUT_OPTIONS,
            "--datasets",
            "--lookup",
            "--allow-list",
            "--warehouse",
            "--skip-copies",
        ],
    ),
    "resume": (_resume, [*_RAW_INPUT_OPTIONS, "--dataset", "--warehouse"]),
    "watch": (_watch, [*_RAW_INPUT_OPTIONS, "--dataset", "--warehouse", "--every"]),
    "extract": (
        _extract,
        [*_RAW_INPUT_OPTIONS, "--datasets", "--lookup", "--allow-list", "--data"],
    ),
    "prepare": (_prepare, ["--warehouse", "--output"]),
    "build": (
        _build,
        [
            *_RAW_INPUT_OPTIONS,
            "--datasets",
            "--lookup",
            "--allow-list",
            "--warehouse",
            "--database",
        ],
    ),
    "merge": (
        _merge,
        [*_RAW_INPUT_OPTIONS, "--datasets", "--allow-list", "--warehouse"],
    ),
    "refresh": (_refresh, ["--data", "--warehouse", "--since"]),
    "run": (_run, ["query", "--data", "--output"]),
    "sql": (_sql, ["statement", "--warehouse", "--days"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "itinera",
        description="Integrate and analyse mobility and health data on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, allow_abbrev=False
        )
        for option in (*options, "--show", "--conf"):
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(action=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in catalog.discover_queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("itinera").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        settings=dict(options.conf)
    )
    result = options.action(spark, options)
    if result is not None:
        result.show(options.show, truncate=False)
