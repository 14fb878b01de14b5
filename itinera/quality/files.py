"""Data quality audits of delivered files, for review before ingestion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.functions.file_names import base_name, health_indicator, health_province
from itinera.operators.cleaning import expected_health_files
from itinera.operators.csv_lines import ITEM_KEYS, read_validated_lines
from itinera.operators.joins import with_group_totals
from itinera.session import materialize
from itinera.sources.datasets import DATASETS, HEALTH, MOBILITY_DATASETS, Dataset
from itinera.sources.deliveries import DeliveredFiles, file_verdict
from itinera.sources.folders import DeliveryFolder
from itinera.sources.unpacking import CSV, OTHER, ZIP

INVENTORY_TABLE = "delivery_files"


def build_inventory(
    files: DeliveredFiles, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """List every file and archive member with its size and either its loadable type or its skip reason."""
    return files.items(file_verdict(datasets)).select(*ITEM_KEYS, "n_bytes", "verdict")


def find_duplicate_files(files: DeliveredFiles) -> DataFrame:
    """Return all non-empty files that share an MD5 checksum with another, across folders and archives."""
    file_type = F.when(F.col("file_path").endswith(".zip"), ZIP).otherwise(OTHER)
    items_df = files.items(file_type, digests=True).filter(
        F.isnotnull("content_md5") & (F.col("n_bytes") > 0)
    )
    checksums_df = materialize(items_df.select(*ITEM_KEYS, "content_md5"))
    counts_df = with_group_totals(checksums_df, ["content_md5"], n_copies=F.count("*"))
    return counts_df.filter(F.col("n_copies") > 1).select(
        *ITEM_KEYS, "content_md5", "n_copies"
    )


def validate_csvs(
    files: DeliveredFiles, datasets: Sequence[Dataset] = MOBILITY_DATASETS
) -> DataFrame:
    """Return each CSV's header, missing columns, and total, malformed and accepted line counts."""
    group_cols = (*ITEM_KEYS, "header", "absent_columns")
    lines = read_validated_lines(files.in_folders(*datasets), datasets).filter(
        F.col("verdict") == CSV
    )
    has_required_cols = F.col("absent_columns") == ""
    counts_df = lines.groupBy(*group_cols).agg(
        F.count_if(F.col("line_no") > 1).alias("n_lines"),
        F.when(has_required_cols, F.count("defect")).alias("n_malformed"),
        F.when(has_required_cols, F.count_if("kept")).alias("n_kept"),
    )
    return counts_df.withColumn("passed", F.col("n_malformed").eqNullSafe(0))


def find_health_file_problems(
    files: DeliveredFiles, allow_list: DataFrame, dataset: Dataset = HEALTH
) -> DataFrame:
    """Return the health files that are ``absent``, ``empty`` or ``not_listed``, by province and indicator."""
    file_name = base_name(F.col("file_path"))
    lines = files.in_folders(dataset).lines([dataset]).filter(F.col("verdict") == CSV)
    delivered_df = (
        lines.groupBy("file_path")
        .agg((F.max("line_no") > 1).alias("has_lines"))
        .select(
            health_province(file_name).alias("province"),
            health_indicator(file_name).alias("indicator"),
            "has_lines",
        )
    )
    problem = (
        F.when(F.isnull("has_lines"), "absent")
        .when(F.isnull("file_name"), "not_listed")
        .when(~F.col("has_lines"), "empty")
    )
    joined_df = expected_health_files(allow_list).join(
        delivered_df, ["province", "indicator"], "full"
    )
    return joined_df.select("province", "indicator", problem.alias("problem")).dropna(
        subset="problem"
    )


def build_audits(
    delivery: DeliveryFolder, allow_list: DataFrame, datasets: Sequence[Dataset]
) -> dict[str, DataFrame]:
    """Build all audits that apply to the given datasets' folders, keyed by table name."""
    files = delivery.all_files(datasets)
    audits = {
        INVENTORY_TABLE: build_inventory(files, datasets),
        "delivery_duplicates": find_duplicate_files(files),
    }
    if mobility_datasets := [
        dataset for dataset in datasets if dataset.table != HEALTH.table
    ]:
        audits["delivery_csv_checks"] = validate_csvs(files, mobility_datasets)
    if health_datasets := [
        dataset for dataset in datasets if dataset.table == HEALTH.table
    ]:
        audits["delivery_health_problems"] = find_health_file_problems(
            files, allow_list, *health_datasets
        )
    return audits
