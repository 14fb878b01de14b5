"""Data quality queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from itinera.plans.inputs import RawInputs, inputs_at
from itinera.quality import files, mapping
from itinera.sources.datasets import ARRIVAL_ORDER, DATASETS, MOVEMENT, POPULATION
from itinera.sources.warehouse import Warehouse


def duplicate_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all copies of files that were delivered more than once, standalone or inside archives."""
    return files.find_duplicate_files(RawInputs(spark, data_dir).files())


def delivery_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file and archive member is loaded, or why it is skipped."""
    return files.build_inventory(RawInputs(spark, data_dir).files())


def csv_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each mobility CSV before loading, checking its header, missing columns and malformed lines."""
    return files.validate_csvs(RawInputs(spark, data_dir).files())


def missing_health_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the delivered health files with those expected from the allow-list."""
    inputs = RawInputs(spark, data_dir)
    return files.find_health_file_problems(inputs.files(), inputs.allow_list())


def unmapped_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the polygon ids and names that the province mapping drops, with the volume lost."""
    inputs = inputs_at(spark, data_dir)
    return mapping.find_unmapped_keys(
        inputs.cleaned(MOVEMENT),
        inputs.cleaned(POPULATION),
        inputs.health(),
        inputs.lookup(),
    )


def suggest_alias_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a province for each name that is unmapped because of case, accents, whitespace or a typo."""
    inputs = RawInputs(spark, data_dir)
    return mapping.suggest_aliases(inputs.rows(POPULATION), inputs.lookup())


def lookup_alias_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup and allow-list entries that would duplicate or drop rows."""
    inputs = RawInputs(spark, data_dir)
    return mapping.find_alias_conflicts(inputs.lookup(), inputs.allow_list())
