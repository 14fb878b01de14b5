"""Readers for the manually maintained reference files: the province lookup and the health series allow-list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.functions.fields import text_or_null
from itinera.sources.filesystem import escape_glob

LOOKUP_TABLE = "province_lookup"
ALLOW_LIST_TABLE = "province_allow_list"
LOOKUP_COLUMNS = (
    "fb_province_id",
    "fb_province_name",
    "iss_province_name",
    "province_id",
)


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the province lookup from a CSV with a header, in any column order.

    Values are read as strings, so ``NA`` stays a province code and ``007`` keeps its leading zeros.
    Only empty values become null.
    """
    df = spark.read.csv(
        escape_glob(path), header=True, enforceSchema=False, escape='"', multiLine=True
    )
    return df.select(
        *[text_or_null(F.col(name)).alias(name) for name in LOOKUP_COLUMNS]
    )


def read_allow_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file of comma-separated province names into one ``name_list`` row per line."""
    lines = spark.read.text(escape_glob(path))
    return lines.select(F.col("value").alias("name_list"))
