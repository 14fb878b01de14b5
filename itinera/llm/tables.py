"""Readers for corpus tables and tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from itinera.sources.filesystem import escape_glob, resolve_hadoop_path


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``{directory}/{name}.parquet``, which may be a single file or a directory of files."""
    return spark.read.parquet(escape_glob(f"{directory}/{name}.parquet"))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read a local file or a URI on any Spark-supported file system. Only the driver needs access to it."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, path if ":/" in path else f"file:{os.path.abspath(path)}"
    )
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
