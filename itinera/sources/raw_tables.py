"""Readers for the raw Parquet tables, which store deliveries unprocessed as untyped rows and binary files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from itinera.sources.datasets import Dataset
from itinera.sources.deliveries import StoredFiles
from itinera.sources.filesystem import UNLIMITED_FILE_AGE, as_glob, escape_glob
from itinera.sources.lookups import ALLOW_LIST_TABLE, LOOKUP_COLUMNS, LOOKUP_TABLE

LOOKUP_SCHEMA = ", ".join(f"{name} string" for name in LOOKUP_COLUMNS)
ALLOW_LIST_SCHEMA = "name_list string"
FILES_SCHEMA = "file_path string, delivered_at timestamp_ntz, file_bytes binary"


@dataclass(frozen=True)
class RawTables:
    """Reads ``{folder}/{table}.parquet``, a single file or a folder of files, with an explicit schema."""

    spark: SparkSession
    folder: str

    def rows(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's CSV rows as string columns, with file name, line number and delivery time."""
        return self._read(dataset.raw_table, dataset.raw_schema)

    def stream(self, dataset: Dataset, max_files_per_trigger: int = 1000) -> DataFrame:
        """Read a dataset's raw rows as a stream that picks up files as they are added to the table."""
        reader = self.spark.readStream.schema(dataset.raw_schema)
        table_glob = as_glob(f"{self.folder}/{dataset.raw_table}.parquet")
        return reader.options(
            maxFilesPerTrigger=max_files_per_trigger, maxFileAge=UNLIMITED_FILE_AGE
        ).parquet(table_glob)

    def lookup(self) -> DataFrame:
        """Read the province lookup: one row per province, with its aliases for each provider."""
        return self._read(LOOKUP_TABLE, LOOKUP_SCHEMA)

    def allow_list(self) -> DataFrame:
        """Read the comma-separated names of the provinces whose health series are loaded."""
        return self._read(ALLOW_LIST_TABLE, ALLOW_LIST_SCHEMA)

    def files(self) -> StoredFiles:
        """Return the delivered files, stored as unparsed bytes."""
        return StoredFiles(self._read("drop_files", FILES_SCHEMA))

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            escape_glob(f"{self.folder}/{table}.parquet")
        )
