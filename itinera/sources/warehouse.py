"""Read and write the Parquet tables in the jobs' output folder."""

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from itinera.session import run_concurrently, work_folder
from itinera.sources import filesystem

# Partition column for tables partitioned by day. It is derived from ``date_time`` and dropped on read.
DAY = "day"

log = logging.getLogger(__name__)


def _rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition columns, while still splitting large partitions across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


@dataclass(frozen=True)
class Warehouse:
    """Stores table ``name`` as plain Parquet in ``{folder}/{name}``. Other contents of the folder are untouched."""

    spark: SparkSession
    folder: str
    batch: str | None = None
    """If set, every table path resolves to its partition ``batch={batch}``; see :meth:`for_batch`."""
    days: tuple[date, date] | None = None
    """If set, reads of tables partitioned by day are pruned to this inclusive date range."""

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None = None) -> "Warehouse":
        """Return the warehouse at ``folder``, or by default a new, empty one in the cluster's shared folder."""
        return cls(spark, folder or work_folder(spark, "warehouse"))

    def for_batch(self, writer: str, batch_id: int) -> "Warehouse":
        """Return a view in which replacing a table appends one batch, or overwrites that batch on a retry."""
        return Warehouse(self.spark, self.folder, f"{writer}-{batch_id:08d}")

    def require_sole_writer(self, table: str, writer: str) -> None:
        """Refuse to append to a table filled by another kind of load, which would double its rows."""
        if any(
            not entry.startswith(f"batch={writer}-")
            for entry in self._visible(self.path(table))
        ):
            raise ValueError(
                f"{self.path(table)} was filled by another kind of load; use a new warehouse."
            )

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{table}" + (f"/batch={self.batch}" if self.batch else "")

    def tables(self) -> list[str]:
        """List the tables that have files. Folders starting with ``_`` hold internal job state and are skipped."""
        return [
            name
            for name in self._visible(self.folder)
            if self._visible(self.path(name))
        ]

    def exists(self, table: str) -> bool:
        """Return whether the table's folder exists."""
        return filesystem.exists(self.spark, self.path(table))

    def is_complete(self, table: str) -> bool:
        """Return whether the table's last :meth:`write` completed."""
        return filesystem.exists(self.spark, f"{self.path(table)}/_SUCCESS")

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. If a schema is given, a missing table yields an empty DataFrame."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if schema is not None and not self.exists(table):
            return reader.parquet().limit(0)
        df = reader.parquet(filesystem.escape_glob(self.path(table)))
        if self.days and DAY in df.columns:
            df = df.filter(F.col(DAY).between(*self.days))
        return df.drop(DAY) if schema is None else df.select(*schema.names)

    def read_dates(self, table: str, schema: str, dates: Iterable[date]) -> DataFrame:
        """Read the given dates of a table partitioned by ``date`` first, without listing other dates' files."""
        folder = self.path(table)
        partitions = {f"date={day}" for day in dates}.intersection(
            self._visible(folder)
        )
        reader = self.spark.read.schema(schema)
        if not partitions:
            return reader.parquet().limit(0)
        paths = [
            filesystem.escape_glob(f"{folder}/{partition}")
            for partition in sorted(partitions)
        ]
        return reader.option("basePath", folder).parquet(*paths)

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the entire table."""
        self._write(
            table, _rebalance_for_write(df, partition_by), partition_by, "static"
        )
        # is_complete relies on the _SUCCESS marker, which a cluster may have configured Spark not to write.
        filesystem.touch(self.spark, f"{self.path(table)}/_SUCCESS")

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the entire table and read it back."""
        self.write(table, df, partition_by)
        return self.read(table, df.schema)

    def replace_by_day(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table, partitioned by the day of ``date_time``, and read it back.

        A batch is already a partition and is not partitioned further.
        """
        if self.batch:
            return self.replace(table, df)
        self.write(table, df.withColumn(DAY, F.col("date_time").cast("date")), [DAY])
        if not self._visible(self.path(table)):
            # An empty partitioned write creates no data files, and readers need one to infer the schema.
            self.write(table, df.limit(0))
        return self.read(table, df.schema)

    def replace_all(
        self, tables: Mapping[str, DataFrame], by_day: Collection[str] = ()
    ) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently and read them back. Those in ``by_day`` are partitioned by day."""
        writers = {
            name: self.replace_by_day if name in by_day else self.replace
            for name in tables
        }
        writes = [partial(writers[name], name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._write(
            table, _rebalance_for_write(df, partition_by), partition_by, "dynamic"
        )

    def append_batch(self, table: str, df: DataFrame, batch_id: int) -> list[date]:
        """Append rows to a table partitioned by ``date`` and ``batch``, and return the dates written.

        The write is idempotent: a replayed batch overwrites its own partitions.
        """
        observation = Observation()
        batch_df = _rebalance_for_write(df, ["date"]).withColumn(
            "batch", F.lit(batch_id)
        )
        observed = batch_df.observe(
            observation, F.collect_set(F.col("date").cast("string")).alias("dates")
        )
        self._write(table, observed, ["date", "batch"], "dynamic")
        return sorted(map(date.fromisoformat, observation.get["dates"]))

    def count_batches(self, table: str, day: date) -> int:
        """Count the batches that :meth:`append_batch` has written for a date."""
        return len(self._visible(f"{self.path(table)}/date={day}"))

    def report(self, table: str, findings: DataFrame, description: str) -> None:
        """Write a job's data quality findings and log a warning if there are any."""
        observation = Observation()
        self.write(
            table,
            findings.hint("rebalance").observe(observation, F.count("*").alias("n")),
        )
        if observation.get["n"]:
            log.warning(
                "%d %s; see %s", observation.get["n"], description, self.path(table)
            )

    def _visible(self, folder: str) -> list[str]:
        return [
            name
            for name in filesystem.list_folder(self.spark, folder)
            if not name.startswith(filesystem.HIDDEN_PREFIXES)
        ]

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        overwrite_mode: str,
    ) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.path(table), partitionBy=list(partition_by) or None)
