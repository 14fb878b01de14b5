"""A manifest of every file under a folder, including the empty and hidden files that Spark's sources skip."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from itinera.session import work_folder
from itinera.sources import filesystem

# Paths that Spark's sources may treat as hidden, or with a colon that Hadoop parses as a URI scheme delimiter.
SPECIAL_PATH_PATTERN = r"(^|/)[_.]|:|\._COPYING_$"

_SCHEMA = "file_path string, n_bytes bigint, delivered_at timestamp_ntz"
_FILES_AT_ONCE = 20_000
_FILE_STATUS_PATTERN = re.compile(
    r"(?s)path=(.*); isDirectory=(true|false)(?:; length=(\d+))?.*?; modification_time=(-?\d+)"
)


def _walk(spark: SparkSession, folder: str) -> Iterator[tuple[str, int, int]]:
    """Recursively yield each file's location, size in bytes and modification time in milliseconds.

    The listing stays in the JVM and is transferred as one string per batch to avoid per-file Py4J calls.
    """
    file_system, hadoop_path = filesystem.resolve_hadoop_path(spark, folder)
    if not file_system.isDirectory(hadoop_path):
        return
    statuses = spark._jvm.scala.Predef.genericWrapArray(
        file_system.listStatus(hadoop_path)
    )
    for offset in range(0, statuses.length(), _FILES_AT_ONCE):
        for status in (
            statuses.slice(offset, offset + _FILES_AT_ONCE).mkString("\0").split("\0")
        ):
            location, is_folder, n_bytes, mtime_ms = _FILE_STATUS_PATTERN.search(
                status
            ).groups()
            if is_folder == "true":
                yield from _walk(spark, location)
            else:
                yield location, int(n_bytes), int(mtime_ms)


@dataclass
class Totals:
    """A folder's file count, total size and number of paths matching ``SPECIAL_PATH_PATTERN``."""

    n_files: int = 0
    n_bytes: int = 0
    n_awkward: int = 0

    def add(self, other: "Totals") -> None:
        self.n_files += other.n_files
        self.n_bytes += other.n_bytes
        self.n_awkward += other.n_awkward


@dataclass(frozen=True)
class Manifest:
    """A file listing. ``files`` has ``file_path`` (relative to the delivery root), ``n_bytes`` and ``delivered_at``."""

    files: DataFrame
    per_folder: dict[str, Totals]

    @classmethod
    def take(cls, spark: SparkSession, root: str, folder: str) -> "Manifest":
        """Build a manifest of ``folder`` (at or under ``root``), writing it to the shared folder in batches."""
        manifest_dir = work_folder(spark, "manifest")
        file_iter = _walk(spark, folder)
        folder_totals = {}
        for batch_index in count():
            batch = list(islice(file_iter, _FILES_AT_ONCE))
            paths = [location[len(root) + 1 :] for location, _, _ in batch]
            for path, (_, n_bytes, _) in zip(paths, batch, strict=True):
                totals = folder_totals.setdefault(path.rpartition("/")[0], Totals())
                totals.add(
                    Totals(1, n_bytes, bool(re.search(SPECIAL_PATH_PATTERN, path)))
                )
            columns = {
                "file_path": pa.array(paths, pa.string()),
                "n_bytes": pa.array([file[1] for file in batch], pa.int64()),
                "delivered_at": pa.array(
                    [1000 * file[2] for file in batch], pa.timestamp("us")
                ),
            }
            pq.write_table(pa.table(columns), buffer := pa.BufferOutputStream())
            filesystem.create_file(
                spark,
                f"{manifest_dir}/{batch_index}.parquet",
                buffer.getvalue().to_pybytes(),
            )
            if len(batch) < _FILES_AT_ONCE:
                return cls(
                    spark.read.schema(_SCHEMA).parquet(
                        filesystem.escape_glob(manifest_dir)
                    ),
                    folder_totals,
                )

    def totals(self, folder: str) -> Totals:
        """Return the totals for a folder, including its subfolders."""
        totals = Totals()
        for name, folder_totals in self.per_folder.items():
            if f"{name}/".startswith(f"{folder}/"):
                totals.add(folder_totals)
        return totals
