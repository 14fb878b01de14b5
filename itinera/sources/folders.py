"""Readers for the landing directory where providers deliver their files.

A manifest lists the files, and the file type alone determines the reader. CSVs use Spark's text
source, which splits large files across tasks. Archives are read whole by the ``binaryFile`` source,
which is limited to 2 GB per file. All I/O uses the session's Hadoop file systems and configuration.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.functions.periods import utc_wall_time
from itinera.session import work_folder
from itinera.sources import filesystem, unpacking
from itinera.sources.datasets import DATASETS, Dataset
from itinera.sources.deliveries import (
    DeliveredFiles,
    ItemTransform,
    split_blocks_into_lines,
    file_verdict,
    in_folders,
    assign_line_numbers,
)
from itinera.sources.manifest import SPECIAL_PATH_PATTERN, Manifest
from itinera.sources.unpacking import CSV, UNREADABLE_ZIP, ZIP

# Spark's default file open cost is 4 MB, which creates far too many tasks for small files.
_FILES_PER_TASK, _BYTES_PER_TASK = 500, 32 << 20
_SCHEMAS = {
    "text": "value string",
    "binaryFile": "path string, modificationTime timestamp, length bigint, content binary",
}
# Characters percent-encoded in the path of a staged copy; each path segment is also prefixed with a letter.
_PERCENT_ESCAPES = {ord("%"): "%25", ord(":"): "%3A"}


def _decode_path(encoded_path: Column) -> Column:
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def _relative_path(root: str) -> Column:
    return F.substr(_decode_path(F.col("location")), F.lit(len(root) + 2))


def _scan(
    spark: SparkSession, file_format: str, paths: Sequence[str], name_glob: str
) -> DataFrame:
    """Read the files under ``paths`` that match ``name_glob``, returning their ``content`` and file metadata."""
    reader = spark.read.format(file_format).schema(_SCHEMAS[file_format])
    reader = reader.options(
        recursiveFileLookup=True, pathGlobFilter=name_glob, lineSep="\n"
    )
    df = reader.load([filesystem.escape_glob(path) for path in paths])
    return df.select(
        F.col("_metadata.file_path").alias("location"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col(df.columns[-1]).alias("content"),
    )


@dataclass(frozen=True)
class FolderFiles(DeliveredFiles):
    """Manifest files under the given datasets' folders, optionally restricted to ``paths``."""

    root: str
    manifest: Manifest
    datasets: Sequence[Dataset]
    paths: Sequence[str] | None = None

    def in_folders(self, *datasets: Dataset) -> "FolderFiles":
        folders = {dataset.folder for dataset in datasets}
        return replace(
            self,
            datasets=[
                dataset for dataset in self.datasets if dataset.folder in folders
            ],
        )

    def listing(self) -> DataFrame:
        """Return the ``file_path``, ``n_bytes`` and ``delivered_at`` of each file."""
        files = self.manifest.files.filter(in_folders(self.datasets))
        if self.paths is None:
            return files
        selected_paths = files.sparkSession.range(1).select(
            F.explode(F.split(F.lit("\0".join(self.paths)), "\0"))
        )
        return files.join(selected_paths.toDF("file_path"), "file_path", "left_semi")

    def whole(self) -> DataFrame:
        empty_files = (
            self.listing()
            .filter(F.col("n_bytes") == 0)
            .select("file_path", "delivered_at", F.lit(b""))
        )
        return self._read_whole("", F.lit(True)).union(empty_files)

    def lines(
        self,
        datasets: Sequence[Dataset],
        item_transform: ItemTransform = lambda items: items,
    ) -> DataFrame:
        verdict = file_verdict(datasets)
        archives = unpacking.read_blocks(
            self._read_whole(".zip", verdict == ZIP).withColumn("verdict", F.lit(ZIP))
        )
        skipped_files = self.listing().filter(
            ~verdict.isin(CSV, ZIP) | (F.col("n_bytes") == 0)
        )
        skipped_files = skipped_files.withColumns(
            {
                "verdict": F.when(verdict == ZIP, UNREADABLE_ZIP).otherwise(verdict),
                "header_line": F.when(verdict == CSV, ""),
                "member": F.lit(""),
                "text": F.lit(""),
            }
        )
        blocks = archives.unionByName(skipped_files, allowMissingColumns=True).drop(
            "n_bytes"
        )
        standalone_lines = assign_line_numbers(
            *self._read("text", ".csv", verdict == CSV), item_transform
        )
        return split_blocks_into_lines(item_transform(blocks)).unionByName(
            standalone_lines
        )

    def _read_whole(self, suffix: str, file_filter: Column) -> DataFrame:
        df, add_file_metadata = self._read("binaryFile", suffix, file_filter)
        return add_file_metadata(df).select(
            "file_path", "delivered_at", F.col("content").alias("file_bytes")
        )

    def _read(
        self, file_format: str, suffix: str, file_filter: Column
    ) -> tuple[DataFrame, ItemTransform]:
        """Return a scan of the non-empty files ending in ``suffix``, and a transform that adds file metadata.

        The transform adds ``file_path`` and ``delivered_at``, then applies ``file_filter``.
        """
        spark = self.manifest.files.sparkSession
        is_special_path = F.col("file_path").rlike(SPECIAL_PATH_PATTERN)
        folder_stats = {
            dataset.folder: self.manifest.totals(dataset.folder)
            for dataset in self.datasets
        }
        selected_paths = (
            [folder for folder, stats in folder_stats.items() if stats.n_files]
            if self.paths is None
            else self.paths
        )
        paths = [
            f"{self.root}/{path}"
            for path in selected_paths
            if not re.search(SPECIAL_PATH_PATTERN, path)
        ]
        staging_dir = work_folder(spark, "copies")
        if any(stats.n_awkward for stats in folder_stats.values()):
            paths += self._copy(
                self.listing().filter(file_filter & is_special_path),
                staging_dir,
                suffix,
            )

        def add_file_metadata(df: DataFrame) -> DataFrame:
            is_staged = _decode_path(F.col("location")).startswith(staging_dir)
            staged_path = _relative_path(staging_dir)
            original_path = _decode_path(
                F.regexp_replace(staged_path, r"^[^/]*/x|(/)x|/content[^/]*$", "$1")
            )
            timestamp_str = F.substring_index(staged_path, "/", 1)
            delivered_at = F.when(
                is_staged,
                F.to_timestamp_ntz(timestamp_str, F.lit("yyyy-MM-dd-HH-mm-ss.SSSSSS")),
            )
            metadata_cols = {
                "file_path": F.when(is_staged, original_path).otherwise(
                    _relative_path(self.root)
                ),
                "delivered_at": delivered_at.otherwise(utc_wall_time("modified")),
            }
            return df.withColumns(metadata_cols).filter(
                file_filter & (is_staged | ~is_special_path)
            )

        n_tasks = sum(
            stats.n_files // _FILES_PER_TASK + stats.n_bytes // _BYTES_PER_TASK
            for stats in folder_stats.values()
        )
        df = _scan(spark, file_format, paths, f"*{suffix}").filter(
            ~F.substring_index("location", "/", -1).contains(":")
        )
        return (
            df.coalesce(n_tasks + spark.sparkContext.defaultParallelism),
            add_file_metadata,
        )

    def _copy(
        self, special_files: DataFrame, staging_dir: str, suffix: str
    ) -> list[str]:
        """Stage files Spark cannot open under sanitized paths prefixed with their delivery time; return the paths to scan."""
        spark = special_files.sparkSession
        for path, delivered_at in special_files.select(
            "file_path", "delivered_at"
        ).toLocalIterator():
            sanitized_path = "/".join(
                f"x{name}" for name in path.translate(_PERCENT_ESCAPES).split("/")
            )
            filesystem.copy(
                spark,
                f"{self.root}/{path}",
                f"{staging_dir}/{delivered_at:%F-%H-%M-%S.%f}/{sanitized_path}/content{suffix}",
            )
        return [staging_dir] if filesystem.exists(spark, staging_dir) else []


@dataclass(frozen=True)
class DeliveryFolder:
    """A landing directory with one folder per dataset. Listed on every use unless snapshotted with :meth:`listed`."""

    spark: SparkSession
    root: str
    snapshot: Manifest | None = None

    def path(self, dataset: Dataset) -> str:
        """Return the path of a dataset's folder."""
        return f"{self._root()}/{dataset.folder}"

    def listed(self) -> "DeliveryFolder":
        """Return a copy with a snapshot of the full file listing, reusing an existing snapshot if there is one."""
        return replace(
            self,
            snapshot=self.snapshot
            or Manifest.take(self.spark, self._root(), self._root()),
        )

    def files(self, dataset: Dataset) -> FolderFiles:
        """Return all files under a dataset's folder, at any depth."""
        manifest = self.snapshot or Manifest.take(
            self.spark, self._root(), self.path(dataset)
        )
        return FolderFiles(self._root(), manifest, [dataset])

    def all_files(self, datasets: Sequence[Dataset] = DATASETS) -> FolderFiles:
        """Return all files under the given datasets' folders."""
        return FolderFiles(self._root(), self.listed().snapshot, datasets)

    def strays(self, datasets: Sequence[Dataset] = DATASETS) -> DataFrame:
        """Return the manifest rows for files outside the given datasets' folders."""
        return self.listed().snapshot.files.filter(~in_folders(datasets))

    def _root(self) -> str:
        return filesystem.qualify_path(self.spark, self.root).rstrip("/")
