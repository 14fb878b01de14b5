"""Read delivered files from a directory tree or a table, and expand them into archive members and lines."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itinera.functions.file_names import base_name, is_health_file, parent_folder
from itinera.operators.joins import skew_join
from itinera.session import materialize
from itinera.sources import unpacking
from itinera.sources.datasets import DATASETS, HEALTH, Dataset
from itinera.sources.unpacking import CSV, OTHER, ZIP

WRONG_FOLDER = "wrong_folder"

ItemTransform = Callable[[DataFrame], DataFrame]


def in_folders(datasets: Sequence[Dataset]) -> Column:
    """Check whether ``file_path`` is under any of the datasets' folders, at any depth."""
    return reduce(
        or_,
        [F.col("file_path").startswith(f"{dataset.folder}/") for dataset in datasets],
        F.lit(False),
    )


def file_verdict(datasets: Sequence[Dataset]) -> Column:
    """Classify a file by ``file_path`` alone as ``csv``, ``zip``, ``other`` or ``wrong_folder``."""
    path = F.col("file_path")
    folder = parent_folder(path)
    in_health_folder = folder.isin(
        [dataset.folder for dataset in datasets if dataset.table == HEALTH.table]
    )
    return (
        F.when(~folder.isin([dataset.folder for dataset in datasets]), WRONG_FOLDER)
        .when(
            in_health_folder,
            F.when(is_health_file(base_name(path)), CSV).otherwise(OTHER),
        )
        .when(path.endswith(".csv"), CSV)
        .when(path.endswith(".zip"), ZIP)
        .otherwise(OTHER)
    )


def _has_text() -> Column:
    return ~F.col("line").isin("", "\r")


def _strip_line_endings(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    return lines.withColumn(
        "line",
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line),
    )


def split_blocks_into_lines(blocks: DataFrame) -> DataFrame:
    """Explode ``text`` blocks into lines, in the format returned by :meth:`DeliveredFiles.lines`."""
    text = F.when(F.col("verdict") == CSV, F.col("text")).otherwise("")
    lines = (
        blocks.select("*", F.posexplode(F.split(text, "\n")).alias("position", "line"))
        .withColumn(
            "line_no", F.coalesce("first_line_no", F.lit(1)) + F.col("position")
        )
        .drop("text", "first_line_no", "position")
    )
    return _strip_line_endings(lines.filter((F.col("line_no") == 1) | _has_text()))


def assign_line_numbers(
    scanned: DataFrame, add_file_metadata: ItemTransform, item_transform: ItemTransform
) -> DataFrame:
    """Number the lines of CSVs read in splits, in the format returned by :meth:`DeliveredFiles.lines`.

    ``scanned`` has ``location``, ``split`` and one line per row in ``content``; ``add_file_metadata`` adds
    ``file_path`` and ``delivered_at``. A split has neither its file's header nor its line offset, so the
    lines are materialized with ordered row ids and joined to per-split metadata that provides both.
    """
    rows = materialize(
        scanned.withColumnRenamed("content", "line").withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    split_cols = [name for name in scanned.columns if name != "content"]
    splits = rows.groupBy(*split_cols).agg(
        F.count("*").alias("n_lines"),
        F.min("row").alias("first_row"),
        F.min(F.when(_has_text(), F.col("row"))).alias("row"),
    )
    # Aggregating strings would sort all lines, so look up each split's first non-empty line by row id.
    splits = materialize(splits)
    first_lines = rows.select("row", "line").join(splits, "row", "left_semi")
    split_window = Window.partitionBy("location").orderBy("split")
    line_offset = (
        F.sum("n_lines").over(split_window) - F.col("n_lines") + 1 - F.col("first_row")
    )
    header_candidate = F.when(
        F.isnotnull("line"),
        F.struct((F.col("row") + F.col("shift")).alias("line_no"), "line"),
    )
    splits = _strip_line_endings(splits.join(first_lines, "row", "left")).withColumn(
        "shift", line_offset
    )
    splits = add_file_metadata(
        splits.withColumn(
            "header", F.min(header_candidate).over(Window.partitionBy("location"))
        )
    ).select(
        "location",
        "split",
        "shift",
        F.col("header.line_no").alias("header_no"),
        F.coalesce("header.line", F.lit("")).alias("header_line"),
        "file_path",
        "delivered_at",
        F.lit("").alias("member"),
        F.lit(CSV).alias("verdict"),
    )
    splits = materialize(item_transform(splits))
    lines = rows.select("location", "split", "row", "line").filter(_has_text())
    lines = skew_join(
        lines, splits.filter(F.col("verdict") == CSV), ["location", "split"]
    )
    lines = lines.withColumn("line_no", F.col("row") + F.col("shift")).filter(
        F.col("line_no") > F.col("header_no")
    )
    items = splits.filter(F.col("split") == 0).withColumns(
        {"line_no": F.lit(1), "line": F.lit("")}
    )
    return (
        _strip_line_endings(lines.drop("row"))
        .unionByName(items)
        .drop("location", "split", "shift", "header_no")
    )


class DeliveredFiles(ABC):
    """A set of delivered files. An *item* is a file or an archive member."""

    @abstractmethod
    def in_folders(self, *datasets: Dataset) -> "DeliveredFiles":
        """Filter to the files under the given datasets' folders, at any depth."""

    @abstractmethod
    def whole(self) -> DataFrame:
        """Return one row per file with ``file_path``, ``delivered_at`` and ``file_bytes``."""

    @abstractmethod
    def lines(
        self,
        datasets: Sequence[Dataset],
        item_transform: ItemTransform = lambda items: items,
    ) -> DataFrame:
        """Return one row per non-empty line, with ``line_no``, ``line`` and the item's columns.

        Every item, CSV or not, also has a placeholder row for line 1 with an empty ``line``.
        ``item_transform`` receives the items with their ``header_line`` before they are expanded
        into lines. It may add columns, or change the ``verdict`` to skip a CSV.
        """

    def items(self, verdict: Column | None = None, digests: bool = False) -> DataFrame:
        """Return one row per item: ``file_path``, ``member``, ``delivered_at``, ``n_bytes``, ``verdict``.

        Files that ``verdict`` classifies as ``zip`` are unpacked. ``digests`` adds ``content_md5``.
        """
        verdict = file_verdict(DATASETS) if verdict is None else verdict
        return unpacking.list_items(
            self.whole().withColumn("verdict", verdict), digests
        )


@dataclass(frozen=True)
class StoredFiles(DeliveredFiles):
    """Delivered files stored as rows of a table."""

    table: DataFrame

    def in_folders(self, *datasets: Dataset) -> "StoredFiles":
        return StoredFiles(self.table.filter(in_folders(datasets)))

    def whole(self) -> DataFrame:
        return self.table

    def lines(
        self,
        datasets: Sequence[Dataset],
        item_transform: ItemTransform = lambda items: items,
    ) -> DataFrame:
        return split_blocks_into_lines(
            item_transform(
                unpacking.read_blocks(
                    self.table.withColumn("verdict", file_verdict(datasets))
                )
            )
        )
