"""Checkpointed ingestion that can resume after any interruption and loads each file exactly once."""

from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.plans.ingest import load_files
from itinera.session import materialize, tidying_up
from itinera.sources import filesystem
from itinera.sources.datasets import Dataset
from itinera.sources.deliveries import file_verdict
from itinera.sources.folders import DeliveryFolder
from itinera.sources.unpacking import CSV, ZIP
from itinera.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ResumableLoad:
    """Appends a folder's files to its typed table in batches, tracking processed files in a checkpoint table.

    Each batch writes its data partition, then its checkpoint partition in ``T_loaded_files``. It is
    committed once the second write completes. Until then, the next run retries the batch and overwrites both.
    """

    delivery: DeliveryFolder
    dataset: Dataset
    warehouse: Warehouse
    files_per_batch: int = 10_000
    writer: str = "load"
    """Writer ID used in batch names, which prevents different load types from writing to the same table."""

    def finished_files(self) -> DataFrame:
        """Return the ``file_path`` of every loaded CSV and archive."""
        return self._ledger().filter(file_verdict([self.dataset]).isin(CSV, ZIP))

    def rows(self) -> DataFrame:
        """Return the typed rows from committed batches, each with its ``file_path``."""
        return self._of_finished_batches(
            self.dataset.table, f"file_path string, {self.dataset.schema}"
        )

    @tidying_up()
    def run(self, max_batches: int | None = None) -> int:
        """Process files not yet checkpointed, in at most ``max_batches`` batches, and return the file count.

        The folder is listed once. Files that cannot be loaded are reported once, in their own batch.
        """
        self.warehouse.require_sole_writer(self.dataset.table, self.writer)
        files = self.delivery.files(self.dataset)
        pending_df = materialize(
            files.listing()
            .select("file_path")
            .join(self._ledger(), "file_path", "left_anti")
        )
        n_files, last_path = 0, ""
        for _ in count() if max_batches is None else range(max_batches):
            remaining_df = pending_df.filter(F.col("file_path") > last_path).orderBy(
                "file_path"
            )
            paths = [row.file_path for row in remaining_df.take(self.files_per_batch)]
            if paths:
                batch = self._open_batch()
                batch_files = replace(files, paths=paths)
                load_files(batch_files, self.dataset, batch, with_file_path=True)
                batch.write(
                    self._ledger_table, batch_files.listing().select("file_path")
                )
                n_files = n_files + len(paths)
                last_path = paths[-1]
            if len(paths) < self.files_per_batch:
                break
        return n_files

    def totals_per_file(self) -> DataFrame:
        """Return the row count and the sum of the main measure for each loaded file."""
        measure = self.dataset.main_measure
        totals_df = (
            self.rows()
            .groupBy("file_path")
            .agg(F.count("*").alias("n_rows"), F.sum(measure).alias(measure))
        )
        return (
            self.finished_files()
            .join(totals_df, "file_path", "left")
            .fillna(0, "n_rows")
        )

    @property
    def _ledger_table(self) -> str:
        return f"{self.dataset.table}_loaded_files"

    def _ledger(self) -> DataFrame:
        return self._of_finished_batches(self._ledger_table, "file_path string")

    def _open_batch(self) -> Warehouse:
        entries = filesystem.list_folder(
            self.warehouse.spark, self.warehouse.path(self._ledger_table)
        )
        n_started_batches = sum(entry.startswith("batch=") for entry in entries)
        batches = (
            self.warehouse.for_batch(self.writer, batch_id)
            for batch_id in count(max(n_started_batches - 1, 0))
        )
        return next(
            batch for batch in batches if not batch.is_complete(self._ledger_table)
        )

    def _of_finished_batches(self, table: str, schema: str) -> DataFrame:
        df = self.warehouse.read(table, f"{schema}, batch string")
        return df.filter(F.col("batch") < self._open_batch().batch).drop("batch")
