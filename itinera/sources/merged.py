"""Tables with read-modify-write updates, which cannot be overwritten in place.

An update has two phases. New rows are first written to a staging folder, leaving the table
unchanged. They are then published by overwriting the affected partitions. A failure while staging
has no effect; after a failure while publishing, the next update starts by retrying the publish.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from itinera.session import materialize_with_metrics
from itinera.sources import filesystem
from itinera.sources.warehouse import Warehouse

_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class MergedTable:
    """A Parquet table that supports merging updates, with a single writer at a time."""

    warehouse: Warehouse
    name: str
    schema: str
    partition: str | None = None
    """Low-cardinality partition column, such as the date. If None, each update rewrites the whole table."""

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given partitions."""
        df = self.warehouse.read(self.name, self.schema)
        return (
            df
            if partitions is None
            else df.filter(F.col(self.partition).isin(list(partitions)))
        )

    def is_created(self) -> bool:
        """Check whether :meth:`create` has completed."""
        return self.warehouse.is_complete(self.name)

    def create(self, df: DataFrame) -> None:
        """Create or overwrite the table from a DataFrame that does not read from it."""
        self._finish_last_change()
        self.warehouse.write(self.name, df.select(*self._columns), self._partition_by)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> list[str]:
        """Overwrite the partitions in ``updates`` with ``merge_fn(existing, updates)`` and return the partition values."""
        updates, metrics = materialize_with_metrics(
            updates, partitions=F.collect_set(F.col(self.partition).cast("string"))
        )
        affected_partitions = sorted(metrics["partitions"])
        if affected_partitions:
            self.change(
                lambda: merge_fn(self.read(affected_partitions), updates), batch_id
            )
        return affected_partitions

    def change(
        self, build_rows: Callable[[], DataFrame], batch_id: int | None = None
    ) -> None:
        """Overwrite the partitions present in ``build_rows()``, which may read the table.

        A stream replays its last batch after a restart. Passing ``batch_id`` makes that replay idempotent.
        """
        self._finish_last_change()
        is_replay = self.warehouse.is_complete(self._staging) and self._staging_holds(
            f"batch={batch_id}"
        )
        if not is_replay:
            batch_col = F.lit("none" if batch_id is None else batch_id).alias("batch")
            writer = (
                build_rows()
                .select(*self._columns, batch_col)
                .write.option("partitionOverwriteMode", "static")
            )
            writer.parquet(
                self.warehouse.path(self._staging),
                mode="overwrite",
                partitionBy="batch",
            )
            self._mark_staging("_SUCCESS")
            self._finish_last_change()

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _partition_by(self) -> list[str]:
        return [self.partition] if self.partition else []

    @property
    def _staging(self) -> str:
        return f"_staging/{self.name}"

    def _staging_holds(self, entry: str) -> bool:
        return filesystem.exists(
            self.warehouse.spark, f"{self.warehouse.path(self._staging)}/{entry}"
        )

    def _mark_staging(self, marker: str) -> None:
        filesystem.touch(
            self.warehouse.spark, f"{self.warehouse.path(self._staging)}/{marker}"
        )

    def _finish_last_change(self) -> None:
        if self.warehouse.is_complete(self._staging) and not self._staging_holds(
            _PUBLISHED_MARKER
        ):
            staged = self.warehouse.read(self._staging, self.schema)
            self.warehouse.replace_partitions(self.name, staged, self._partition_by)
            self._mark_staging(_PUBLISHED_MARKER)
