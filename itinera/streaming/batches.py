"""Shared streaming helpers: query startup and table-backed running sums."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from itinera.operators.flows import by_date
from itinera.operators.provinces import round_measures, sum_by_key
from itinera.sources.warehouse import Warehouse


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream with a trigger interval such as ``"10 minutes"``, or with ``availableNow`` if none is given.

    The checkpoint is stored in the warehouse because it is only valid together with the tables there.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", warehouse.path(f"_checkpoints/{name}")
    ).start()


@dataclass(frozen=True)
class SlotSums:
    """Per-batch partial sums by time and key, stored unrounded because late rows can still change a slot's total."""

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    measures: Sequence[str]

    def add(self, df: DataFrame, batch_id: int) -> list[date]:
        """Write a batch's partial sums and return the affected dates."""
        return self.warehouse.append_batch(
            self._table, self._sums(df).select("*", by_date()), batch_id
        )

    def rounded(self, dates: Collection[date]) -> DataFrame:
        """Return the totals for the given dates across all batches so far, rounded to integers.

        Only dates with multiple batches are re-aggregated; a single batch's sums are already the totals.
        """
        multi_batch_dates = {
            day for day in dates if self.warehouse.count_batches(self._table, day) > 1
        }
        totals = self._stored(set(dates) - multi_batch_dates).unionByName(
            self._sums(self._stored(multi_batch_dates))
        )
        return round_measures(totals, self.measures)

    @property
    def _table(self) -> str:
        return f"_slot_sums/{self.name}"

    def _stored(self, dates: Collection[date]) -> DataFrame:
        columns = [
            *(f"{key} string" for key in self.keys),
            *(f"{name} double" for name in self.measures),
        ]
        stored = self.warehouse.read_dates(
            self._table, ", ".join(["date_time timestamp_ntz", *columns]), dates
        )
        return stored.select("date_time", *self.keys, *self.measures)

    def _sums(self, df: DataFrame) -> DataFrame:
        return sum_by_key(df, ["date_time", *self.keys], self.measures)
