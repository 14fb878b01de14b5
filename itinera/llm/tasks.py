"""Utilities that bound memory use in Python tasks: chunking, rebatching by key and per-worker state."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from itinera.llm.arrays import bounded_slices

T = TypeVar("T")

# Small enough for the arrays derived from a chunk to fit in the CPU cache.
CHUNK_BYTES = 1 << 18
# Per-row overhead added to the text size, which bounds the number of rows in a chunk.
ROW_BYTES = 8


def text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) chunks of about ``chunk_bytes``, never splitting a text. Nulls become empty strings."""
    for rows in bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, chunk_bytes
    ):
        yield rows, texts[rows].fill_null("").cast(pa.string())


def make_text_udf(
    compute: Callable[[pa.Array], Any], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``compute`` on each chunk of texts, expecting one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(compute(chunk)) for _, chunk in text_chunks(texts, chunk_bytes)]
        )

    udf = F.arrow_udf(apply_in_chunks, return_type)
    return lambda text: udf(
        (F.col(text) if isinstance(text, str) else text).cast("string")
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``target_bytes``."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_rows = len(batch) * target_bytes // (batch.nbytes + 1) + 1
        yield from (
            batch[start : start + n_rows] for start in range(0, len(batch), n_rows)
        )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``target_bytes`` each, without splitting a key across batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in _split_batches(batches, target_bytes):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if (
            last_group_start
            and batch.nbytes + sum(part.nbytes for part in buffer) >= target_bytes
        ):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer, batch = [], batch[last_group_start:]
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def broadcast_to_workers(spark: SparkSession, state: T) -> Callable[[], T]:
    """Broadcast an object of bounded size. Each Python worker deserialises it once and reuses it across tasks."""
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(state)})

    def get_state() -> T:
        cache = broadcast.value
        if "state" not in cache:
            cache["state"] = cloudpickle.loads(cache["packed"])
        return cache["state"]

    return get_state


class WorkerCache:
    """A cache of computed values keyed by byte string, cleared once its estimated size exceeds ``MAX_BYTES``."""

    MAX_BYTES = 48 << 20
    ENTRY_BYTES = 150

    def __init__(self) -> None:
        self._values: dict[bytes, Any] = {}
        self._n_bytes = 0

    def get(
        self, keys: list[bytes], compute: Callable[[list[bytes]], Iterable]
    ) -> list:
        """Return the value for each key, passing all cache misses to ``compute`` in a single call."""
        if self._n_bytes > self.MAX_BYTES:
            self._values, self._n_bytes = {}, 0
        values = self._values
        if missing := [key for key in keys if key not in values]:
            values.update(zip(missing, compute(missing), strict=True))
            self._n_bytes += sum(map(len, missing)) + self.ENTRY_BYTES * len(missing)
        return [values[key] for key in keys]
