"""Compute exact token counts without encoding every text and without a shuffle.

A text's token count is the sum of its pre-tokens' counts, which tasks look up in two tiers. The first
is a broadcast hash table of frequent pre-tokens, at nine bytes per slot. Misses fall back to a
per-worker cache that persists across tasks, and only cache misses are encoded by the tokenizer library.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.llm.arrays import to_byte_buffer, hash_spans, lengths_to_offsets
from itinera.llm.pre_tokens import SpaceSplitter, load_splitter
from itinera.llm.tables import read_tokenizer_file
from itinera.llm.tasks import (
    WorkerCache,
    broadcast_to_workers,
    text_chunks,
    make_text_udf,
)

_CHUNK_BYTES = 1 << 20
# Longer documents are sampled for the table at a proportionally lower rate, which bounds the bytes sampled.
_TYPICAL_DOC_BYTES = 4000
_MAX_LENGTH = np.iinfo(np.uint8).max


class TokenCountTable:
    """A linear-probing hash table from 64-bit pre-token hash to token count (1 to 255). Zero marks an empty slot."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        self._n_homes = 4 << len(hashes).bit_length()
        order = np.argsort(self._homes(hashes), kind="stable")
        # Insert in home slot order: each entry takes its home slot if free, else the slot after the previous entry.
        ranks = np.arange(len(order))
        slots = np.maximum.accumulate(self._homes(hashes[order]) - ranks) + ranks
        n_slots = slots.max(initial=self._n_homes) + 2
        self._hashes = np.zeros(n_slots, np.uint64)
        self._lengths = np.zeros(n_slots, np.uint8)
        self._hashes[slots], self._lengths[slots] = hashes[order], counts[order]

    def _homes(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (self._n_homes - 1)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each hash, or zero if it is not in the table."""
        slots = self._homes(hashes)
        pending = np.flatnonzero(self._hashes[slots] != hashes)
        while len(pending := pending[self._lengths[slots[pending]] != 0]):
            slots[pending] += 1
            pending = pending[self._hashes[slots[pending]] != hashes[pending]]
        return self._lengths[slots].astype(np.int64)


def _byte_spans(
    splitter: SpaceSplitter, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    data, _ = to_byte_buffer(texts)
    char_to_byte = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
    starts, ends = splitter.spans(texts.to_pylist())
    return char_to_byte[starts], char_to_byte[ends]


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    buffer = data.tobytes()
    return [
        buffer[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]


class TokenCounter:
    """A two-tier token counter whose table holds up to ``n_entries`` of the most repeated pre-tokens in ``texts``."""

    def __init__(self, splitter: SpaceSplitter, texts: pa.Array, n_entries: int):
        self._splitter = splitter
        self._cache = WorkerCache()
        frequencies = Counter()
        for _, chunk in text_chunks(texts, _CHUNK_BYTES):
            frequencies.update(
                _slice_bytes(to_byte_buffer(chunk)[0], *_byte_spans(splitter, chunk))
            )
        frequent = [
            pre_token for pre_token, n in frequencies.most_common(n_entries) if n > 1
        ]
        data, offsets = to_byte_buffer(pa.array(frequent, pa.binary()))
        counts = np.array(self._encode(frequent), np.int64)
        in_range = (counts > 0) & (counts <= _MAX_LENGTH)
        self.table = TokenCountTable(
            hash_spans(data, offsets[:-1], np.diff(offsets))[in_range], counts[in_range]
        )

    def _encode(self, pre_tokens: list[bytes]) -> list[int]:
        return [self._splitter.count(pre_token.decode()) for pre_token in pre_tokens]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        data, offsets = to_byte_buffer(texts)
        starts, ends = _byte_spans(self._splitter, texts)
        hashes = hash_spans(data, starts, ends - starts)
        counts = self.table.lookup(hashes)
        misses = np.flatnonzero(counts == 0)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        missing_pre_tokens = _slice_bytes(
            data, starts[misses[first_indices]], ends[misses[first_indices]]
        )
        counts[misses] = np.array(
            self._cache.get(missing_pre_tokens, self._encode), np.int64
        )[inverse]
        return np.diff(lengths_to_offsets(counts)[np.searchsorted(starts, offsets)])


def with_token_counts(
    docs: DataFrame,
    tokenizer: str,
    *,
    table_entries: int = 100_000,
    table_docs: int = 5000,
    text: str = "text",
) -> DataFrame:
    """Add or replace ``n_tokens``: the tokenizer library's count for each full text, with no special tokens added.

    ``tokenizer`` is the path to a ``.json`` or ``.model`` file. Null and empty texts have zero tokens, and
    special-token strings in a text get the library's default handling. Each row is counted independently.

    The lookup table has at most ``table_entries`` entries, built from about ``table_docs`` documents sampled
    from the whole corpus. These settings affect only performance, never the counts.
    """
    spark = docs.sparkSession
    splitter = load_splitter(tokenizer, read_tokenizer_file(spark, tokenizer))
    text_col = F.col(text).cast("string")
    size_factor = F.greatest(F.octet_length(text_col) / _TYPICAL_DOC_BYTES, F.lit(1))
    sample = docs.filter(
        F.rand(0) * size_factor < min(1, table_docs / max(docs.count(), 1))
    )
    texts = sample.select(text_col).toArrow()[0].combine_chunks()
    get_counter = broadcast_to_workers(
        spark, TokenCounter(splitter, texts, table_entries)
    )
    return docs.withColumn(
        "n_tokens",
        make_text_udf(lambda chunk: get_counter().count(chunk), "long", _CHUNK_BYTES)(
            text
        ),
    )
