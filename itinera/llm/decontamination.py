"""Benchmark decontamination: detect benchmark passages in training documents, allowing word substitutions.

A document overlaps an item if 10 of 13 consecutive words match by position. Words are case-insensitive
runs of letters and digits. An item of 8 or 9 words must occur in full, and a shorter one must match
the whole document, since a common phrase is not evidence of leakage.

Both sides hash the words selected by a few fixed masks at every position (spaced seeds: Ma, Tromp and
Li, 2002). The two sides are joined on the seed, and the context of each hit is compared. A fixed-size
Bloom filter of the benchmark seeds discards most corpus seeds before the join.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.functions.evaluation import evaluate_once
from itinera.llm.arrays import SPACE, hash_words, to_list_array, mix64
from itinera.llm.tasks import broadcast_to_workers, text_chunks
from itinera.session import drop_materialized, materialize

WINDOW, MIN_AGREEING, MIN_PASSAGE = 13, 10, 8
# A 1 marks a word to hash. For any three mismatches in a 13-word window, at least one mask avoids them all.
MASKS = ("1111011", "11001111", "1010010111", "1110100011", "110100010011")

# Word offsets, relative to a seed's first word, covering every window that can contain the seed.
_CONTEXT_OFFSETS = np.arange(min(map(len, MASKS)) - WINDOW, WINDOW)
_HASH_MULTIPLIERS = mix64(np.arange(1, WINDOW + 1, dtype=np.uint64)) | 1
_NORMALISATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else SPACE for byte in range(256)
)
_SEEDS_PER_BATCH = 1 << 16


def _hash_normalised_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return hash_words(
        pc.replace_substring_regex(casefolded, r"[^\x00-\x7F\pL\pM\pN]", " "),
        _NORMALISATION_TABLE,
    )


def _spaced_seeds(
    word_hashes: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(positions, seeds)`` for each mask, followed by whole-text seeds for the short texts."""
    lengths = np.diff(offsets)
    n_remaining = np.repeat(offsets[1:], lengths) - np.arange(len(word_hashes))
    in_passage = np.repeat(lengths >= MIN_PASSAGE, lengths)
    padded = np.append(word_hashes, np.zeros(WINDOW, np.uint64))
    shifted = [
        padded[i : i + len(word_hashes)] * multiplier
        for i, multiplier in enumerate(_HASH_MULTIPLIERS)
    ]
    for mask in MASKS:
        positions = np.flatnonzero(in_passage & (n_remaining >= len(mask)))
        yield positions, reduce(
            add, (shifted[i] for i, bit in enumerate(mask) if bit == "1")
        )[positions]
    short_starts = offsets[:-1][(lengths > 0) & (lengths < MIN_PASSAGE)]
    yield short_starts, reduce(
        add,
        (
            shifted[i][short_starts] * (n_remaining[short_starts] > i)
            for i in range(MIN_PASSAGE)
        ),
    )


def _might_contain(bitmap: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return whether both Bloom filter bits are set for each seed; see :func:`_build_bloom_filter`."""
    blocks = bitmap.take(((seeds >> 12) & (len(bitmap) - 1)).view(np.int64))
    return ((blocks >> (seeds & 63)) & (blocks >> ((seeds >> 6) & 63)) & 1).astype(bool)


def _generate_seed_batches(
    bitmap: Callable[[], np.ndarray] | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in text_chunks(batch["text"]):
            word_hashes, offsets = _hash_normalised_words(texts)
            candidates = []
            for positions, seeds in _spaced_seeds(word_hashes, offsets):
                selected = _might_contain(bitmap(), seeds) if bitmap else slice(None)
                candidates.append(
                    np.stack([positions[selected], seeds[selected].view(np.int64)])
                )
            candidates = np.hstack(candidates)
            for start in range(0, candidates.shape[1], _SEEDS_PER_BATCH):
                positions, seeds = candidates[:, start : start + _SEEDS_PER_BATCH]
                row_indices = np.searchsorted(offsets, positions, "right") - 1
                word_indices = positions[:, None] + _CONTEXT_OFFSETS
                in_bounds = (word_indices >= offsets[row_indices, None]) & (
                    word_indices < offsets[row_indices + 1, None]
                )
                context = pa.array(
                    word_hashes.take(word_indices, mode="clip")
                    .astype(np.int32)
                    .ravel(),
                    mask=~in_bounds.ravel(),
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"][row_slice].take(row_indices),
                        "seed": seeds,
                        "position": positions - offsets[row_indices],
                        "n_words": offsets[row_indices + 1] - offsets[row_indices],
                        "around": to_list_array(
                            context,
                            np.arange(len(row_indices) + 1) * len(_CONTEXT_OFFSETS),
                        ),
                    }
                )


def _extract_seeds(
    df: DataFrame, key: str, text: str, bitmap: Callable[[], np.ndarray] | None = None
) -> DataFrame:
    """Return one row per seed, with its context word hashes in ``around`` (null outside the text)."""
    texts = df.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    schema = f"id {texts.dtypes[0][1]}, seed long, position long, n_words long, around array<int>"
    return texts.mapInArrow(partial(_generate_seed_batches, bitmap), schema)


def _build_bloom_filter(seeds: DataFrame, n_blocks: int) -> np.ndarray:
    """Build a blocked Bloom filter. A seed's low 12 bits select two bits in the block indexed by its next bits."""
    block_index = F.shiftright("seed", 12).bitwiseAND(n_blocks - 1)
    bits = F.expr(
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
    )
    nonzero_blocks = seeds.groupBy(block_index).agg(F.bit_or(bits)).toArrow()
    bitmap = np.zeros(n_blocks, np.int64)
    bitmap[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return bitmap.view(np.uint64)


def _match_bitmask(left_col: str, right_col: str) -> Column:
    """Return a bitmask of the positions at which two arrays of word hashes match."""
    positions = range(len(_CONTEXT_OFFSETS))
    match_bits = (
        F.when(F.col(left_col)[i] == F.col(right_col)[i], 1 << i).otherwise(0)
        for i in positions
    )
    return reduce(add, match_bits)


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    bitmap_bits: int = 26,
    key: str = "doc_id",
    item_key: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per overlapping ``doc_id`` and ``item_id`` pair.

    ``first_word`` is the zero-based word offset of the first hit in the document, and ``n_agreeing`` is the
    number of matching words in the best window. A passage shared by several items is attributed to the smallest id.
    Null and empty texts never match. Rows with the same id, including null, are reported together.

    The Bloom filter has 2 ** ``bitmap_bits`` bits. Saturating it enlarges the join but does not affect correctness.
    """
    items = _extract_seeds(benchmark, item_key, text).withColumn(
        "needed", F.least("n_words", F.lit(MIN_AGREEING))
    )
    items = items.groupBy("seed", F.col("around").alias("passage"), "needed").agg(
        F.min("id").alias("item_id")
    )
    items = materialize(items)
    bitmap = broadcast_to_workers(
        docs.sparkSession, _build_bloom_filter(items, 1 << (bitmap_bits - 6))
    )

    hits = _extract_seeds(docs, key, text, bitmap).join(items, "seed")
    hits = hits.select(
        "*", evaluate_once(_match_bitmask("around", "passage").alias("agree"))
    )
    windows = (
        F.shiftright("agree", start).bitwiseAND(2**WINDOW - 1)
        for start in range(len(_CONTEXT_OFFSETS) - WINDOW + 1)
    )
    hits = hits.withColumn("n_agreeing", F.greatest(*map(F.bit_count, windows)))
    overlaps = materialize(
        hits.filter(F.col("n_agreeing") >= F.col("needed"))
        .groupBy(F.col("id").alias("doc_id"), "item_id")
        .agg(
            F.min("position").alias("first_word"),
            F.max("n_agreeing").alias("n_agreeing"),
        )
    )
    drop_materialized(items)
    return overlaps


def contamination_report(
    docs: DataFrame, overlaps: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return a ``contaminated`` flag, the matched item count and the smallest item id for each row of ``docs``."""
    per_doc = overlaps.groupBy(F.col("doc_id").alias("hit_id")).agg(
        F.count("*").alias("n_items"), F.min("item_id").alias("first_item")
    )
    joined = docs.select(F.col(key).alias("doc_id")).join(
        per_doc, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left"
    )
    n_items = F.coalesce("n_items", F.lit(0))
    return joined.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "first_item",
    )


def drop_contaminated(
    docs: DataFrame, overlaps: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Drop rows whose id appears in ``overlaps``, keeping all columns. The id comparison is null-safe."""
    return docs.join(overlaps, docs[key].eqNullSafe(overlaps["doc_id"]), "left_anti")
