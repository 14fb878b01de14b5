"""Candidate filters for a set-similarity join on lines, applied within each partition.

When the words of every line are sorted in one global order, rarest first, two similar lines must share
a word in their *prefixes* (Xiao, Wang, Lin and Yu, 2008). A *posting* is one word of a line's prefix.
Two postings of a word form a candidate pair only if the lines' lengths are close enough (length
filter), enough words follow the shared one (positional filter), and their *sketches* differ in few
enough bits. Each word toggles one sketch bit, so the Hamming distance between sketches is a lower
bound on the number of differing words. None of the filters produces false negatives.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa

from itinera.llm.arrays import (
    to_binary_array,
    bounded_slices,
    to_byte_buffer,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)

# Number of hash buckets for word counts. A collision only overestimates a word's frequency.
N_BUCKETS = 1 << 20
PROFILE_SCHEMA = (
    "doc long, line long, digest long, size int, sketch binary, prefix binary"
)
# Prefixes are packed as binary because Spark would convert and store an array element by element.
PREFIX_WORD = np.dtype("<i4")

_NORMALISATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)
# Sort key layout, from high to low bits: line index within the chunk, word frequency level, word hash.
_HASH_BITS, _LEVEL_BITS = 41, 7
_MIN_SKETCH_BITS, _MAX_SKETCH_BITS = 128, 4096
# Sketch bits per word by which two similar lines may differ; enough that unrelated lines rarely pass.
_BITS_PER_DIFFERENCE = 3.5
_PAIRS_PER_BATCH = 1 << 16
_INITIAL_WINDOW_SIZE = 32
# A posting with at least this many candidates in one window is accepted without further searching.
_CROWD = 4


def word_buckets(texts: pa.Array) -> np.ndarray:
    """Return the hash bucket of every word in the texts."""
    return hash_words(texts, _NORMALISATION_TABLE)[0].view(np.int64) & (N_BUCKETS - 1)


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Quantise counts to log-scale levels that fit in a sort key."""
    return np.minimum(3 * np.log2(counts + 1), 2**_LEVEL_BITS - 1).astype(np.uint8)


def _build_sketches(
    keys: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> pa.Array:
    target_bits = (
        _BITS_PER_DIFFERENCE * sizes * float(2 * (1 - threshold) / (1 + threshold))
    )
    widths = 1 << np.ceil(
        np.log2(target_bits.clip(_MIN_SKETCH_BITS, _MAX_SKETCH_BITS))
    ).astype(np.int64)
    offsets = lengths_to_offsets(widths)
    flip_counts = np.zeros(offsets[-1], np.uint8)
    bit_indices = (keys.view(np.int64) // N_BUCKETS) & np.repeat(widths - 1, sizes)
    np.add.at(flip_counts, np.repeat(offsets[:-1], sizes) + bit_indices, np.uint8(1))
    return to_binary_array(np.packbits(flip_counts & 1), offsets // 8).cast(pa.binary())


def profile_lines(
    line_ids: pa.RecordBatch, lines: pa.Array, levels: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    """Compute the digest, distinct word count, sketch and prefix of each line that contains words."""
    word_hashes, offsets = hash_words(lines, _NORMALISATION_TABLE)
    non_empty = np.flatnonzero(np.diff(offsets))
    line_keys = np.arange(len(non_empty) + 1, dtype=np.uint64) << (
        _HASH_BITS + _LEVEL_BITS
    )
    keys = (
        levels[word_hashes.view(np.int64) & (N_BUCKETS - 1)].astype(np.uint64)
        << _HASH_BITS
    )
    keys |= np.repeat(line_keys[:-1], np.diff(offsets)[non_empty]) | (
        word_hashes & (2**_HASH_BITS - 1)
    )
    keys.sort()
    keys = keys[run_starts(keys)]
    starts = np.searchsorted(keys, line_keys)
    sizes = np.diff(starts)
    n_prefix = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )
    prefixes = to_binary_array(
        keys[concat_ranges(starts[:-1], n_prefix)].astype(PREFIX_WORD),
        lengths_to_offsets(n_prefix),
    )
    return pa.record_batch(
        {
            "doc": line_ids["doc"].take(non_empty),
            "line": line_ids["line"].take(non_empty),
            "digest": np.add.reduceat(word_hashes, offsets[non_empty]).view(np.int64),
            "size": sizes.astype(np.int32),
            "sketch": _build_sketches(keys, sizes, threshold),
            "prefix": prefixes.cast(pa.binary()),
        }
    )


class Postings:
    """Complete groups of postings, sorted by ``size`` within each group so that the length filter is a range scan.

    Input rows may be in any order; ``group_ids`` holds the 32-bit group id of each row.
    """

    def __init__(
        self, batch: pa.RecordBatch, group_ids: np.ndarray, threshold: Fraction
    ):
        keys = group_ids.astype(np.int64) << 32 | batch["size"].to_numpy()
        order = np.argsort(keys)
        self.rows = batch.take(order)
        self._keys = keys[order]
        self._shared, self._whole = threshold.as_integer_ratio()
        self._sizes = self._keys & (2**32 - 1)
        # Positional filter: only words at or after the posting's position can overlap.
        remaining = self._sizes - self.rows["position"].to_numpy()
        self._max_partner = (
            remaining * (self._whole + self._shared) // self._shared - self._sizes
        )
        data, offsets = to_byte_buffer(self.rows["sketch"])
        self._lanes = data.view(np.uint64)
        self._first_lanes = offsets[:-1] // 8
        self._widths = np.diff(offsets) // 8
        min_lanes = _MIN_SKETCH_BITS // 64
        starts = self._first_lanes // min_lanes
        self._narrow = [
            np.bitwise_xor.reduceat(self._lanes[lane::min_lanes], starts)
            for lane in range(min_lanes)
        ]

    def _folded(self, rows: np.ndarray, width: int) -> np.ndarray:
        """XOR-fold the sketches of the given rows to ``width`` 64-bit lanes."""
        folded = np.empty((len(rows), width), np.uint64)
        for source_width in np.unique(self._widths[rows]):
            mask = self._widths[rows] == source_width
            lanes = self._lanes[
                self._first_lanes[rows[mask], None] + np.arange(source_width)
            ]
            folded[mask] = np.bitwise_xor.reduce(
                lanes.reshape(-1, source_width // width, width), axis=1
            )
        return folded

    def _candidates(
        self, probes: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter pairs by minimum-width sketch, then by the candidate's position, then by wider sketches."""
        max_distance = (self._sizes[probes] + self._sizes[candidates]) * (
            self._whole - self._shared
        )
        max_distance //= self._whole + self._shared
        distance = sum(
            np.bitwise_count(lane[probes] ^ lane[candidates]) for lane in self._narrow
        )
        in_range = np.flatnonzero((distance <= max_distance) & (probes != candidates))
        probes, candidates, max_distance = (
            probes[in_range],
            candidates[in_range],
            max_distance[in_range],
        )
        passed = self._sizes[probes] <= self._max_partner[candidates]
        widths = np.minimum(self._widths[probes], self._widths[candidates])
        for width in np.unique(widths[widths > len(self._narrow)]):
            indices = np.flatnonzero(passed & (widths == width))
            diff_bits = self._folded(probes[indices], width) ^ self._folded(
                candidates[indices], width
            )
            passed[indices] = (
                np.bitwise_count(diff_bits).sum(axis=1) <= max_distance[indices]
            )
        return probes[passed], candidates[passed]

    def _search(
        self,
        is_probe: np.ndarray,
        accept: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> pa.RecordBatch:
        """Return the probe rows that ``accept`` selects from their candidate pairs.

        Candidates are scanned in windows that double in size, and a row stops once it is accepted. A group
        of near-duplicates therefore costs about one window per row instead of an all-pairs comparison.
        """
        group_keys = self._keys - self._sizes
        cursors = np.searchsorted(
            self._keys, group_keys - (-self._sizes * self._shared // self._whole)
        )
        ends = np.searchsorted(
            self._keys, group_keys + np.minimum(self._max_partner, 2**32 - 1), "right"
        )
        accepted = np.zeros(len(group_keys), bool)
        active = np.flatnonzero(is_probe)
        window_size = _INITIAL_WINDOW_SIZE
        while len(
            active := active[~accepted[active] & (cursors[active] < ends[active])]
        ):
            counts = np.minimum(ends[active] - cursors[active], window_size)
            for chunk in bounded_slices(counts, _PAIRS_PER_BATCH):
                pairs = np.repeat(active[chunk], counts[chunk]), concat_ranges(
                    cursors[active[chunk]], counts[chunk]
                )
                accepted[accept(*self._candidates(*pairs))] = True
            cursors[active] += counts
            window_size *= 2
        return self.rows.filter(accepted)

    def with_candidates(self) -> pa.RecordBatch:
        """Return the postings that belong to a candidate pair, as either the earlier or the later line.

        Pairs with the same ``previous`` word also occur in that word's group, so they may be skipped here. If
        there is a ``probing`` column, only flagged rows are probed, and never against their own duplicates.
        """
        previous, docs, lines = (
            self.rows[name].to_numpy() for name in ("previous", "doc", "line")
        )
        is_first = self.rows["position"].to_numpy() == 0

        def accept(probes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
            is_other_line = (docs[probes] != docs[candidates]) | (
                lines[probes] != lines[candidates]
            )
            probes = probes[is_other_line]
            candidates = candidates[is_other_line]
            is_new_pair = (
                is_first[probes]
                | is_first[candidates]
                | (previous[probes] != previous[candidates])
            )
            rows, counts = np.unique(probes, return_counts=True)
            return np.append(probes[is_new_pair], rows[counts >= _CROWD])

        if "probing" in self.rows.column_names:
            return self._search(
                self.rows["probing"].to_numpy(zero_copy_only=False), accept
            )
        return self._search(np.ones(len(previous), bool), accept)

    def with_earlier_match(self) -> pa.RecordBatch:
        """Return the ``probing`` postings whose ``text`` matches an earlier line by exact Jaccard similarity."""
        docs = self.rows["doc"].to_numpy()
        lines = self.rows["line"].to_numpy()
        data, offsets = to_byte_buffer(self.rows["text"])

        @lru_cache(1024)
        def get_word_set(row: int) -> set[bytes]:
            return set(data[offsets[row] : offsets[row + 1]].tobytes().lower().split())

        def is_similar(left: set[bytes], right: set[bytes]) -> bool:
            overlap = len(left & right)
            return (
                overlap * self._whole
                >= (len(left) + len(right) - overlap) * self._shared
            )

        def accept(probes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
            same_doc = docs[candidates] == docs[probes]
            is_earlier = np.where(
                same_doc,
                lines[candidates] < lines[probes],
                docs[candidates] < docs[probes],
            )
            matched = set()
            for probe, candidate in zip(
                probes[is_earlier].tolist(),
                candidates[is_earlier].tolist(),
                strict=True,
            ):
                if probe not in matched and is_similar(
                    get_word_set(probe), get_word_set(candidate)
                ):
                    matched.add(probe)
            return np.fromiter(matched, np.int64)

        return self._search(self.rows["probing"].to_numpy(zero_copy_only=False), accept)
