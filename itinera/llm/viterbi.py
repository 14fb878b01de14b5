"""Viterbi segmentation of words into vocabulary pieces, vectorized over words of equal length.

In a unigram model, a path's score is the sum of its pieces' log probabilities. Byte-pair encoding (BPE)
scores only encode merge order, so their sum is meaningless. Instead, a path is the BPE tokenization
if and only if every pair of adjacent pieces is compatible: the two stay separate when encoded on their own
(Berglund and van der Merwe, 2023). Each transition therefore scores zero or minus infinity, and
the same search finds the only valid path. It also follows that two such paths can be spliced
at any shared piece, so the windows of a very long word can be batched like separate words.
"""

from collections.abc import Iterator, Mapping
from itertools import count, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_UNKNOWN_PENALTY = 10
_POSITIONS_PER_BATCH = 4096
_NO_MERGE_RANK = np.iinfo(np.int32).max
# A prime, so that pairs of ids spread over all slots.
_STEP_CACHE_SIZE = 1_048_573
# The stride has many divisors, so that windows over a repeating pattern usually have aligned piece boundaries.
_STRIDE, _OVERLAP, _WINDOWS_AT_ONCE = 1680, 64, 64


def _prefix_hashes(piece: str) -> list[int]:
    hashes = [0]
    for character in piece:
        hashes.append((hashes[-1] + ord(character) + 1) * _HASH_MULTIPLIER % 2**64)
    return hashes[1:]


def _find_last_merge(piece: str, scores: Mapping[str, float]) -> list[str]:
    """Return the two parts of a piece's final merge. The highest-scoring pair merges first, leftmost on ties."""
    parts = list(piece)
    while len(parts) > 2:
        merge_scores = [
            scores.get(left + right, -np.inf) for left, right in pairwise(parts)
        ]
        if max(merge_scores) < scores[piece]:
            raise ValueError(
                f"The piece {piece!r} does not come from earlier merges; such models are not supported."
            )
        index = merge_scores.index(max(merge_scores))
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


class Lattice:
    """An array-backed unigram vocabulary. ``ids`` and ``scores`` are keyed by piece, with ids below ``n_ids``."""

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Mapping[str, float],
        n_ids: int,
        unknown_id: int,
    ):
        self.unknown = unknown_id
        self._none = n_ids
        self._longest = max(map(len, ids))
        prefixes = {piece: _prefix_hashes(piece) for piece in ids}
        # Prefixes of pieces are also keys, with no id: they indicate when a longer substring is worth looking up.
        id_by_key = {key: self._none for keys in prefixes.values() for key in keys}
        id_by_key |= {keys[-1]: ids[piece] for piece, keys in prefixes.items()}
        self._keys = np.array(sorted(id_by_key), np.uint64)
        self._key_ids = np.array(
            [id_by_key[key] for key in self._keys.tolist()], np.int32
        )
        self._hashes = self._by_id(
            ids, [keys[-1] for keys in prefixes.values()], np.uint64(0)
        )
        self._lengths = self._by_id(ids, list(map(len, ids)), np.int64(1))
        self._scores = self._by_id(
            ids, [scores[piece] for piece in ids], np.float64(-np.inf)
        )
        self._scores[unknown_id] = min(scores.values()) - _UNKNOWN_PENALTY

    def _by_id(
        self, ids: Mapping[str, int], values: list, default: np.generic
    ) -> np.ndarray:
        table = np.full(self._none + 1, default)
        table[list(ids.values())] = np.array(values, table.dtype)
        return table

    def _probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of hashes that match a piece prefix, and their ids (``_none`` if not a full piece)."""
        key_indices = self._keys[:-1].searchsorted(hashes)
        matches = np.flatnonzero(self._keys[key_indices] == hashes)
        return matches, self._key_ids[key_indices[matches]]

    def _pieces_by_end(self, words: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """For each position, yield one row per word with the ids of the pieces ending there, longest first."""
        for batch_start in range(0, words.shape[1], _POSITIONS_PER_BATCH):
            lookback = min(batch_start, width)
            code_points = (
                words[:, batch_start - lookback : batch_start + _POSITIONS_PER_BATCH]
                .T.ravel()
                .astype(np.uint64)
                + 1
            )
            pieces = np.full((len(code_points), width), self._none, np.int32)
            ends = np.arange(len(code_points))
            hashes = np.zeros(len(code_points), np.uint64)
            for length in range(1, width + 1):
                hashes = (hashes + code_points[ends]) * np.uint64(_HASH_MULTIPLIER)
                matches, ids = self._probe(hashes)
                pieces[ends[matches], -length] = ids
                matches = matches[ends[matches] + len(words) < len(code_points)]
                ends = ends[matches] + len(words)
                hashes = hashes[matches]
            pieces[pieces[:, -1] == self._none, -1] = self.unknown
            yield from pieces.reshape(-1, len(words), width)[lookback:]

    def _gains(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the transition score from each previous piece to the next piece."""
        return self._scores[pieces]

    def best_paths(self, words: np.ndarray) -> np.ndarray:
        """Segment a code point matrix, one word per row. Return the id of the piece ending at each position, or -1."""
        n_words, length = words.shape
        width = min(length, self._longest)
        rows = np.arange(n_words)
        best_scores = np.zeros((n_words, width + length))
        backpointers = np.full((n_words, width + length), self.unknown, np.int32)
        for end, pieces in enumerate(self._pieces_by_end(words, width), width):
            totals = best_scores[:, end - width : end] + self._gains(
                backpointers[:, end - width : end], pieces
            )
            best_indices = totals.argmax(axis=1)
            best_scores[:, end], backpointers[:, end] = (
                totals[rows, best_indices],
                pieces[rows, best_indices],
            )
        paths = np.full(words.shape, -1, np.int32)
        ends = np.full(n_words, length - 1)
        while len(rows):
            paths[rows, ends] = pieces = backpointers[rows, width + ends]
            ends = ends - self._lengths[pieces]
            rows, ends = rows[ends >= 0], ends[ends >= 0]
        return paths


class MergeLattice(Lattice):
    """A BPE vocabulary, in which a higher score means an earlier merge."""

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Mapping[str, float],
        n_ids: int,
        unknown_id: int,
    ):
        super().__init__(ids, scores, n_ids, unknown_id)
        merged = {piece: piece_id for piece, piece_id in ids.items() if len(piece) > 1}
        parts = [_find_last_merge(piece, scores) for piece in merged]
        if missing := {part for pair in parts for part in pair} - ids.keys():
            raise ValueError(
                f"The model has pieces with {min(missing)!r}, but no piece for that alone."
            )
        self._heads, self._tails = (
            self._by_id(merged, [ids[p[side]] for p in parts], np.int32(0))
            for side in (0, 1)
        )
        _, merge_ranks = np.unique(
            [-scores[piece] for piece in merged], return_inverse=True
        )
        self._merged_at = self._by_id(merged, merge_ranks, np.int64(-1))
        self._merged_at[self._none] = _NO_MERGE_RANK
        self._shifts = np.array(
            [pow(_HASH_MULTIPLIER, n, 2**64) for n in range(self._longest + 1)],
            np.uint64,
        )
        self._remembered: tuple[np.ndarray, np.ndarray] | None = None

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Test pair compatibility: undo merges, latest first, checking that no cross-boundary merge applies earlier."""
        compatible = np.ones(len(left), bool)
        pairs = np.flatnonzero((left != self.unknown) & (right != self.unknown))
        left = left[pairs]
        right = right[pairs]
        rank_limit = np.full(len(pairs), _NO_MERGE_RANK)
        while len(pairs):
            matches, merged_ids = self._probe(
                self._hashes[left] * self._shifts[self._lengths[right]]
                + self._hashes[right]
            )
            compatible[
                pairs[matches[self._merged_at[merged_ids] < rank_limit[matches]]]
            ] = False
            left_rank = self._merged_at[left]
            right_rank = self._merged_at[right]
            undo_left = left_rank > right_rank
            active = compatible[pairs] & (np.maximum(left_rank, right_rank) >= 0)
            pairs = pairs[active]
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[active]
            left = np.where(undo_left, self._tails[left], left)[active]
            right = np.where(undo_left, right, self._heads[right])[active]
        return compatible

    def _gains(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._remembered is None:
            self._remembered = np.full(_STEP_CACHE_SIZE, -1), np.zeros(
                _STEP_CACHE_SIZE, bool
            )
        cached_keys, cached_compatible = self._remembered
        valid = pieces != self._none
        left, right = previous[valid], pieces[valid]
        pair_keys = left * np.int64(self._none) + right
        slots = pair_keys % _STEP_CACHE_SIZE
        compatible = cached_compatible[slots]
        misses = cached_keys[slots] != pair_keys
        if misses.any():
            compatible[misses] = self._stay_apart(left[misses], right[misses])
            cached_keys[slots[misses]], cached_compatible[slots[misses]] = (
                pair_keys[misses],
                compatible[misses],
            )
        valid[valid.copy()] = compatible
        return np.where(valid, 0.0, -np.inf)

    def _spliced_path(self, word: np.ndarray) -> np.ndarray:
        """Extend the path of ``word[:end]`` window by window, splicing each one in at a shared piece.

        If a window shares no piece with the path, the next batch starts at a piece boundary. If the first window
        of that batch also fails, the overlap doubles, eventually reaching the start of the word.
        """
        path = np.full(len(word), -1, np.int32)
        start = 0
        end = 0
        overlap = _OVERLAP
        while end < len(word):
            width = min(max(end - start, overlap) + _STRIDE, len(word) - start)
            previous_end = end
            windows = sliding_window_view(word[start:], width)[::_STRIDE][
                :_WINDOWS_AT_ONCE
            ]
            for offset, window_path in zip(
                count(start, _STRIDE), super().best_paths(windows)
            ):
                shared = np.flatnonzero(
                    (window_path[: end - offset] == path[offset:end])
                    & (path[offset:end] >= 0)
                )
                if offset and not len(shared):
                    break
                splice = shared[0] if offset else 0
                end = offset + width
                path[offset + splice : end] = window_path[splice:]
            overlap = _OVERLAP if end > previous_end else 2 * overlap
            start = max(end - overlap, 0)
            while start and path[start - 1] < 0:
                start -= 1
        return path

    def best_paths(self, words: np.ndarray) -> np.ndarray:
        """Vectorize across words, or across each word's windows if they sufficiently outnumber the words."""
        if words.shape[1] // _STRIDE <= 2 * len(words):
            return super().best_paths(words)
        return np.stack([self._spliced_path(word) for word in words])
