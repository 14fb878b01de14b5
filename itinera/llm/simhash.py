"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

The search is meet-in-the-middle: if two fingerprints are within a given distance, some variant lies
within half that distance of both. Each distinct fingerprint therefore emits its Hamming ball with a
radius of half the distance, rounded up, and a shuffle co-locates equal variants.

A ball of radius 2 has 2,081 variants, too many to emit one row each. The shuffle key is instead the
*route*: the variant XOR-folded to a few bits. All variants of a fingerprint that share a route are
shuffled as one row (79 rows with 12 bits) and expanded afterwards. Skew is limited because every bit
affects the route, so even a large cluster of near-duplicates spreads over many routes, and exact
duplicates are reduced to one fingerprint beforehand.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itinera.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from itinera.llm.tasks import make_text_udf, rebatch_by_key
from itinera.operators.graphs import connected_components
from itinera.operators.joins import skew_join, with_group_totals
from itinera.session import drop_materialized, materialize, materialize_with_metrics

HASH_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1
_VARIANTS_PER_BATCH = 1 << 16
_MIN_ROUTE_BITS = 12
# Route bits are added until each route is the base route of about this many fingerprints.
_FINGERPRINTS_PER_ROUTE = 2048
# Kept low because each fingerprint explodes into roughly a hundred rows.
_FINGERPRINTS_PER_TASK = 50_000


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return np.packbits(bit_votes > 0).tobytes()


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long: the bits set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. Null texts and texts without words have fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> np.ndarray:
        packed = b"".join(
            _fingerprint(text_bytes, shingle_words)
            for text_bytes in texts.cast(pa.binary()).to_pylist()
        )
        return np.frombuffer(packed, ">i8").astype(np.int64)

    return make_text_udf(compute_fingerprints, "long")(text)


class _HammingBall:
    """All masks that flip at most ``radius`` bits, grouped by the XOR delta they apply to a route (``turns``)."""

    def __init__(self, radius: int, route_bits: int):
        masks_by_delta = defaultdict(list)
        for n_bits in range(radius + 1):
            for bits in combinations(range(64), n_bits):
                delta = reduce(int.__xor__, (1 << bit % route_bits for bit in bits), 0)
                masks_by_delta[delta].append(sum(1 << bit for bit in bits))
        self.turns = np.array(sorted(masks_by_delta))
        self._offsets = lengths_to_offsets(
            [len(masks_by_delta[delta]) for delta in self.turns]
        )
        self._flips = np.array(
            [mask for delta in self.turns for mask in masks_by_delta[delta]], np.uint64
        )

    def variants(
        self, fingerprints: np.ndarray, deltas: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Expand shuffled rows into batches of variants and their source fingerprints."""
        starts, ends = (
            self._offsets[np.searchsorted(self.turns, deltas, side)]
            for side in ("left", "right")
        )
        counts = ends - starts
        for rows in bounded_slices(counts, _VARIANTS_PER_BATCH):
            sources = np.repeat(fingerprints[rows], counts[rows])
            yield sources ^ self._flips[
                concat_ranges(starts[rows], counts[rows])
            ], sources


def _find_collisions(
    inner: _HammingBall,
    outer: _HammingBall,
    fingerprints: np.ndarray,
    deltas: np.ndarray,
) -> np.ndarray:
    """Find pairs of fingerprints that share a variant within one route.

    For each variant, the smallest fingerprint whose inner ball contains it is paired with every other whose
    outer ball does. This star graph gives the same components as all pairs, with a linear number of edges.
    """
    midpoints, hubs = map(np.concatenate, zip(*inner.variants(fingerprints, deltas)))
    order = np.lexsort((hubs, midpoints))
    midpoints, hubs = midpoints[order], hubs[order]
    slot_bits = len(midpoints).bit_length() + 6

    def hash_to_slots(variants: np.ndarray) -> np.ndarray:
        return ((variants * np.uint64(0x9E3779B97F4A7C15)) >> (64 - slot_bits)).view(
            np.int64
        )

    occupied = np.zeros(1 << slot_bits, bool)
    occupied[hash_to_slots(midpoints)] = True
    pairs = []
    for variants, sources in outer.variants(fingerprints, deltas):
        candidates = np.flatnonzero(occupied[hash_to_slots(variants)])
        positions = np.minimum(
            np.searchsorted(midpoints, variants[candidates]), len(midpoints) - 1
        )
        is_match = (midpoints[positions] == variants[candidates]) & (
            hubs[positions] != sources[candidates]
        )
        pairs.append(
            np.stack([sources[candidates[is_match]], hubs[positions[is_match]]], axis=1)
        )
    return np.concatenate(pairs)


def _generate_collision_pairs(
    inner: _HammingBall, outer: _HammingBall, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "route", 1 << 20):
        routes, deltas, fingerprints = (
            batch[name].to_numpy() for name in ("route", "turn", "fingerprint")
        )
        bounds = pairwise([*np.flatnonzero(run_starts(routes)), len(routes)])
        collisions = [
            _find_collisions(
                inner, outer, fingerprints[a:b].view(np.uint64), deltas[a:b]
            )
            for a, b in bounds
        ]
        pairs = np.unique(
            np.sort(np.concatenate(collisions).view(np.int64), axis=1), axis=0
        )
        yield pa.record_batch({"src": pairs[:, 0], "dst": pairs[:, 1]})


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, route_bits: int = _MIN_ROUTE_BITS
) -> DataFrame:
    """Build (``src``, ``dst``) edges between distinct ``fingerprint`` values at most ``max_distance`` bits apart.

    Any two fingerprints within that distance are connected directly or through one intermediate fingerprint.
    """
    inner = _HammingBall(max_distance // 2, route_bits)
    outer = _HammingBall((max_distance + 1) // 2, route_bits)
    segments = (
        F.shiftrightunsigned("fingerprint", shift) for shift in range(0, 64, route_bits)
    )
    base_route = reduce(
        lambda acc, segment: acc.bitwiseXOR(segment), segments
    ).bitwiseAND(2**route_bits - 1)
    deltas = F.expr(f"array({', '.join(map(str, outer.turns))})")
    routed = fingerprints.select("fingerprint", F.explode(deltas).alias("turn"))
    routed = routed.withColumn("route", base_route.bitwiseXOR(F.col("turn")))
    return (
        routed.repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(
            partial(_generate_collision_pairs, inner, outer), "src long, dst long"
        )
        .distinct()
        .filter(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Null and empty texts have fingerprint zero and are grouped like any other text. Duplicate rows are
    preserved. A row with a null id is grouped too, but never supplies the component id.
    """
    hashed = materialize(
        docs.select(
            F.col(key).alias("doc_id"),
            simhash(text, shingle_words).alias("fingerprint"),
        )
    )
    fingerprints, metrics = materialize_with_metrics(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        n=F.count("*"),
    )
    route_bits = max(
        _MIN_ROUTE_BITS,
        math.ceil(math.log2(1 + metrics["n"] / _FINGERPRINTS_PER_ROUTE)),
    )
    nodes = fingerprints.withColumnRenamed("fingerprint", "node")
    repartitioned = fingerprints.repartition(
        metrics["n"] // _FINGERPRINTS_PER_TASK + 1, "fingerprint"
    )
    labels = connected_components(
        nodes, build_fingerprint_edges(repartitioned, max_distance, route_bits)
    )
    labelled_nodes = with_group_totals(
        nodes.join(labels, "node"), ["label"], component_id=F.min("first_id")
    )
    components = materialize(
        labelled_nodes.select(F.col("node").alias("fingerprint"), "component_id")
    )
    drop_materialized(fingerprints, labels)
    return skew_join(hashed, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def keep_group_representatives(
    docs: DataFrame, groups: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Keep one row per group, the one whose id is the ``component_id``, with all its columns.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    packed = docs.select(F.col(key).alias("id"), F.struct("*").alias("row"))
    representative_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        F.col("doc_id").alias("id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(F.col("row")[text])
    )
    deduplicated = (
        packed.join(representative_ids, "id", "left_semi")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return deduplicated.select("row.*").union(docs.filter(F.isnull(key)))
