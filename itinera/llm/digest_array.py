"""A large read-only string lookup table, stored as sorted digest arrays that executors memory-map.

Spark hashes, shards and writes the entries, so they are never collected into one process. Each shard is
one file containing the sorted 64-bit XXH64 keys, the full strings and their values. Spark copies the files
to every executor, including those added later, and an executor's workers share the same mapped pages.
"""

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.session import work_folder
from itinera.sources.filesystem import escape_glob, resolve_hadoop_path

# Must match the seed used by Spark's xxhash64.
_SEED = 42
_SHARD_BYTES = 32 << 20
# Per-entry overhead on top of the string and value: the key and two offsets.
_ENTRY_BYTES = 16


def _serialise_shard(entries: pa.Table) -> pa.Table:
    sorted_entries = (
        entries.select(["key", "string", "value"]).sort_by("key").combine_chunks()
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, sorted_entries.schema) as writer:
        writer.write(sorted_entries)
    return pa.table(
        {"shard": entries["shard"][:1], "content": [sink.getvalue().to_pybytes()]}
    )


def _search_entries(
    entries: pa.RecordBatch, keys: np.ndarray, strings: pa.Array
) -> np.ndarray:
    """Look up keys by vectorised binary search, resolving hash collisions by scanning for the matching string."""
    stored_keys = entries["key"].to_numpy()
    positions = np.searchsorted(stored_keys, keys)
    pending = np.arange(len(keys))
    values = np.full(len(keys), None)
    while len(pending := pending[positions[pending] < len(stored_keys)]):
        pending = pending[stored_keys[positions[pending]] == keys[pending]]
        is_match = pc.equal(
            entries["string"].take(positions[pending]), strings.take(pending)
        )
        is_match = is_match.to_numpy(zero_copy_only=False)
        values[pending[is_match]] = (
            entries["value"]
            .take(positions[pending[is_match]])
            .to_numpy(zero_copy_only=False)
        )
        pending = pending[~is_match]
        positions[pending] += 1
    return values


def _distribute_file(
    spark: SparkSession, folder: str, name: str, unique_name: str
) -> str:
    """Rename a file to ``unique_name`` and distribute it to all executors.

    Executors look files up by name alone, and a write task uses the same name for all its output files.
    """
    file_system, source_path = resolve_hadoop_path(spark, f"{folder}/{name}")
    _, target_path = resolve_hadoop_path(spark, f"{folder}/{unique_name}")
    file_system.rename(source_path, target_path)
    spark.sparkContext.addFile(target_path.toUri().toString())
    return unique_name


@dataclass(frozen=True)
class DigestArray:
    """A handle to the sharded lookup table: shard file names, shard count and key width in bits."""

    files: dict[int, str]
    n_shards: int
    key_bits: int

    def get(self, strings: list[str]) -> np.ndarray:
        """Return the value for each string, or None if it is missing. Call this from within a Spark task."""
        digests = (xxhash.xxh64_intdigest(string.encode(), _SEED) for string in strings)
        keys = np.fromiter(digests, np.uint64, len(strings)).view(np.int64) >> (
            64 - self.key_bits
        )
        shards = keys % self.n_shards
        queries = pa.array(strings, pa.string())
        values = np.full(len(keys), None)
        for shard in self.files.keys() & set(shards.tolist()):
            indices = np.flatnonzero(shards == shard)
            with pa.memory_map(SparkFiles.get(self.files[shard])) as source:
                values[indices] = _search_entries(
                    pa.ipc.open_stream(source).read_next_batch(),
                    keys[indices],
                    queries.take(indices),
                )
        return values


def build_digest_array(
    entries: DataFrame, max_bytes: int, key_bits: int = 64
) -> DigestArray:
    """Build and distribute a lookup table from each distinct ``string`` to its ``value``.

    Raises ``ValueError`` if an executor's copy would exceed ``max_bytes``.
    """
    spark = entries.sparkSession
    n_bytes = (
        entries.agg(
            F.sum(F.octet_length("string") + F.octet_length("value") + _ENTRY_BYTES)
        ).first()[0]
        or 0
    )
    if n_bytes > max_bytes:
        raise ValueError(
            f"The index would take {n_bytes} bytes of every executor's disk; {max_bytes} are allowed."
        )
    n_shards = max(1, math.ceil(n_bytes / _SHARD_BYTES))
    folder = work_folder(spark, "digests")
    keyed = entries.withColumn("key", F.shiftright(F.xxhash64("string"), 64 - key_bits))
    shards = keyed.withColumn("shard", F.pmod("key", F.lit(n_shards))).groupBy("shard")
    serialised = shards.applyInArrow(_serialise_shard, "shard long, content binary")
    # The text format writes the bytes unchanged. Readers stop before the trailing newline it adds.
    serialised.select("shard", F.col("content").cast("string")).write.partitionBy(
        "shard"
    ).text(folder, "none")
    files = {}
    for path in spark.read.text(escape_glob(folder)).inputFiles():
        shard, name = re.search(r"shard=(\d+)/([^/]+)$", path).groups()
        files[int(shard)] = _distribute_file(
            spark, f"{folder}/shard={shard}", name, f"{shard}-{name}"
        )
    return DigestArray(files, n_shards, key_bits)
