"""Line-level deduplication: remove near-duplicates of earlier lines anywhere in the corpus.

Each line is treated as a set of words, split on ASCII whitespace with A to Z lowercased. A line is
removed if its Jaccard similarity to any earlier line reaches a threshold; lines are ordered by
document id and then by position. This is an exact set-similarity join, in these steps:

1. Count word frequencies, to sort each line's words by rarity.
2. Keep only the first of any lines with identical word sets, using a partial aggregation on hashes.
3. Shuffle each line's prefix postings by word, packed in ``parcels`` without text, and apply ``set_filters``.
   The words are split over a few passes, so that only some of the postings are on disk at a time.
4. Fetch the text of the remaining candidates and verify their similarity.

Line pairs are never shuffled, and text is joined only to postings that have passed the filters. To handle
skew in steps 3 and 4, a hot word's postings are split into blocks. Each block is first searched on its own,
which resolves clusters of near-duplicates; only the unmatched lines are then compared with the other blocks.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.llm import parcels, set_filters
from itinera.llm.arrays import to_binary_array, bounded_slices, run_starts
from itinera.llm.expressions import let
from itinera.llm.set_filters import N_BUCKETS, PREFIX_WORD, Postings
from itinera.llm.tasks import (
    coalesce_batches,
    broadcast_to_workers,
    text_chunks,
    rebatch_by_key,
)
from itinera.operators.joins import skew_join
from itinera.operators.ranking import first_per_key
from itinera.session import drop_materialized, materialize, materialize_with_metrics

# Identifies a line. ``line`` is its zero-based number plus ``base``, which distinguishes texts sharing an id.
_LINE_KEYS = ["doc", "line"]
_MAX_LINES = 1 << 31
_CELLS_PER_ROW = 1 << 12
_GROUP_BYTES = 4 << 20
_PACK_BATCH_BYTES = 16 << 20
_MIN_ROUTES = 1 << 12
# Fixed per-posting overhead, in words, used when sizing blocks.
_POSTING_WORDS = 20
_SMALL_BLOCK_WORDS = 2000
# Shuffle budget per pass, in bytes of postings per word of input. This is less than the size of the text.
_PASS_BYTES_PER_WORD = 4
_MIN_PASS_BYTES = 64 << 20
_SCREENED_SCHEMA = "group int, previous int, position int, size int, doc long, line long, sketch binary"
_CANDIDATE_COLUMNS = ["group", "position", "size", *_LINE_KEYS, "sketch"]


def _aggregate_by_bucket(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    quantise: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum rows into hash buckets with ``accumulate``, then reduce each total to one byte with ``quantise``.

    Tasks compute dense partial sums, which are merged by bucket range.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_BUCKETS, np.int64)
        for batch in batches:
            accumulate(counts, batch)
        if counts.any():
            offsets = np.arange(0, N_BUCKETS + 1, _CELLS_PER_ROW)
            yield pa.record_batch(
                {
                    "first": offsets[:-1],
                    "counts": to_binary_array(counts, offsets).cast(pa.binary()),
                }
            )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(counts, np.int64)
            for batch in batches
            for counts in batch["counts"].to_pylist()
        )
        yield pa.record_batch(
            {"first": [key[0].as_py()], "grades": [quantise(total).tobytes()]}
        )

    partial_counts = df.mapInArrow(count_partition, "first long, counts binary")
    bucket_values = np.zeros(N_BUCKETS, np.uint8)
    for start, chunk in (
        partial_counts.groupBy("first")
        .applyInArrow(merge_counts, "first long, grades binary")
        .collect()
    ):
        bucket_values[start : start + _CELLS_PER_ROW] = np.frombuffer(chunk, np.uint8)
    return bucket_values


def _word_frequency_levels(texts: DataFrame) -> np.ndarray:
    """Return the corpus-wide word frequency level of each hash bucket."""

    def add_words(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, chunk in text_chunks(batch["text"]):
            np.add.at(counts, set_filters.word_buckets(chunk), 1)

    return _aggregate_by_bucket(
        texts.select("text"), add_words, set_filters.frequency_levels
    )


def _find_hot_buckets(profiles: DataFrame, block_words: int) -> np.ndarray:
    """Return a mask of the hash buckets whose postings exceed one block, even without their text."""

    def add_postings(weights: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(
            weights, parcels.prefix_words(batch)[0] & (N_BUCKETS - 1), _POSTING_WORDS
        )

    return _aggregate_by_bucket(
        profiles.select("prefix"), add_postings, lambda weights: weights > block_words
    ).view(bool)


def _build_line_profiles(
    lines: DataFrame, levels: np.ndarray, threshold: Fraction
) -> DataFrame:
    broadcast_levels = broadcast_to_workers(lines.sparkSession, levels)

    def profile_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = text_chunks(batch["text"])
            profiles = [
                set_filters.profile_lines(
                    batch[rows], texts, broadcast_levels(), threshold
                )
                for rows, texts in chunks
            ]
            yield pa.concat_batches(profiles)

    return lines.mapInArrow(profile_partition, set_filters.PROFILE_SCHEMA)


def _posting_bytes() -> Column:
    return F.length("sketch") + parcels.POSTING.itemsize


def _search_posting_groups(
    postings: DataFrame,
    threshold: Fraction,
    search: Callable[[Postings], pa.RecordBatch],
    columns: list[str],
) -> DataFrame:
    """Apply ``search`` within each ``group`` and return the given columns of the matching postings."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "group", _GROUP_BYTES):
            group_ids = np.cumsum(run_starts(batch["group"].to_numpy()))
            yield search(Postings(batch, group_ids, threshold)).select(columns)

    grouped = postings.repartition("group").sortWithinPartitions("group")
    return grouped.mapInArrow(search_partition, postings.select(columns).schema)


def _find_hot_candidates(
    postings: DataFrame, threshold: Fraction, block_words: int, pass_bytes: int
) -> list[DataFrame]:
    """Return DataFrames of the hot-word postings that have a candidate match within or across blocks."""

    def count_blocks(df: DataFrame, name: str) -> DataFrame:
        return materialize(
            df.groupBy("group").agg(
                F.ceil(F.count("*") * _POSTING_WORDS / block_words).alias(name)
            )
        )

    def filter_candidates(regrouped: DataFrame) -> DataFrame:
        filtered = _search_posting_groups(
            regrouped,
            threshold,
            Postings.with_candidates,
            ["word", *_CANDIDATE_COLUMNS[1:]],
        )
        return materialize(filtered.toDF(*_CANDIDATE_COLUMNS).distinct())

    block_counts = count_blocks(postings, "n_blocks")
    hot_postings = postings.join(block_counts, "group").withColumn(
        "word", F.col("group")
    )
    within_blocks = filter_candidates(_group_within_blocks(hot_postings))
    unmatched = materialize(
        hot_postings.filter("n_blocks > 1").join(
            within_blocks, ["group", *_LINE_KEYS], "left_anti"
        )
    )
    probe_block_counts = count_blocks(unmatched, "n_visits")
    replicated = _group_across_blocks(hot_postings, unmatched, probe_block_counts)
    n_passes = math.ceil(
        (replicated.agg(F.sum(_posting_bytes())).first()[0] or 0) / pass_bytes
    )
    across_blocks = [
        filter_candidates(replicated.filter(F.pmod("group", F.lit(n_passes)) == i))
        for i in range(n_passes)
    ]
    drop_materialized(block_counts, unmatched, probe_block_counts)
    return [within_blocks, *across_blocks]


def _candidates(
    profiles: DataFrame,
    n_bytes: int,
    pass_bytes: int,
    threshold: Fraction,
    block_words: int,
) -> DataFrame:
    """Return the postings with a candidate match in their ``group``. ``n_bytes`` is the size of all postings."""
    hot_buckets = broadcast_to_workers(
        profiles.sparkSession, _find_hot_buckets(profiles, block_words)
    )
    n_routes = max(_MIN_ROUTES, n_bytes // _GROUP_BYTES)
    n_passes = n_bytes // pass_bytes + 1
    columns = ["group", "previous", *_CANDIDATE_COLUMNS[1:], "is_hot"]

    def pack_partition(
        pass_index: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _GROUP_BYTES):
            for rows in bounded_slices(parcels.packed_bytes(batch), _PACK_BATCH_BYTES):
                yield parcels.pack_postings(
                    batch[rows], n_routes, hot_buckets(), pass_index, n_passes
                )

    def filter_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in map(
            parcels.unpack, rebatch_by_key(batches, "route", _GROUP_BYTES)
        ):
            is_hot = hot_buckets()[postings["group"].to_numpy() & (N_BUCKETS - 1)]
            postings = postings.append_column("is_hot", pa.array(is_hot)).select(
                columns
            )
            if is_hot.any():
                yield postings.filter(is_hot)
                postings = postings.filter(~is_hot)
            if len(postings):
                yield Postings(
                    postings, postings["group"].to_numpy(), threshold
                ).with_candidates()

    candidate_dfs = []
    for pass_index in range(n_passes):
        shuffled = profiles.mapInArrow(
            partial(pack_partition, pass_index), parcels.PARCEL_SCHEMA
        ).repartition("route")
        filtered, metrics = materialize_with_metrics(
            shuffled.sortWithinPartitions("route").mapInArrow(
                filter_partition, f"{_SCREENED_SCHEMA}, is_hot boolean"
            ),
            n_hot=F.count_if("is_hot"),
        )
        if metrics["n_hot"]:
            candidate_dfs += _find_hot_candidates(
                filtered.filter("is_hot"), threshold, block_words, pass_bytes
            )
            candidate_dfs.append(materialize(filtered.filter("NOT is_hot")))
            drop_materialized(filtered)
        else:
            candidate_dfs.append(filtered)
    candidates = materialize(
        reduce(
            DataFrame.union, [df.select(_CANDIDATE_COLUMNS) for df in candidate_dfs]
        ).distinct()
    )
    drop_materialized(*candidate_dfs)
    return candidates


def _matched(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the line keys of probe-side postings whose text is similar to an earlier line in their group."""
    return materialize(
        _search_posting_groups(
            postings, threshold, Postings.with_earlier_match, _LINE_KEYS
        ).distinct()
    )


def _total_posting_weight() -> Column:
    return F.sum(F.col("size") + _POSTING_WORDS)


def _compute_block_counts(
    postings: DataFrame, block_words: int, name: str
) -> DataFrame:
    """Return the number of blocks per group. Block count and size grow together until blocks reach ``block_words``."""
    n_blocks = F.greatest(
        F.ceil(_total_posting_weight() / block_words),
        F.floor(F.sqrt(_total_posting_weight() / _SMALL_BLOCK_WORDS)),
    )
    return postings.groupBy("group").agg(n_blocks.alias(name))


def _block_id(n_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64(*_LINE_KEYS), n_blocks)


def _group_within_blocks(postings: DataFrame) -> DataFrame:
    """Salt ``group`` so that each of a word's ``n_blocks`` blocks forms its own group."""
    return postings.withColumns(
        {"group": F.xxhash64("group", _block_id("n_blocks")), "probing": F.lit(True)}
    )


def _group_across_blocks(
    hot_postings: DataFrame, unmatched: DataFrame, probe_block_counts: DataFrame
) -> DataFrame:
    """Create groups pairing each block of a hot word with each of the ``n_visits`` blocks of its unmatched postings."""

    def replicate(
        postings: DataFrame, salt_col: str, explode_col: str, is_probe: bool
    ) -> DataFrame:
        salted = skew_join(postings, probe_block_counts, ["group"]).withColumn(
            salt_col, _block_id(salt_col)
        )
        replicated = salted.withColumn(
            explode_col, F.explode(F.sequence(F.lit(0), F.col(explode_col) - 1))
        )
        return replicated.withColumns(
            {
                "group": F.xxhash64("group", "n_blocks", "n_visits"),
                "probing": F.lit(is_probe),
            }
        )

    return replicate(hot_postings, "n_blocks", "n_visits", False).unionByName(
        replicate(unmatched, "n_visits", "n_blocks", True)
    )


def _line_number() -> Column:
    return (F.col("line") % _MAX_LINES).cast("int")


def _aggregate_line_numbers(line_keys: DataFrame, agg_expr: Column) -> DataFrame:
    return line_keys.groupBy("doc", (F.col("line") - _line_number()).alias("base")).agg(
        agg_expr.alias("numbers")
    )


def _fetch_line_texts(line_keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the ``text`` of the given lines, returning one row per line even if its document is duplicated."""
    joined = skew_join(
        texts,
        _aggregate_line_numbers(line_keys, F.collect_set(_line_number())),
        ["doc", "base"],
    )

    def get_line(lines: Column, number: Column) -> Column:
        return F.struct(
            (F.col("base") + number).alias("line"), F.get(lines, number).alias("text")
        )

    selected = let(
        F.split("text", "\n"),
        lambda lines: F.transform("numbers", lambda number: get_line(lines, number)),
    )
    return joined.select("doc", F.inline(selected)).dropDuplicates(_LINE_KEYS)


def _find_near_duplicates(
    candidates: DataFrame, texts: DataFrame, threshold: Fraction, block_words: int
) -> list[DataFrame]:
    """Return DataFrames of line keys for the candidates that are near-duplicates of an earlier line."""
    lines = _fetch_line_texts(candidates, texts)
    hot_groups = materialize(
        _compute_block_counts(candidates, block_words, "n_blocks").filter(
            "n_blocks > 1"
        )
    )
    with_text = materialize(
        candidates.join(hot_groups, "group", "left")
        .fillna(1, "n_blocks")
        .join(lines, _LINE_KEYS)
    )
    within_blocks = _matched(_group_within_blocks(with_text), threshold)
    hot_postings = with_text.filter("n_blocks > 1")
    unmatched = materialize(hot_postings.join(within_blocks, _LINE_KEYS, "left_anti"))
    across_blocks = _matched(
        _group_across_blocks(
            hot_postings,
            unmatched,
            _compute_block_counts(unmatched, block_words, "n_visits"),
        ),
        threshold,
    )
    drop_materialized(hot_groups, with_text, unmatched)
    return [within_blocks, across_blocks]


def _find_first_occurrences(
    texts: DataFrame, threshold: Fraction, block_words: int
) -> DataFrame:
    """Return, per ``doc`` and ``base``, the ``numbers`` of the lines that do not duplicate an earlier line."""
    lines = texts.select(
        "doc", "base", F.posexplode(F.split("text", "\n")).alias("number", "text")
    )
    lines = lines.select("doc", (F.col("base") + F.col("number")).alias("line"), "text")
    profiles = _build_line_profiles(lines, _word_frequency_levels(texts), threshold)
    distinct_profiles, metrics = materialize_with_metrics(
        first_per_key(profiles, ["digest", "size", "sketch"], _LINE_KEYS).drop(
            "digest"
        ),
        n_bytes=F.sum(F.length("prefix") / PREFIX_WORD.itemsize * _posting_bytes()),
        n_words=F.sum("size"),
    )
    pass_bytes = max(_MIN_PASS_BYTES, _PASS_BYTES_PER_WORD * (metrics["n_words"] or 0))
    candidates = _candidates(
        distinct_profiles,
        int(metrics["n_bytes"] or 0),
        pass_bytes,
        threshold,
        block_words,
    )
    distinct_keys = materialize(distinct_profiles.select(_LINE_KEYS))
    drop_materialized(distinct_profiles)
    duplicate_dfs = _find_near_duplicates(candidates, texts, threshold, block_words)

    line_keys = distinct_keys.withColumn("repeats", F.lit(False))
    for df in duplicate_dfs:
        line_keys = line_keys.union(df.select(*_LINE_KEYS, F.lit(True)))
    retained_numbers = F.array_except(
        F.collect_list(_line_number()),
        F.collect_list(F.when(F.col("repeats"), _line_number())),
    )
    first_occurrences = materialize(
        _aggregate_line_numbers(line_keys, retained_numbers)
    )
    drop_materialized(distinct_keys, candidates, *duplicate_dfs)
    return first_occurrences


def _rebuild_text(text: Column, retained_numbers: Column) -> Column:
    """Return a struct of the text (retained and blank lines only), original line count and removed line numbers."""

    def rewrite(lines: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.size(lines) - 1)

        def drop_lines(removed: Column) -> Column:
            deduped = F.array_join(
                F.transform(
                    F.array_except(numbers, removed), lambda number: lines[number]
                ),
                "\n",
            )
            return F.struct(
                F.when(F.size(removed) > 0, deduped).otherwise(text).alias("text"),
                F.when(text != "", F.size(lines)).otherwise(0).alias("n_lines"),
                removed.alias("removed_lines"),
            )

        return let(
            F.filter(
                F.array_except(numbers, retained_numbers),
                lambda number: lines[number].rlike(r"\S"),
            ),
            drop_lines,
        )

    return let(F.split(F.coalesce(text, F.lit("")), "\n"), rewrite)


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    block_words: int = 250_000,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove near-duplicate lines from ``text``, keeping every row and leaving other columns unchanged.

    Adds or replaces ``n_lines`` (the original line count) and ``removed_lines`` (zero-based line numbers).
    A line can match an earlier line that is itself removed. Blank lines, empty texts and nulls are
    preserved. Ids must be integers, and null ids sort last. Rows with the same id and text are treated as
    one document and get the same result; different texts sharing an id are ordered by checksum.

    For the lines that share a hot word, a task holds at most about twice ``block_words`` words.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    content = F.col(text).cast("string")
    doc = F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1)).alias("doc")
    base = (F.coalesce(F.crc32(content), F.lit(0)) * _MAX_LINES).alias("base")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    first_occurrences = _find_first_occurrences(
        docs.select(doc, base, content.alias("text")), ratio, block_words
    )

    joined = docs.select(doc, base, F.struct("*").alias("row")).join(
        first_occurrences, ["doc", "base"], "left"
    )
    result = _rebuild_text(
        F.col("row")[text].cast("string"),
        F.coalesce("numbers", F.array().cast("array<int>")),
    )
    rewritten = joined.select("row", F.inline(F.array(result)))
    added_cols = ["n_lines", "removed_lines"]
    retained_cols = [name for name in docs.columns if name.lower() not in added_cols]
    columns = {name: F.col("row")[name] for name in retained_cols} | {
        text: F.col("text")
    }
    return rewritten.select(
        *[column.alias(name) for name, column in columns.items()], *added_cols
    )
