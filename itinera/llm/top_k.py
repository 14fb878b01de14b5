"""Exact top-k maximum inner product search, using a ball tree per shard.

Rows are hash-partitioned into shards and queries into blocks, so a frequent vector causes no skew
and nothing is broadcast. Shards are searched in rounds that grow by a factor of 16. After each
round, a query's current kth score is passed to all shards in the next round, which prune the tree
nodes that cannot reach it and return only better results.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itinera.llm.ball_tree import HIGHEST, LOWEST, BallTreeNode, TopKResults
from itinera.session import drop_materialized, materialize, materialize_with_metrics

_HITS_SCHEMA = "query_id long, vec_id long, score long"
_ROUND_GROWTH_FACTOR = 16


def quantise(vector: Column | str, scale: int) -> Column:
    """Scale and floor each component. Return null if the vector is null or any component is null or not finite."""
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    return F.when(
        is_finite,
        F.transform(
            vector, lambda component: F.floor(component.cast("double") * scale)
        ),
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to zero-padded matrices, dropping dimensions that do not occur in every column."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, min(map(np.max, lengths)))
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, length in zip(matrices, columns, lengths, strict=True):
        matrix[np.arange(width) < length[:, None]] = pc.list_flatten(
            pc.list_slice(column, 0, width)
        ).to_numpy()
    return matrices


def _search_shard(k: int, shard: pa.Table, queries: pa.Table) -> pa.Table:
    query_ids = queries["query_id"].to_numpy()
    cutoffs = (
        queries["kth_score"].fill_null(LOWEST).to_numpy(),
        queries["kth_id"].fill_null(HIGHEST).to_numpy(),
    )
    top_k = TopKResults(k, *cutoffs)
    if len(shard) and len(queries):
        vectors, query_vectors = _to_matrices(shard["vector"], queries["query"])
        BallTreeNode(shard["vec_id"].to_numpy(), vectors).search(
            query_ids, query_vectors, top_k
        )
    hit_query_ids = np.repeat(query_ids, top_k.found.sum(axis=1))
    hit_mask = top_k.found
    return pa.table(
        {
            "query_id": hit_query_ids,
            "vec_id": top_k.ids[hit_mask],
            "score": top_k.scores[hit_mask],
        }
    )


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    df = df.select(
        F.col(key).cast("long").alias("vec_id"),
        F.col(vector).cast("array<long>").alias("vector"),
    )
    return df.filter(
        F.isnotnull("vec_id")
        & F.forall("vector", lambda component: component.isNotNull())
    )


def _explode_range(start: int, end: int) -> Column:
    return F.explode(F.sequence(F.lit(start).cast("long"), F.lit(end - 1)))


def top_k_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
    key: str = "vec_id",
    vector: str = "vector",
) -> DataFrame:
    """Return the top k rows for each query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need an integer id and an integer vector; see :func:`quantise`. Rows with the query's own
    id are excluded, ties go to the smaller id, and a query with fewer than k candidates gets fewer rows.
    Rows with a null id, vector or component are ignored. Shorter vectors are zero-padded, and scores
    are clamped to the range of a long. Duplicate rows are ranked separately; duplicate query ids are
    deduplicated, keeping the vector that sorts first.

    Each task holds about ``shard_rows`` rows and ``block_rows`` queries.
    """
    # Duplicates of a row hash to the same shard, and at most k of them can appear in the top k.
    corpus, corpus_metrics = materialize_with_metrics(
        _select_valid_vectors(vectors, key, vector).groupBy("vec_id", "vector").count(),
        n=F.sum(F.least("count", F.lit(k))),
    )
    unique_queries = (
        _select_valid_vectors(queries, key, vector)
        .groupBy("vec_id")
        .agg(F.min("vector"))
        .toDF("query_id", "query")
    )
    unique_queries, query_metrics = materialize_with_metrics(
        unique_queries, n=F.count("*")
    )
    n_shards = math.ceil((corpus_metrics["n"] or 0) / shard_rows)
    n_blocks = math.ceil(query_metrics["n"] / block_rows)
    exploded = corpus.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.least("count", F.lit(k))))
    )
    shards = exploded.select(
        "vec_id",
        "vector",
        F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_shards)).alias("shard"),
    )
    blocks = unique_queries.withColumn(
        "block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks))
    )

    top_k = vectors.sparkSession.range(0).select(
        *[F.col("id").alias(name) for name in ("query_id", "vec_id", "score")]
    )
    top_k = top_k.withColumn("rank", F.lit(1))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    start = 0
    while n_blocks and start < n_shards:
        end = min(n_shards, max(1, start * _ROUND_GROWTH_FACTOR))
        cutoffs = top_k.filter(F.col("rank") == k).selectExpr(
            "query_id", "score AS kth_score", "vec_id AS kth_id"
        )
        round_shards = shards.filter(F.col("shard").between(start, end - 1)).withColumn(
            "block", _explode_range(0, n_blocks)
        )
        round_queries = blocks.join(cutoffs, "query_id", "left").withColumn(
            "shard", _explode_range(start, end)
        )
        cogrouped = round_shards.groupBy("shard", "block").cogroup(
            round_queries.groupBy("shard", "block")
        )
        hits = cogrouped.applyInArrow(
            lambda shard, block: _search_shard(k, shard, block), _HITS_SCHEMA
        )
        merged = materialize(
            hits.unionByName(top_k.drop("rank"))
            .withColumn("rank", rank)
            .filter(F.col("rank") <= k)
        )
        drop_materialized(top_k)
        top_k, start = merged, end
    drop_materialized(corpus, unique_queries)
    return top_k.select("query_id", "rank", "vec_id", "score")
