"""Iterative graph algorithms built on joins and aggregations. Edges have ``src`` and ``dst`` columns.

Each iteration is materialized to shared storage, which truncates the lineage and lets a job survive
executor loss. Convergence metrics are collected during the same write, and an iteration's output is
deleted once the next one completes.
"""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.operators.joins import skew_join, with_group_totals
from itinera.operators.ranking import first_per_key
from itinera.session import drop_materialized, materialize, materialize_with_metrics


def relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the node IDs in ``columns`` with their ``label``, leaving unlabelled nodes unchanged."""
    for column in columns:
        joined = skew_join(
            df, labels.select("node", "label").toDF(column, "_new"), [column], "left"
        )
        df = joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)
    return df


def compose_labels(nodes: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Return each node's final ``label`` by composing the contraction levels, coarsest (smallest) first.

    The materialized levels are dropped and cannot be reused.
    """
    labels = None
    for level in [
        *reversed(levels),
        nodes.select("node", F.col("node").alias("label")),
    ]:
        labels = level if labels is None else relabel(level, labels, "label")
    labels = materialize(labels)
    drop_materialized(*levels)
    return labels


def with_group_name_and_size(labels: DataFrame) -> DataFrame:
    """Return each ``node`` with its group's ``name`` (the smallest node ID) and ``size``."""
    return with_group_totals(
        labels, ["label"], name=F.min("node"), size=F.count("*")
    ).select("node", "name", "size")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(
        F.inline(directions),
        *[name for name in edges.columns if name not in ("src", "dst")]
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``label`` of its weakly connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node takes the label of the
    neighbour with the lowest hash. This shrinks any graph by a constant factor, so even a long chain
    needs only a logarithmic number of iterations.
    """
    levels, stale_edges = [], []
    edges = symmetrize_edges(edges.select("src", "dst"))
    for seed in count():
        edges, metrics = materialize_with_metrics(
            edges.filter(F.col("src") != F.col("dst")).distinct(), n=F.count("*")
        )
        drop_materialized(*stale_edges)
        stale_edges = [edges]
        if not metrics["n"]:
            drop_materialized(edges)
            return compose_labels(nodes, levels)
        src_key, dst_key = (
            F.struct(F.xxhash64(end, F.lit(seed)), F.col(end).alias("node"))
            for end in ("src", "dst")
        )
        labels = edges.groupBy(F.col("src").alias("node")).agg(
            F.min(F.least(src_key, dst_key)).node.alias("label")
        )
        levels.append(materialize(relabel(labels, labels, "label")))
        edges = relabel(edges, levels[-1], "src", "dst")


def propagate_labels(
    initial: DataFrame,
    send_messages: Callable[[DataFrame], DataFrame],
    order_by: Sequence[str],
) -> DataFrame:
    """Propagate labels from ``initial`` until convergence, keeping the first row per ``node`` by ``order_by``.

    ``send_messages`` maps the rows updated in the last iteration to candidate rows for their neighbours.
    Ties go to the newer row, so changes in the other columns also propagate downstream.
    """
    labels = initial.withColumn("settled", F.lit(False))
    while True:
        messages = send_messages(
            labels.filter(~F.col("settled")).drop("settled")
        ).withColumn("settled", F.lit(False))
        candidates = labels.withColumn("settled", F.lit(True)).unionByName(messages)
        previous_labels = labels
        labels, metrics = materialize_with_metrics(
            first_per_key(candidates, ["node"], [*order_by, "settled"]),
            n=F.count_if(~F.col("settled")),
        )
        drop_materialized(previous_labels)
        if not metrics["n"]:
            return labels.drop("settled")


def shortest_paths(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable node's shortest ``distance`` and ``previous`` node. Edge ``length`` must be positive."""

    def relax_edges(frontier: DataFrame) -> DataFrame:
        out_edges = skew_join(
            edges, frontier.select(F.col("node").alias("src"), "distance"), ["src"]
        )
        return out_edges.select("dst", F.col("distance") + F.col("length"), "src").toDF(
            "node", "distance", "previous"
        )

    initial = sources.select(
        "node",
        F.lit(0.0).alias("distance"),
        F.lit(None).cast("string").alias("previous"),
    )
    return propagate_labels(initial, relax_edges, ["distance", "previous"])


def earliest_arrivals(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the earliest ``arrival`` at each node over paths with strictly increasing edge dates.

    ``previous`` is the smallest predecessor that reaches the node on that date, and ``n_steps`` is that
    predecessor's step count plus one. Sources have a null arrival, which is treated as before all dates.
    """
    edge_dates = materialize(
        edges.groupBy("src", "dst").agg(F.collect_set("date").alias("dates"))
    )

    def relax_edges(frontier: DataFrame) -> DataFrame:
        out_edges = skew_join(
            edge_dates,
            frontier.select(F.col("node").alias("src"), "arrival", "n_steps"),
            ["src"],
        )
        departure = F.array_min(
            F.filter(
                "dates", lambda date: F.isnull("arrival") | (date > F.col("arrival"))
            )
        )
        candidates = out_edges.select("dst", departure, "src", F.col("n_steps") + 1)
        return candidates.toDF("node", "arrival", "previous", "n_steps").dropna(
            subset="arrival"
        )

    initial = sources.select(
        "node",
        F.lit(None).cast("date").alias("arrival"),
        F.lit(None).cast("string").alias("previous"),
        F.lit(0).alias("n_steps"),
    )
    return propagate_labels(initial, relax_edges, ["arrival", "previous"])
