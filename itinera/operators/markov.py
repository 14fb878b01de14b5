"""Markov chains and random walks, computed as repeated sparse matrix-vector products."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.functions.numeric import sum_where
from itinera.operators.joins import skew_join
from itinera.session import drop_materialized, materialize, materialize_with_metrics

# Steps between writes to shared storage. Longer query plans cost more to optimise than they save.
STEPS_PER_WRITE = 6
# Target number of outgoing edges per copy when a high-degree node (hub) is salted.
EDGES_PER_COPY = 250_000
# Halves the steps to convergence when most flows are reciprocal, as they are between provinces.
_MOMENTUM = 0.18

StepAdjustment = Callable[[int], Mapping[str, Column]]


def amount(step: int) -> str:
    """Return the name of the column that holds the amounts after ``step`` steps."""
    return f"amount_{step}"


def with_copy_counts(
    nodes: DataFrame, edges: DataFrame, edges_per_copy: int = EDGES_PER_COPY
) -> DataFrame:
    """Add ``n_copies``, the number of salted copies of each ``node``, which is 1 except for hubs."""
    counts = edges.groupBy(F.col("src").alias("node")).agg(
        F.ceil(F.count("*") / edges_per_copy).alias("n_copies")
    )
    return nodes.join(counts, "node", "left").fillna(1, "n_copies")


def explode_copies(nodes: DataFrame) -> DataFrame:
    """Explode the output of :func:`with_copy_counts` into one row per ``copy``, numbered from 0."""
    return nodes.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1))
    ).drop("n_copies")


def split_hubs(matrix: DataFrame, nodes: DataFrame) -> DataFrame:
    """Salt hubs by assigning each edge to one ``src_copy`` and replicating it to every ``dst_copy``.

    All copies of a hub then hold the same amount, and each propagates it along its own subset of the
    hub's edges. Salting once up front avoids hot keys in every step of the walk.
    """
    for endpoint in ("src", "dst"):
        hubs = (
            nodes.filter(F.col("n_copies") > 1)
            .select("node", "n_copies")
            .toDF(endpoint, f"n_{endpoint}")
        )
        matrix = skew_join(matrix, hubs, [endpoint], "left")
    n_src, n_dst = (F.coalesce(name, F.lit(1)) for name in ("n_src", "n_dst"))
    salted = matrix.withColumn("src_copy", F.pmod(F.xxhash64("dst"), n_src))
    return salted.withColumn(
        "dst_copy", F.explode(F.sequence(F.lit(0), n_dst - 1))
    ).drop("n_src", "n_dst")


def propagate_step(
    amounts: DataFrame, matrix: DataFrame, messages: Mapping[str, Column]
) -> DataFrame:
    """Run one step, adding to each ``node`` and ``copy`` the sums of ``messages`` over its incoming edges.

    Messages may reference edge and source node columns. See :func:`propagate_steps` for ``matrix``.
    """
    # The sources are already partitioned by the join keys, so each step needs only one shuffle.
    sources = amounts.withColumnsRenamed({"node": "src", "copy": "src_copy"}).hint(
        "shuffle_hash"
    )
    value_columns = [name for name in amounts.columns if name not in ("node", "copy")]
    passthrough_aggs = [
        F.expr(f"max(IF(carries, {name}, NULL)) AS {name}") for name in value_columns
    ]
    message_aggs = [F.sum(expr).alias(name) for name, expr in messages.items()]
    target_keys = F.col("dst").alias("node"), F.col("dst_copy").alias("copy")
    return (
        matrix.join(sources, ["src", "src_copy"])
        .groupBy(*target_keys)
        .agg(*passthrough_aggs, *message_aggs)
    )


def propagate_steps(
    amounts: DataFrame,
    matrix: DataFrame,
    weights: Sequence[Column],
    adjust: StepAdjustment | None = None,
) -> DataFrame:
    """Propagate ``amount_0`` for one step per weight, adding an amount column for each step.

    ``amounts`` has one row per ``node`` and ``copy``. ``matrix`` comes from :func:`split_hubs` and holds each edge's
    transition weight per step. One self-loop per node, flagged by ``carries``, passes the node's other columns through,
    so each step reads the previous result only once. ``adjust(step)`` may replace or add columns after a step.
    """
    for step, weight in enumerate(weights, 1):
        amounts = propagate_step(
            amounts, matrix, {amount(step): weight * F.col(amount(step - 1))}
        )
        if adjust:
            amounts = amounts.withColumns(adjust(step))
    return amounts


def _build_segment_matrices(
    nodes: DataFrame, edges: DataFrame, n_segments: int, idle_weight: float
) -> DataFrame:
    """Build the matrices for :func:`propagate_steps`, with a ``weights`` array per segment (``stretch``) and edge."""
    offsets = range(STEPS_PER_WRITE)
    segmented = edges.withColumns(
        {
            "stretch": F.floor((F.col("step") - 1) / STEPS_PER_WRITE),
            "offset": (F.col("step") - 1) % STEPS_PER_WRITE,
        }
    )
    weights = F.array(
        *[sum_where(F.col("offset") == offset, "weight") for offset in offsets]
    )
    transitions = segmented.groupBy("stretch", "src", "dst").agg(
        weights.alias("weights"), F.lit(False).alias("carries")
    )
    out_weights = segmented.groupBy("stretch", "src").agg(weights.alias("sent"))
    sources = nodes.select(
        F.explode(F.lit(list(range(n_segments)))).alias("stretch"),
        F.col("node").alias("src"),
    )
    loop_weights = F.array(
        *[
            F.when(F.col("sent")[offset] > 0, 0.0).otherwise(idle_weight)
            for offset in offsets
        ]
    )
    self_loops = sources.join(out_weights, ["stretch", "src"], "left").select(
        "stretch",
        "src",
        F.col("src").alias("dst"),
        loop_weights.alias("weights"),
        F.lit(True).alias("carries"),
    )
    return materialize(
        split_hubs(transitions.unionByName(self_loops), nodes), partition_by="stretch"
    )


def iter_walk_segments(
    initial: DataFrame,
    edges: DataFrame,
    n_steps: int,
    restart_columns: Callable[[int], Sequence[Column]],
    adjust: StepAdjustment | None = None,
    idle_weight: float = 1.0,
) -> Iterator[tuple[int, int, DataFrame]]:
    """Run a walk whose edge ``weight`` varies by ``step`` (1-based), materializing each segment of steps.

    Yields each segment's number of preceding steps, its length and its :func:`propagate_steps` result per node.
    ``restart_columns(length)`` projects that result onto the columns of ``initial`` for the next segment.
    A node with no outgoing edges at a step retains the fraction ``idle_weight`` of its amount.
    """
    nodes = materialize(
        with_copy_counts(initial, edges.select("src", "dst").distinct())
    )
    segment_starts = range(0, n_steps, STEPS_PER_WRITE)
    matrices = _build_segment_matrices(nodes, edges, len(segment_starts), idle_weight)
    amounts = explode_copies(nodes)
    for segment, steps_done in enumerate(segment_starts):
        length = min(STEPS_PER_WRITE, n_steps - steps_done)
        weights = [F.col("weights")[offset] for offset in range(length)]
        propagated = materialize(
            propagate_steps(
                amounts, matrices.filter(F.col("stretch") == segment), weights, adjust
            )
        )
        yield steps_done, length, propagated.filter(F.col("copy") == 0)
        amounts = propagated.select("node", "copy", *restart_columns(length))
    drop_materialized(nodes, matrices)


def run_markov_chain(initial: DataFrame, edges: DataFrame, n_steps: int) -> DataFrame:
    """Return each node's ``amount`` after each ``step`` of a Markov chain with time-varying transitions.

    ``initial`` holds every ``node`` with its ``amount``. Steps are 1-based. At each step, ``weight`` must
    sum to 1 over a node's outgoing edges; a node with no outgoing edges retains its amount.
    """
    if not n_steps:
        return initial.select("node", F.lit(1).alias("step"), "amount").limit(0)

    def restart_columns(length: int) -> list[Column]:
        return [F.col(amount(length)).alias(amount(0))]

    results = []
    initial_amounts = initial.select("node", F.col("amount").alias(amount(0)))
    for steps_done, length, propagated in iter_walk_segments(
        initial_amounts, edges, n_steps, restart_columns
    ):
        step_amounts = F.array(*[amount(offset + 1) for offset in range(length)])
        steps = propagated.select(
            "node", F.posexplode(step_amounts).alias("offset", "amount")
        )
        results.append(
            steps.select(
                "node", (steps_done + 1 + F.col("offset")).alias("step"), "amount"
            )
        )
    return reduce(DataFrame.union, results)


def _solve_arrivals(nodes: DataFrame, matrix: DataFrame, tolerance: float) -> DataFrame:
    """Solve ``arrivals = 1 + matrix @ arrivals`` by fixed-point iteration.

    The maximum residual bounds the relative error of every node. Momentum can diverge on directed
    cycles, so the solver falls back to plain iteration once convergence slows.
    """
    momentum, previous_residual = _MOMENTUM, math.inf

    def apply_momentum(step: int) -> dict[str, Column]:
        update = 1 + F.col(amount(step))
        return {
            amount(step): update
            + momentum * (update - F.col(amount(step - 2) if step > 1 else "before"))
        }

    third_last, second_last, last = (
        F.col(amount(STEPS_PER_WRITE - lag)) for lag in (2, 1, 0)
    )
    state = explode_copies(nodes).select(
        "node", "copy", F.lit(1.0).alias("before"), F.lit(1.0).alias(amount(0))
    )
    while True:
        propagated = propagate_steps(
            state.drop("misfit"),
            matrix,
            [F.col("weight")] * STEPS_PER_WRITE,
            apply_momentum,
        )
        residual = F.abs((last + momentum * third_last) / (1 + momentum) - second_last)
        previous_state = state
        state, metrics = materialize_with_metrics(
            propagated.select(
                "node",
                "copy",
                second_last.alias("before"),
                last.alias(amount(0)),
                residual.alias("misfit"),
            ),
            # Allow for floating-point error: the last digits of a hub's large value never converge.
            worst=F.max(F.col("misfit") - 1e-12 * F.col("before")),
            total=F.sum("misfit"),
        )
        drop_materialized(previous_state)
        if (metrics["worst"] or 0.0) <= tolerance:
            return state.filter(F.col("copy") == 0).select(
                "node", F.col("before").alias("arrivals")
            )
        if metrics["total"] > previous_residual / 4:
            momentum = 0.0
        previous_residual = metrics["total"]


def stationary_shares(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float = 1e-9
) -> DataFrame:
    """Return each node's ``share`` of the stationary distribution of a random walk (weighted PageRank).

    With probability ``damping`` the walk follows an edge chosen by ``weight``. Otherwise, and from dangling
    nodes, it teleports to a random node. Most people stay where they are, so self-loops are solved in closed
    form: only arrivals from other nodes are iterated, and are then multiplied by the mean dwell time.
    """
    is_self_loop = F.col("src") == F.col("dst")
    out_weights = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("total"),
        (F.sum("weight") - damping * sum_where(is_self_loop, "weight")).alias(
            "leaving"
        ),
    )
    nodes = materialize(
        with_copy_counts(nodes.join(out_weights, "node", "left"), edges)
    )
    transitions = skew_join(
        edges.filter(~is_self_loop), nodes.withColumnRenamed("node", "src"), ["src"]
    ).select(
        "src",
        "dst",
        (damping * F.col("weight") / F.col("leaving")).alias("weight"),
        F.lit(False).alias("carries"),
    )
    matrix = materialize(
        split_hubs(
            transitions.union(nodes.select("node", "node", F.lit(0.0), F.lit(True))),
            nodes,
        )
    )
    dwell_time = F.coalesce(F.col("total") / F.col("leaving"), F.lit(1.0))
    arrivals = _solve_arrivals(nodes, matrix, tolerance).join(nodes, "node")
    visits, metrics = materialize_with_metrics(
        arrivals.select("node", (F.col("arrivals") * dwell_time).alias("visits")),
        total=F.sum("visits"),
    )
    drop_materialized(nodes, matrix)
    return visits.select(
        "node", (F.col("visits") / F.lit(metrics["total"])).alias("share")
    )
