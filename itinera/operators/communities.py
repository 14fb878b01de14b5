"""Communities of high modularity, by merging many pairs at once and moving single nodes, in turns.

Weights are scaled to add up to 1 over both directions of all edges. Joining two groups then raises
modularity by twice their ``gain``: the weight between them less the product of their degrees.

An early merge can lead where no later move helps. So several copies of the graph are first merged side
by side, each more at random than the one before, and the best goes on. A node's name starts with the
digit of its copy.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.functions.numeric import sum_where
from itinera.operators.graphs import (
    both_directions,
    compose,
    connected_components,
    relabel,
)
from itinera.operators.joins import join_hot, with_group_totals
from itinera.operators.provinces import sums
from itinera.session import discard, materialize, materialize_measured

# Each phase ends when all the steps still open to it could add less modularity than this.
NEGLIGIBLE_GAIN = 0.005
N_STARTS = 8
# A group up to this degree is light: placing it wrongly costs next to nothing.
_LIGHT_DEGREE = 0.005
# The degree of the followers that one group takes on at a time. The others are weighed again afterwards.
_FOLLOWER_DEGREE = 0.05


def _chance(seed: int, *columns: Column | str) -> Column:
    """A number in [0, 1) that looks random but is the same whenever a task is run again."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 30)) / (1 << 30)


def _start(node: str) -> Column:
    return F.substring(node, 1, 1).cast("int")


def _degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )


def _best_partners(edges: DataFrame, seed: int) -> DataFrame:
    """Each group's most attractive ``partner``, and the ``open_gain`` of all that are worth joining."""
    degrees = _degrees(edges)
    pairs = edges.filter(F.col("src") != F.col("dst"))
    for end in ("src", "dst"):
        pairs = join_hot(pairs, degrees.toDF(end, f"{end}_degree"), [end])
    expected = F.col("src_degree") * F.col("dst_degree")
    gain = F.col("weight") - expected
    # Scaling keeps hubs from swallowing everything; the jitter breaks up chains of near ties.
    jitter = _chance(seed, F.least("src", "dst"), F.greatest("src", "dst")) * (
        _start("src") + 0.1
    )
    score = gain / F.sqrt(expected) * F.exp(jitter)
    choice = F.struct(
        score.alias("score"),
        F.col("dst").alias("partner"),
        F.col("src_degree").alias("degree"),
    )
    best = pairs.groupBy(F.col("src").alias("node")).agg(
        F.max(choice).alias("choice"), sum_where(gain > 0, gain).alias("open_gain")
    )
    return best.select("node", "choice.*", "open_gain")


def _merges(best: DataFrame, seed: int) -> DataFrame:
    """The labels after groups that chose each other have merged.

    A group may follow its partner into such a pair if it is much the smaller, or if it is light and
    its claim is nearly as good. Without that, a hub would take on its satellites one at a time.
    """
    theirs = best.select(
        F.col("node").alias("partner"),
        F.struct("partner", "score", "degree").alias("their"),
    )
    choices = join_hot(best, theirs, ["partner"])
    is_mutual = (F.col("their.partner") == F.col("node")) & (F.col("score") > 0)
    degree, score = F.col("degree"), F.col("score")
    is_close_second = (degree <= _LIGHT_DEGREE) & (
        score >= 0.85 * F.col("their.score") / F.exp(_start("node"))
    )
    has_claim = (score > 0) & (is_close_second | (10 * degree <= F.col("their.degree")))
    pairs = choices.groupBy("partner").agg(
        F.bool_or(is_mutual).alias("is_paired"),
        sum_where(has_claim & ~is_mutual, degree).alias("claimed"),
    )
    follows = (
        F.col("is_paired")
        & has_claim
        & (_chance(seed, "node") * F.col("claimed") < _FOLLOWER_DEGREE)
    )
    label = F.when(is_mutual | follows, F.least("partner", "their.partner")).otherwise(
        F.col("node")
    )
    return join_hot(choices, pairs, ["partner"]).select("node", label.alias("label"))


def _contracted(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return materialize(
        sums(relabel(edges, labels, "src", "dst"), ["src", "dst"], ["weight"])
    )


def _agglomerate(edges: DataFrame) -> list[DataFrame]:
    """The labels after each pass of merges, until no more are worth making."""
    levels = []
    open_gain = F.greatest(
        *[sum_where(_start("node") == start, "open_gain") for start in range(N_STARTS)]
    )
    for seed in count():
        best, open_to = materialize_measured(
            _best_partners(edges, seed), gain=open_gain
        )
        if (open_to["gain"] or 0) < NEGLIGIBLE_GAIN:
            discard(best, edges)
            return levels
        levels.append(materialize(_merges(best, seed)))
        superseded = edges
        edges = _contracted(edges, levels[-1])
        discard(best, superseded)


def _best_start(copies: DataFrame, labels: DataFrame) -> int:
    """The copy of the graph whose labels have the highest modularity."""
    communities = relabel(copies, labels, "src", "dst").groupBy("src")
    terms = communities.agg(
        (
            sum_where(F.col("src") == F.col("dst"), "weight") - F.sum("weight") ** 2
        ).alias("term")
    )
    modularities = terms.groupBy(_start("src")).agg(F.round(F.sum("term"), 9)).collect()
    return min(
        ((-modularity, start) for start, modularity in modularities), default=(0, 0)
    )[1]


class _Division(NamedTuple):
    """Each ``node`` with its ``label``, its best ``target`` community and the ``gain`` of moving there alone."""

    moves: DataFrame
    modularity: float
    open_gain: float


def _assess(edges: DataFrame, degrees: DataFrame, labels: DataFrame) -> _Division:
    members = materialize(
        with_group_totals(
            labels.join(degrees, "node"), ["label"], volume=F.sum("degree")
        )
    )
    towards = join_hot(
        edges,
        members.select("node", "label", "volume").toDF(
            "dst", "target", "target_volume"
        ),
        ["dst"],
    )
    ties = towards.groupBy(F.col("src").alias("node"), "target").agg(
        F.sum("weight").alias("weight"), F.max("target_volume").alias("target_volume")
    )
    at_home = F.col("target") == F.col("label")
    degree = F.col("degree")
    pull = F.struct(
        (F.col("weight") - degree * F.col("target_volume")).alias("pull"), "target"
    )
    options = (
        join_hot(ties, members, ["node"])
        .groupBy("node", "label", "degree", "volume")
        .agg(
            sum_where(at_home, "weight").alias("inner"),
            F.max(F.when(~at_home, pull)).alias("best"),
        )
    )
    gain = F.greatest(
        2 * (F.col("best.pull") - F.col("inner") + degree * (F.col("volume") - degree)),
        F.lit(0.0),
    )
    moves, measured = materialize_measured(
        options.withColumns(
            {
                "target": F.when(gain > 0, F.col("best.target")).otherwise(
                    F.col("label")
                ),
                "gain": gain,
            }
        ),
        modularity=F.sum(F.col("inner") - degree * F.col("volume")),
        gain=F.sum(gain),
    )
    discard(members)
    return _Division(moves, measured["modularity"] or 0.0, measured["gain"] or 0.0)


def _most_moves(moves: DataFrame, seed: int) -> DataFrame:
    """The labels after two in three nodes have moved. If all did, neighbours would keep swapping places."""
    label = F.when(_chance(seed, "node") < 2 / 3, F.col("target")).otherwise(
        F.col("label")
    )
    return moves.select("node", label.alias("label"))


def _safe_moves(moves: DataFrame) -> DataFrame:
    """The labels after the moves that are the best of both their communities.

    No two of them share a community, so their gains add up, and the best move of all is among them.
    """
    ends = moves.filter(F.col("gain") > 0).withColumn(
        "community", F.explode(F.array("label", "target"))
    )
    best = ends.groupBy("community").agg(
        F.max(F.struct("gain", "node"))["node"].alias("node")
    )
    chosen = best.groupBy("node").count().filter(F.col("count") == 2)
    label = F.when(F.isnotnull("count"), F.col("target")).otherwise(F.col("label"))
    return moves.join(chosen, "node", "left").select("node", label.alias("label"))


def _move_nodes(edges: DataFrame, degrees: DataFrame, division: _Division) -> _Division:
    """Move nodes until next to nothing is left to gain. Every pass gains: by many moves or else by the safe ones."""
    for seed in count():
        if division.open_gain < NEGLIGIBLE_GAIN:
            return division
        trial = _assess(edges, degrees, _most_moves(division.moves, seed))
        if trial.modularity <= division.modularity + 1e-9:
            discard(trial.moves)
            trial = _assess(edges, degrees, _safe_moves(division.moves))
        discard(division.moves)
        division = trial


def _split_disconnected(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """The labels with every community cut into its connected parts, which never lowers modularity."""
    ends = relabel(
        edges.select("src", "dst", "src", "dst").toDF("src", "dst", "one", "other"),
        labels,
        "one",
        "other",
    )
    return connected_components(labels, ends.filter(F.col("one") == F.col("other")))


def find_communities(edges: DataFrame) -> tuple[DataFrame, float]:
    """A ``label`` for each ``node`` of a graph with positive weights, and the division's modularity.

    The two directions of an edge are added up. Every community is connected by its own edges.
    """
    edges, measured = materialize_measured(
        sums(both_directions(edges), ["src", "dst"], ["weight"]), total=F.sum("weight")
    )
    copies = edges.withColumn("start", F.explode(F.lit(list(range(N_STARTS))))).select(
        *[F.concat("start", end).alias(end) for end in ("src", "dst")],
        (F.col("weight") / F.lit(measured["total"])).alias("weight"),
    )
    merged = compose(_degrees(copies), _agglomerate(copies))
    best = _best_start(copies, merged)
    edges = copies.filter(_start("src") == best)
    labels = merged.filter(_start("node") == best)
    degrees = materialize(_degrees(edges))
    while (division := _assess(edges, degrees, labels)).open_gain >= NEGLIGIBLE_GAIN:
        moved = _move_nodes(edges, degrees, division).moves
        connected = _split_disconnected(edges, moved)
        discard(labels, moved)
        labels = compose(
            degrees, [connected, *_agglomerate(_contracted(edges, connected))]
        )
    discard(degrees, division.moves)
    return (
        labels.select(
            *[F.substr(name, F.lit(2)).alias(name) for name in ("node", "label")]
        ),
        division.modularity,
    )
