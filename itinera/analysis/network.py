"""Graph analyses of the province travel network. Inputs are province-level flows per time slot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.operators import graphs, markov
from itinera.operators.communities import find_communities
from itinera.operators.flows import (
    PAIR_KEYS,
    by_date,
    is_interprovincial,
    positive_totals,
    with_origin_share,
)
from itinera.operators.provinces import sum_by_key
from itinera.operators.series import materialize_with_dates
from itinera.session import materialize


def _to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.withColumnsRenamed(
        {"start_id": "src", "end_id": "dst", "n_crisis": "weight"}
    )


def _endpoint_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array(*PAIR_KEYS)).alias("node"))


def _busiest_origin(trips: DataFrame) -> DataFrame:
    """Return the single ``node`` with the largest total outflow."""
    busiest = (
        sum_by_key(trips, ["start_id"], ["n_crisis"])
        .orderBy(F.desc("n_crisis"), "start_id")
        .limit(1)
    )
    return materialize(busiest.select(F.col("start_id").alias("node")))


def compute_pagerank(flows: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each province's PageRank, with edges weighted by total flow."""
    pairs = materialize(positive_totals(flows))
    return markov.stationary_shares(
        _endpoint_nodes(pairs).distinct(), _to_edges(pairs), damping
    ).toDF("province_id", "share")


def find_basins(flows: DataFrame, share_denominator: int = 5) -> DataFrame:
    """Find connected components over routes that carry at least ``1 / share_denominator`` of their origin's outflow."""
    pairs = materialize(sum_by_key(flows, PAIR_KEYS, ["n_crisis"]))
    trips = with_origin_share(
        pairs.filter(is_interprovincial() & (F.col("n_crisis") > 0))
    )
    dominant_routes = trips.filter(
        share_denominator * F.col("n_crisis") >= F.col("origin_total")
    )
    labels = graphs.connected_components(
        _endpoint_nodes(pairs).distinct(), _to_edges(dominant_routes)
    )
    return graphs.with_group_name_and_size(labels).toDF(
        "province_id", "basin_id", "basin_size"
    )


def effective_distances(flows: DataFrame) -> DataFrame:
    """Compute each province's effective distance from the busiest origin (Brockmann and Helbing, 2013).

    Edge length is ``1 - log(share)``, where ``share`` is the route's fraction of its origin's outflow.
    """
    trips = materialize(positive_totals(flows.filter(is_interprovincial())))
    edges = materialize(
        _to_edges(with_origin_share(trips)).select(
            "src", "dst", (1 - F.log("share")).alias("length")
        )
    )
    return graphs.shortest_paths(_busiest_origin(trips), edges).toDF(
        "province_id", "distance", "previous_id"
    )


def earliest_arrivals(flows: DataFrame, min_travellers: int = 200) -> DataFrame:
    """Find the earliest arrival date at each province reachable from the busiest origin.

    Paths take at most one hop per day, along daily flows of at least ``min_travellers``.
    """
    trips = materialize(
        sum_by_key(
            flows.filter(is_interprovincial()), [by_date(), *PAIR_KEYS], ["n_crisis"]
        )
    )
    arrivals = graphs.earliest_arrivals(
        _busiest_origin(trips),
        _to_edges(trips.filter(F.col("n_crisis") >= min_travellers)),
    )
    return arrivals.dropna(subset="arrival").toDF(
        "province_id", "arrival_date", "from_id", "n_steps"
    )


def detect_travel_communities(flows: DataFrame) -> DataFrame:
    """Assign provinces to connected travel communities and report the overall modularity."""
    labels, modularity = find_communities(
        _to_edges(positive_totals(flows.filter(is_interprovincial())))
    )
    communities = graphs.with_group_name_and_size(labels).select(
        "node", "name", F.lit(modularity)
    )
    return communities.toDF("province_id", "community_id", "modularity")


def _initial_population(daily_flows: DataFrame, population: DataFrame) -> DataFrame:
    """Return the earliest reported population per ``node``, or 0 for nodes that appear only in the flows."""
    reports = population.select(
        F.col("province_id").alias("node"), "date_time", "n_crisis"
    )
    earliest = F.coalesce(F.min_by("n_crisis", "date_time").cast("double"), F.lit(0.0))
    return (
        reports.unionByName(_endpoint_nodes(daily_flows), allowMissingColumns=True)
        .groupBy("node")
        .agg(earliest.alias("amount"))
    )


def propagated_population(flows: DataFrame, population: DataFrame) -> DataFrame:
    """Propagate each province's first reported population through the daily transfer matrices in date order."""
    daily_flows, dates = materialize_with_dates(
        sum_by_key(flows, [by_date(), *PAIR_KEYS], ["n_crisis"])
    )
    date_array = F.lit(dates).cast("array<date>")
    shares = with_origin_share(daily_flows.filter(F.col("n_crisis") > 0), "date")
    transitions = shares.select(
        F.array_position(date_array, F.col("date")), *PAIR_KEYS, "share"
    )
    edges = transitions.toDF("step", "src", "dst", "weight")
    amounts = markov.run_markov_chain(
        _initial_population(daily_flows, population), edges, len(dates)
    )
    daily_population = amounts.select(
        F.element_at(date_array, F.col("step")), "node", "amount"
    )
    return daily_population.toDF("date", "province_id", "expected")
