"""Test the generic operators against brute-force implementations on cases the sample tables do not cover."""

import random
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from itinera.analysis.sketches import find_heavy_hitters
from itinera.operators import graphs, markov, places
from itinera.operators.communities import find_communities
from itinera.operators.ranking import with_descending_rank
from itinera.operators.regression import least_squares
from itinera.operators.series import join_as_of
from itinera.session import run_concurrently
from tests.brute_force import graphs as plain
from tests.support import (
    assert_rows_equal,
    create_df,
    great_circle_km,
    date_for_day,
    collect_rows,
)

EDGE_SCHEMA = "src string, dst string, weight double"


def create_edges_df(spark, edges: plain.Edges):
    return create_df(
        spark, [(*edge, weight) for edge, weight in edges.items()], EDGE_SCHEMA
    )


def create_nodes_df(spark, nodes):
    return create_df(spark, [(node,) for node in nodes], "node string")


def random_edges(n_nodes: int, n_edges: int, seed: int) -> dict[tuple[str, str], float]:
    rng = random.Random(seed)
    pairs = [rng.sample(range(n_nodes), 2) for _ in range(n_edges)]
    return {(f"n{src}", f"n{dst}"): rng.lognormvariate(0, 1) for src, dst in pairs}


def test_descending_rank_matches_brute_force(spark):
    rng = random.Random(0)
    values = [
        rng.choice([None, 0.0, 1.0, 1 + rng.random() / 500, rng.gauss(0, 9)])
        for _ in range(400)
    ]
    rows = [(index % 2, value) for index, value in enumerate(values)]
    expected = [
        (
            group,
            value,
            (
                None
                if value is None
                else 1 + sum(v is not None and v > value for v in values[group::2])
            ),
        )
        for group, value in rows
    ]
    assert_rows_equal(
        with_descending_rank(
            create_df(spark, rows, "day int, value double"), "day", "value", "value"
        ),
        expected,
    )


def test_as_of_join_uses_latest_value_even_if_null(spark):
    left_df = create_df(
        spark, [("a", day) for day in (1, 2, 3, 9)] + [("b", 5)], "key string, day int"
    )
    history_df = create_df(
        spark,
        [("a", 2, "x"), ("a", 4, None), ("b", 6, "y")],
        "key string, day int, note string",
    )
    expected = [
        ("a", 1, None),
        ("a", 2, "x"),
        ("a", 3, "x"),
        ("a", 9, None),
        ("b", 5, None),
    ]
    assert_rows_equal(join_as_of(left_df, history_df, ["key"], "day"), expected)


@pytest.mark.parametrize("sites_per_cell", [places.SITES_PER_CELL, 12])
def test_nearest_site_is_exact_in_dense_areas_and_near_pole_and_antimeridian(
    spark, sites_per_cell
):
    rng = random.Random(0)
    regions = [
        (45, 9, 0.02, 0.02),
        (45, 9, 0.5, 0.5),
        (89.8, 0, 0.2, 180),
        (0, 180, 0.3, 0.3),
    ]

    def generate_points(n_per_region: int) -> dict[str, tuple[float, float]]:
        positions = [
            (
                lat + rng.uniform(-lat_delta, lat_delta),
                (lon + rng.uniform(-lon_delta, lon_delta) + 180) % 360 - 180,
            )
            for lat, lon, lat_delta, lon_delta in regions * n_per_region
        ]
        return {
            f"p{index}": position
            for index, position in enumerate(positions + positions[:5])
        }

    points = generate_points(60)
    sites = generate_points(20)
    expected = [("nowhere", None, None)]
    for name, position in points.items():
        distance, site = min(
            (great_circle_km(position, site_position), site)
            for site, site_position in sites.items()
        )
        expected.append(
            (name, site, distance) if distance <= 25 else (name, None, None)
        )
    position_ddl = "position struct<latitude: double, longitude: double>"
    points_df = create_df(
        spark, [*points.items(), ("nowhere", None)], f"point string, {position_ddl}"
    )
    sites_df = create_df(spark, sites.items(), f"site string, {position_ddl}")
    actual_df = places.with_nearest_site(
        points_df, sites_df, "site", 25, sites_per_cell
    )
    assert_rows_equal(actual_df.select("point", "site", "distance_km"), expected)


def test_prunes_candidate_pairs_for_points_far_from_dense_site_cluster(spark):
    rng = np.random.default_rng(0)
    sites = [
        tuple(position) for position in rng.normal((45, 9), 0.005, (4000, 2)).tolist()
    ]
    bearings = rng.uniform(0, 2 * np.pi, 300)
    radii_deg = rng.uniform(0.09, 0.15, 300)
    points = list(
        zip(
            (45 + radii_deg * np.cos(bearings)).tolist(),
            (9 + radii_deg * np.sin(bearings) * 2**0.5).tolist(),
        )
    )
    position_ddl = "position struct<latitude: double, longitude: double>"
    points_df = create_df(spark, enumerate(points), f"point int, {position_ddl}")
    sites_df = create_df(spark, enumerate(sites), f"site_id int, {position_ddl}")
    nearest_sites = [
        min(
            (great_circle_km(point, site), site_id)
            for site_id, site in enumerate(sites)
        )
        for point in points
    ]
    actual_df = places.with_nearest_site(points_df, sites_df, "site_id", 25).select(
        "point", "distance_km", "site_id"
    )
    assert_rows_equal(
        actual_df,
        [(point_id, *nearest) for point_id, nearest in enumerate(nearest_sites)],
    )
    assert (
        places.find_candidate_pairs(
            points_df, sites_df.toDF("site_id", "site"), 25
        ).count()
        < 300 * 4000 / 100
    )


def test_least_squares_detects_non_unique_solutions(spark):
    rows = [("exact", x, z, 1 + 2 * x - z) for x in range(3) for z in range(3)]
    rows += [("flat", x, z, 0.1) for x in range(3) for z in range(3)]
    rows += [("tied", x, 0.3 * x, x % 2) for x in range(9)] + [
        ("constant", x, 0.1, x) for x in range(9)
    ]
    df = create_df(
        spark, [*rows, ("alone", 1, 2, 3)], "kind string, x double, z double, y double"
    )
    fits_df = least_squares(df, ["kind"], ["x", "z"], "y").filter("is_unique")
    actual_df = fits_df.select("kind", "intercept", "slopes.*", "r_squared")
    assert_rows_equal(actual_df, [("exact", 1, 2, -1, 1), ("flat", 0.1, 0, 0, None)])


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    rng = np.random.default_rng(0)
    rows = list(
        zip(map(str, rng.zipf(1.3, 40_000)), rng.uniform(1, 9, 40_000).tolist())
    )
    exact_volumes = Counter()
    for key, weight in rows:
        exact_volumes[key] += weight
    estimated_volumes = dict(
        collect_rows(
            find_heavy_hitters(
                create_df(spark, rows, "key string, n double").coalesce(2),
                ["key"],
                "n",
                0.02,
                0.005,
            )
        )
    )
    assert {
        key
        for key, volume in exact_volumes.items()
        if volume >= 0.02 * exact_volumes.total()
    } <= set(estimated_volumes)
    assert all(
        -1e-6 <= exact_volumes[key] - volume <= 0.005 * exact_volumes.total()
        for key, volume in estimated_volumes.items()
    )


def test_connected_components_handles_long_chain(spark):
    edges = {
        (f"c{index}", f"c{index + 1}"): 1.0 for index in range(2000)
    } | random_edges(300, 140, seed=1)
    nodes = [*plain.get_nodes(edges), "alone"]
    labels_df = graphs.connected_components(
        create_nodes_df(spark, nodes), create_edges_df(spark, edges)
    )
    assert_rows_equal(
        graphs.with_group_name_and_size(labels_df).drop("size"),
        plain.find_connected_components(nodes, edges).items(),
    )


def test_shortest_paths_minimize_distance_rather_than_hop_count(spark):
    lengths = random_edges(60, 150, seed=2) | {
        ("n0", f"n{index}"): 6.0 for index in range(1, 50)
    }
    edges_df = create_edges_df(spark, lengths).withColumnRenamed("weight", "length")
    actual_df = graphs.shortest_paths(create_nodes_df(spark, ["n0"]), edges_df)
    assert_rows_equal(
        actual_df.drop("previous"),
        plain.compute_shortest_distances(lengths, "n0").items(),
    )


def test_earliest_arrivals_count_hops_along_final_path(spark):
    direct_edges = [
        (date_for_day(5), "hub", "c"),
        (date_for_day(7), "c", "d"),
        (date_for_day(8), "d", "e"),
        (date_for_day(8), "e", "same day"),
    ]
    detour_edges = [
        (date_for_day(0), "hub", "a"),
        (date_for_day(1), "a", "b"),
        (date_for_day(5), "b", "c"),
        (date_for_day(2), "b", "hub"),
    ]
    edges_df = create_df(
        spark, direct_edges + detour_edges, "date date, src string, dst string"
    )
    actual_df = graphs.earliest_arrivals(
        create_nodes_df(spark, ["hub"]), edges_df
    ).dropna()
    assert_rows_equal(
        actual_df, plain.compute_earliest_arrivals(direct_edges + detour_edges, "hub")
    )


def test_stationary_shares_converge_on_directed_cycle(spark):
    edges = {edge: 1.0 for edge in zip("abcdee", "bcdaaf")}
    shares_df = markov.stationary_shares(
        create_nodes_df(spark, "abcdef"),
        create_edges_df(spark, edges),
        0.85,
        tolerance=1e-3,
    )
    assert dict(collect_rows(shares_df)) == pytest.approx(
        plain.compute_pagerank(edges), rel=2e-3
    )


@pytest.mark.parametrize("edges_per_copy", [1, markov.EDGES_PER_COPY])
def test_hub_splitting_does_not_change_propagation_results(spark, edges_per_copy):
    rows = [
        ("a", "a", 0.5, True),
        ("a", "b", 0.5, False),
        ("b", "b", 0.0, True),
        ("b", "a", 1.0, False),
    ]
    matrix_df = create_df(spark, rows, f"{EDGE_SCHEMA}, carries boolean")
    initial_df = create_df(
        spark, [("a", 8.0), ("b", 0.0)], "node string, amount_0 double"
    )
    nodes_df = markov.with_copy_counts(initial_df, matrix_df, edges_per_copy)
    propagated_df = markov.propagate_steps(
        markov.explode_copies(nodes_df),
        markov.split_hubs(matrix_df, nodes_df),
        [F.col("weight")] * 2,
    )
    assert_rows_equal(
        propagated_df.drop("copy").distinct(), [("a", 8, 4, 6), ("b", 0, 4, 2)]
    )


def test_communities_have_near_optimal_modularity_on_small_graphs(spark):
    single_move_graph = {
        ("A", "B"): 8,
        ("A", "C"): 8,
        ("B", "C"): 4,
        ("B", "F"): 9,
        ("D", "E"): 5,
        ("D", "F"): 8,
    }
    cases = [
        single_move_graph,
        *(random_edges(6 + seed % 3, 8 + seed, seed) for seed in range(7)),
    ]
    results = run_concurrently(
        spark,
        [partial(find_communities, create_edges_df(spark, edges)) for edges in cases],
    )
    assert results[0][1] == pytest.approx(plain.exact_max_modularity(single_move_graph))
    for edges, (labels_df, modularity) in zip(cases, results):
        assert modularity == pytest.approx(
            plain.modularity(edges, dict(collect_rows(labels_df))), abs=1e-12
        )
        assert modularity >= plain.exact_max_modularity(edges) - 0.05


@pytest.mark.parametrize(
    "edges",
    [
        {("a", "b"): 3.0},
        {("hub", f"n{index}"): 1.0 for index in range(40)},
        {(f"n{index}", f"n{(index + 1) % 48}"): 1.0 for index in range(48)},
        random_edges(12, 40, seed=3),
        random_edges(80, 400, seed=4),
    ],
    ids=["pair", "star", "ring", "small", "shapeless"],
)
def test_communities_are_connected_with_modularity_close_to_louvain(spark, edges):
    labels_df, modularity = find_communities(create_edges_df(spark, edges))
    labels = dict(collect_rows(graphs.with_group_name_and_size(labels_df).drop("size")))
    assert labels == plain.find_connected_components(
        labels, [edge for edge in edges if labels[edge[0]] == labels[edge[1]]]
    )
    assert modularity == pytest.approx(plain.modularity(edges, labels), abs=1e-12)
    assert modularity >= plain.best_louvain_modularity(edges) - 0.04
