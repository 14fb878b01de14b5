"""Test the mobility network queries against reference implementations of standard algorithms."""

from collections import Counter

import numpy as np
import pytest

from tests.brute_force import graphs
from tests.support import assert_rows_equal, query_cleaned_tables, collect_rows


def totals(
    data_dir: str, where: str = "true", having: str = "total > 0"
) -> dict[tuple[str, str], int]:
    statement = f"SELECT start_id, end_id, sum(n_crisis)::BIGINT AS total FROM flows WHERE {where} GROUP BY ALL"
    return {
        (start, end): total
        for start, end, total in query_cleaned_tables(
            data_dir, f"{statement} HAVING {having}"
        )
    }


@pytest.mark.query("stationary_distribution")
def test_stationary_distribution(result, data_dir):
    assert_rows_equal(result, graphs.compute_pagerank(totals(data_dir)).items())


@pytest.mark.query("effective_distance_from_hub")
def test_effective_distance_from_hub(result, data_dir):
    trips = totals(data_dir, "start_id <> end_id")
    hub = graphs.find_max_outflow_node(trips)
    lengths = graphs.compute_effective_lengths(trips)
    expected = graphs.compute_shortest_distances(lengths, hub)
    actual = collect_rows(result)
    assert_rows_equal([row[:2] for row in actual], expected.items())
    for province, distance, predecessor in actual:
        if province == hub:
            assert predecessor is None
        else:
            assert expected[predecessor] + lengths[
                predecessor, province
            ] == pytest.approx(distance)


@pytest.mark.query("earliest_arrival_from_hub")
def test_earliest_arrival_from_hub(result, data_dir):
    hub = graphs.find_max_outflow_node(
        totals(data_dir, "start_id <> end_id", having="true")
    )
    temporal_edges = query_cleaned_tables(
        data_dir,
        "SELECT date, start_id, end_id FROM day_flows WHERE start_id <> end_id AND n_crisis >= 200",
    )
    assert_rows_equal(result, graphs.compute_earliest_arrivals(temporal_edges, hub))


@pytest.mark.query("propagate_population")
def test_propagate_population(result, data_dir):
    flows = query_cleaned_tables(
        data_dir, "SELECT date, start_id, end_id, n_crisis FROM day_flows"
    )
    initial_populations = query_cleaned_tables(
        data_dir,
        "SELECT province_id, arg_min(n_crisis, date_time) FROM populations GROUP BY ALL",
    )
    populations = dict.fromkeys(graphs.get_nodes(row[1:3] for row in flows), 0) | dict(
        initial_populations
    )
    expected = []
    for date in sorted({row[0] for row in flows}):
        edges = {
            (start, end): count
            for day, start, end, count in flows
            if day == date and count > 0
        }
        outgoing_weights, inflows = graphs.sum_outgoing_weights(edges), Counter()
        for (start, end), count in edges.items():
            inflows[end] += populations[start] * count / outgoing_weights[start]
        populations = {
            node: inflows[node] + (0.0 if outgoing_weights[node] else population)
            for node, population in populations.items()
        }
        expected += [(date, *entry) for entry in populations.items()]
    assert_rows_equal(result, expected)


@pytest.mark.query("simulate_epidemic_spread")
def test_simulate_epidemic_spread(result, data_dir):
    flows = query_cleaned_tables(
        data_dir, "SELECT date, start_id, end_id, n_crisis, n_baseline FROM day_flows"
    )
    median_population_sql = "SELECT province_id, median(n_crisis) AS n FROM populations GROUP BY ALL HAVING n > 0"
    provinces = sorted(
        query_cleaned_tables(data_dir, median_population_sql),
        key=lambda row: (-row[1], row[0]),
    )
    province_index = {row[0]: index for index, row in enumerate(provinces)}
    populations = np.array([row[1] for row in provinces])
    expected = {}
    for scenario, measure_index in (("observed", 0), ("baseline", 1)):
        infectious = 0.01 * populations * (np.arange(len(province_index)) == 0)
        sir_state = np.stack([populations - infectious, infectious, 0 * populations])
        for date in sorted({row[0] for row in flows}):
            trips = np.zeros((len(province_index), len(province_index)))
            for day, start, end, *counts in flows:
                if day == date and start in province_index and end in province_index:
                    trips[province_index[start], province_index[end]] = max(
                        counts[measure_index] or 0, 0
                    )
            trips += np.diag(trips.sum(axis=1) == 0)
            transition_matrix = trips / trips.sum(axis=1, keepdims=True)
            new_infections = (
                0.3
                * sir_state[0]
                * (
                    transition_matrix
                    @ (
                        sir_state[1]
                        @ transition_matrix
                        / np.maximum(populations @ transition_matrix, 1e-300)
                    )
                )
            )
            sir_state = sir_state + [
                -new_infections,
                new_infections - sir_state[1] / 7,
                sir_state[1] / 7,
            ]
            expected |= {
                (scenario, date, province): sir_state[:, index]
                for province, index in province_index.items()
            }
    actual = collect_rows(result)
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert all(
        np.allclose(row[3:], expected[row[:3]], rtol=1e-9, atol=1e-7) for row in actual
    )


@pytest.mark.query("mobility_communities")
def test_mobility_communities_are_connected_with_modularity_close_to_louvain(
    result, data_dir
):
    trips = totals(data_dir, "start_id <> end_id")
    actual = collect_rows(result)
    labels = {province: community for province, community, _ in actual}
    assert sorted(row[0] for row in actual) == graphs.get_nodes(trips)
    assert labels == graphs.find_connected_components(
        labels, [edge for edge in trips if labels[edge[0]] == labels[edge[1]]]
    )
    for modularity in {row[2] for row in actual}:
        assert modularity == pytest.approx(graphs.modularity(trips, labels), abs=1e-12)
        assert modularity >= graphs.best_louvain_modularity(trips) - 0.03
