"""Reference graph algorithms on dictionaries that map ``(source, target)`` to an edge weight."""

import heapq
import math
import random
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping

import numpy as np

Edges = Mapping[tuple[str, str], float]


def get_nodes(edges: Iterable[tuple[str, str]]) -> list[str]:
    return sorted({node for edge in edges for node in edge})


def sum_outgoing_weights(edges: Edges) -> Counter:
    totals = Counter()
    for (source, _), weight in edges.items():
        totals[source] += weight
    return totals


def find_max_outflow_node(edges: Edges) -> str | None:
    totals = sum_outgoing_weights(edges)
    return min(totals, key=lambda node: (-totals[node], node), default=None)


def compute_pagerank(edges: Edges, damping: float = 0.85) -> dict[str, float]:
    nodes = get_nodes(edges)
    totals = sum_outgoing_weights(edges)
    transitions = [
        [
            edges.get((u, v), 0) / totals[u] if totals[u] else 1 / len(nodes)
            for u in nodes
        ]
        for v in nodes
    ]
    coefficients = np.eye(len(nodes)) - damping * np.reshape(
        transitions, (len(nodes), len(nodes))
    )
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, [(1 - damping) / len(nodes) for _ in nodes]
            ).tolist(),
        )
    )


def compute_effective_lengths(edges: Edges) -> dict[tuple[str, str], float]:
    totals = sum_outgoing_weights(edges)
    return {
        edge: 1 - math.log(weight / totals[edge[0]]) for edge, weight in edges.items()
    }


def compute_shortest_distances(lengths: Edges, source: str | None) -> dict[str, float]:
    distances = {}
    queue = [(0.0, source)] if source else []
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for (start, end), length in lengths.items():
                if start == node:
                    heapq.heappush(queue, (distance + length, end))
    return distances


def compute_earliest_arrivals(
    temporal_edges: Iterable[tuple], source: str | None
) -> list[tuple]:
    """Return (node, arrival date, predecessor, hops) for each reachable node, given (date, source, target) edges."""
    arrivals = {source: (None, None, 0)}
    for date, start, end in sorted(temporal_edges):
        if end not in arrivals and start in arrivals and arrivals[start][0] != date:
            arrivals[end] = (date, start, arrivals[start][2] + 1)
    return [(node, *arrival) for node, arrival in arrivals.items() if node != source]


def find_connected_components(
    nodes: Iterable[str], edges: Iterable[tuple[str, str]]
) -> dict[str, str]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for u, v in edges:
        merged = components[u] | components[v]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def modularity(edges: Edges, labels: Mapping[str, Hashable]) -> float:
    total_weight = sum(edges.values())
    degrees = Counter()
    for edge, weight in edges.items():
        for node in edge:
            degrees[labels[node]] += weight
    internal_weight = sum(
        weight for (u, v), weight in edges.items() if labels[u] == labels[v]
    )
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in degrees.values()
    )


def _louvain(edges: Edges, rng: random.Random) -> dict[str, str]:
    """Detect communities with the sequential Louvain method (Blondel et al., 2008)."""
    neighbours = defaultdict(Counter)
    total_degree = 2 * sum(edges.values())
    for (u, v), weight in edges.items():
        neighbours[u][v] += weight
        neighbours[v][u] += weight
    degrees = {node: weights.total() for node, weights in neighbours.items()}
    labels = {node: node for node in degrees}
    volumes = dict(degrees)
    moved = True
    while moved:
        moved = False
        for node in rng.sample(sorted(labels), len(labels)):
            volumes[labels[node]] -= degrees[node]
            weights = Counter({labels[node]: 1e-9})
            for v, weight in neighbours[node].items():
                weights[labels[v]] += weight * (v != node)
            best_label = max(
                weights,
                key=lambda label: weights[label]
                - degrees[node] * volumes[label] / total_degree,
            )
            moved, labels[node] = moved or best_label != labels[node], best_label
            volumes[best_label] += degrees[node]
    if len(set(labels.values())) == len(labels):
        return labels
    contracted = Counter()
    for (u, v), weight in edges.items():
        contracted[labels[u], labels[v]] += weight
    coarse_labels = _louvain(contracted, rng)
    return {node: coarse_labels[label] for node, label in labels.items()}


def best_louvain_modularity(edges: Edges, n_trials: int = 20) -> float:
    return max(
        modularity(edges, _louvain(edges, random.Random(seed)))
        for seed in range(n_trials)
    )


def exact_max_modularity(edges: Edges) -> float:
    """Return the maximum modularity over all partitions of a small graph."""
    partitions = [{}]
    for node in get_nodes(edges):
        partitions = [
            labels | {node: label}
            for labels in partitions
            for label in {*labels.values(), node}
        ]
    return max(modularity(edges, labels) for labels in partitions)
