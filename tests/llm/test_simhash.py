"""Tests for SimHash near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from itinera.llm import queries
from itinera.llm.simhash import (
    build_fingerprint_edges,
    keep_group_representatives,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_words,
    create_docs_df,
    query_sample,
)
from tests.support import assert_rows_equal, create_df, collect_rows


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return sum(
        1 << 63 - pos
        for pos, bits in enumerate(zip(*hashes))
        if 2 * bits.count("1") > len(hashes)
    )


def find_pairs_within_distance(
    values: set[int], max_distance: int
) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(sorted(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def find_connected_components(nodes: set[int], edges) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def test_query_matches_brute_force_connected_components(spark, tmp_path):
    texts = [
        text for (text,) in query_sample("SELECT text FROM documents ORDER BY doc_id")
    ]
    texts += [
        text + " more" * n_extra_words
        for text in texts[:50]
        for n_extra_words in range(1, 5)
    ]
    create_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    components = find_connected_components(
        set(fingerprints.values()),
        find_pairs_within_distance(set(fingerprints.values()), 3),
    )
    component_ids = {}
    assert max(map(len, components.values())) > 1
    expected = [
        (doc_id, f"{value:016x}", component_ids.setdefault(components[value], doc_id))
        for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(queries.simhash_components(spark, str(tmp_path)), expected)


def test_fingerprints_match_reference_on_edge_cases_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a tie of two",
        " ".join(generate_words(random.Random(0), 140_000)),
        "same " * 70_000,
    ]
    actual = collect_rows(
        create_docs_df(spark, texts).select("doc_id", simhash("text"))
    )
    assert [value % 2**64 for _, value in sorted(actual)] == list(
        map(fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("max_distance", "route_bits"), [(0, 12), (1, 12), (2, 7), (3, 12), (3, 23), (4, 5)]
)
def test_edges_respect_max_hamming_distance_and_preserve_components(
    spark, max_distance, route_bits
):
    rng, values = random.Random(max_distance), [0, 2**64 - 1]
    for _ in range(150 if route_bits > 12 else 600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        values.append(
            rng.choice(values) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    values = {value - 2**63 for value in values}
    edges = collect_rows(
        build_fingerprint_edges(
            create_df(spark, zip(values), "fingerprint long"), max_distance, route_bits
        )
    )
    expected = find_pairs_within_distance(values, max_distance)
    assert len(edges) == len(set(edges)) and set(edges) <= expected
    assert find_connected_components(values, edges) == find_connected_components(
        values, expected
    )


def test_dense_cluster_produces_fewer_edges_than_matching_pairs(spark):
    values = set(range(2**11))
    edges = collect_rows(
        build_fingerprint_edges(create_df(spark, zip(values), "fingerprint long"), 3)
    )
    assert find_connected_components(values, edges)[0] == values
    assert len(edges) < 0.7 * len(find_pairs_within_distance(values, 3))


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    retained_rows = [
        (1, "one two three four", 5),
        (2, None, None),
        (None, "one two three four", 5),
        (None, "alone", 6),
    ]
    duplicate_rows = [
        (1, "one two three four", 5),
        (4, "ONE two\nthree  four", 7),
        (3, " ", 8),
    ]
    docs = create_df(
        spark,
        retained_rows + duplicate_rows,
        "doc_id long, text string, component_id int",
    )
    docs = docs.withColumns(
        {name: docs["component_id"] for name in ("fingerprint", "id", "row", "place")}
    )
    groups = find_near_duplicate_groups(docs)
    assert_rows_equal(
        groups.drop("fingerprint"),
        [(1, 1), (1, 1), (4, 1), (None, 1), (2, 2), (3, 2), (None, None)],
    )
    assert_rows_equal(
        keep_group_representatives(docs, groups),
        [(*row, *[row[-1]] * 4) for row in retained_rows],
    )


def test_handles_empty_input(spark):
    docs = create_docs_df(spark, [])
    assert (
        collect_rows(keep_group_representatives(docs, find_near_duplicate_groups(docs)))
        == []
    )
