"""Tests for line deduplication, checked against a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from itinera.llm import line_dedup, parcels, queries, set_filters
from itinera.llm.line_dedup import dedup_lines
from tests.llm.support import EDGE_CASE_TEXTS, generate_words, create_docs_df
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    run_sql,
    sample_folder,
)


def brute_force(texts: list[str | None], threshold: str = "0.8") -> list[tuple]:
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n") if text else [], {}
        for line_index, line in enumerate(lines):
            if words := frozenset(line.encode().lower().split()):
                meets_threshold = (
                    len(words & other) * denominator >= len(words | other) * numerator
                    for other in seen
                )
                if words in seen or any(meets_threshold):
                    removed[line_index] = line
                seen.add(words)
        deduped_text = "\n".join(
            line for line_index, line in enumerate(lines) if line_index not in removed
        )
        rows.append((doc_id, text and deduped_text, len(lines), list(removed)))
    return rows


def mutate_words(
    rng: random.Random, words: list[str], rate: float, vocab_size: int
) -> list[str]:
    retained_words = [
        word for word in words if rng.random() >= rate * rng.choice([0, 1])
    ]
    return retained_words + generate_words(
        rng, round(len(words) * rate * rng.random()), vocab_size
    )


def generate_near_duplicate_texts(seed: int) -> list[str]:
    """Generate texts with near-duplicate lines of varying length and similarities above and below the thresholds."""
    rng, lines = random.Random(seed), []
    for _ in range(700):
        if lines and rng.random() < 0.8:
            lines.append(
                mutate_words(
                    rng, rng.choice(lines), rng.choice([0, 0.1, 0.2, 0.3, 0.6]), 3000
                )
            )
        else:
            n_words = rng.choice([1, 2, 4, 5, 9, 20, 60, 155, 330])
            lines.append(generate_words(rng, n_words, 12 if n_words < 10 else 3000))
    rng.shuffle(lines)
    return [
        "\n".join(map(" ".join, lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]


def test_query_matches_brute_force(spark):
    folder = sample_folder("sf0.001")
    doc_ids, texts = zip(
        *collect_rows(
            run_sql(folder, "SELECT doc_id, text FROM documents ORDER BY doc_id")
        )
    )
    expected = [
        (doc_ids[index], text, n_lines, len(removed))
        for index, text, n_lines, removed in brute_force(texts)
    ]
    assert_rows_equal(queries.deduplicated_lines(spark, folder), expected)


@pytest.mark.parametrize(
    ("threshold", "block_words"),
    [("0.8", 250_000), ("0.8", 600), ("0.5", 250_000), ("1", 100)],
)
def test_near_duplicates_match_brute_force_across_thresholds_and_block_sizes(
    spark, threshold, block_words
):
    texts = generate_near_duplicate_texts(block_words)
    result = dedup_lines(
        create_docs_df(spark, texts), float(threshold), block_words=block_words
    )
    assert_rows_equal(result, brute_force(texts, threshold))


def test_routing_key_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_MIN_ROUTES", 3)
    texts = generate_near_duplicate_texts(1)
    assert_rows_equal(dedup_lines(create_docs_df(spark, texts)), brute_force(texts))


def test_packing_preserves_all_postings_and_salts_only_hot_words():
    prefixes = [[-7, 5, 1000 + line][: 1 + line % 3] for line in range(900)]
    lines = [
        {
            "doc": -line,
            "line": line << 31,
            "size": 9,
            "sketch": bytes([line % 256]) * (16 << line % 2),
        }
        for line in range(900)
    ]
    words = pa.array(
        [np.array(prefix, set_filters.PREFIX_WORD).tobytes() for prefix in prefixes]
    )
    profiles = pa.RecordBatch.from_pylist(lines).append_column("prefix", words)
    packed = parcels.pack_postings(
        profiles[1:], 10, hot_cells=np.arange(set_filters.N_BUCKETS) == 5
    )
    actual = sorted(
        parcels.unpack(packed).to_pylist(),
        key=lambda row: (row["line"], row["position"]),
    )
    assert actual == [
        line
        | {
            "group": word,
            "position": position,
            "previous": prefix[position - 1] if position else 0,
        }
        for line, prefix in zip(lines[1:], prefixes[1:], strict=True)
        for position, word in enumerate(prefix)
    ]
    words_by_route = [
        parcels.unpack(packed[row : row + 1])["group"].to_pylist()
        for row in range(len(packed))
    ]
    assert (
        len(words_by_route) == 10 and sum(-7 in words for words in words_by_route) == 1
    )
    assert max(words.count(5) for words in words_by_route) < 100


def test_keeps_only_first_occurrence_of_frequent_template_line(spark):
    template = "'your order ' || id || ' has left our store and will reach you within three working days'"
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", f"concat_ws('\n', 'a' || id, {template}, 'b' || id) AS text"
    )
    removed = dict(
        collect_rows(
            dedup_lines(docs, block_words=20_000).select("doc_id", "removed_lines")
        )
    )
    assert removed == {doc_id: [1] if doc_id else [] for doc_id in range(12_000)}


def test_heavily_duplicated_row_is_verified_once(spark, monkeypatch):
    verified_counts = []
    original_matched = line_dedup._matched

    def spy_matched(postings, threshold):
        verified_counts.append(postings.count())
        return original_matched(postings, threshold)

    monkeypatch.setattr(line_dedup, "_matched", spy_matched)
    docs = spark.range(5000).selectExpr(
        "IF(id = 0, 0, NULL) doc_id", "IF(id = 0, 'a b c d e', 'x\na b c d') text"
    )
    assert_rows_equal(
        dedup_lines(docs).groupBy("doc_id", "text").count(),
        [(0, "a b c d e", 1), (None, "x", 4999)],
    )
    assert sum(verified_counts) == 2


def test_dissimilar_lines_sharing_hot_words_are_pruned_before_verification(
    spark, monkeypatch
):
    verified_docs = set()
    original_matched = line_dedup._matched

    def spy_matched(postings, threshold):
        verified_docs.update(collect_rows(postings.select("doc")))
        return original_matched(postings, threshold)

    monkeypatch.setattr(line_dedup, "_matched", spy_matched)
    rng = random.Random(0)
    lines = [[f"w{word}" for word in rng.sample(range(200), 30)] for _ in range(400)]
    texts = [
        " ".join(words) for words in [*lines, *(words[1:] for words in lines[:10])]
    ]
    assert_rows_equal(
        dedup_lines(create_docs_df(spark, texts), block_words=200), brute_force(texts)
    )
    assert verified_docs == {(doc_id,) for doc_id in [*range(10), *range(400, 410)]}


@pytest.mark.parametrize("block_words", [250_000, 200])
def test_multi_pass_filtering_finds_all_duplicates(spark, monkeypatch, block_words):
    monkeypatch.setattr(line_dedup, "_MIN_PASS_BYTES", 1)
    texts = generate_near_duplicate_texts(2)
    assert_rows_equal(
        dedup_lines(create_docs_df(spark, texts), block_words=block_words),
        brute_force(texts),
    )


def test_handles_edge_cases_very_long_texts_and_threshold_boundary(spark):
    long_line = generate_words(random.Random(0), 60_000)
    texts = [
        "a b c d e",
        "D C B A\n\n \nv w x y z",
        "w x y z q\n",
        " ".join(long_line),
        " ".join(long_line[3:]),
    ]
    texts += ["again\n" * 70_000, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    expected = brute_force(texts)
    assert [row[3] for row in expected[:5]] == [[], [0], [], [], [0]]
    assert sorted(collect_rows(dedup_lines(create_docs_df(spark, texts)))) == expected


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (-5, "x\ny"),
        (-5, "x\ny"),
        (2, "y\np"),
        (2, "q\nx"),
        (None, "q\nz"),
        (None, None),
    ]
    docs = create_df(spark, rows, "doc_id long, text string")
    extra_columns = ["doc", "base", "row", "numbers", "a.b"]
    result = dedup_lines(
        docs.select(
            "*", *[docs["doc_id"].alias(name) for name in ["n_lines", *extra_columns]]
        )
    )
    assert result.columns == [
        "doc_id",
        "text",
        *extra_columns,
        "n_lines",
        "removed_lines",
    ]
    expected = [
        (-5, "x\ny", 2),
        (-5, "x\ny", 2),
        (2, "p", 2),
        (2, "q", 2),
        (None, "z", 2),
        (None, None, 0),
    ]
    assert_rows_equal(result.select("row", "text", "n_lines"), expected)


@pytest.mark.parametrize("texts", [[], [None, "", "\n"]])
def test_handles_input_without_words(spark, texts):
    assert_rows_equal(dedup_lines(create_docs_df(spark, texts)), brute_force(texts))


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        dedup_lines(create_docs_df(spark, []), 0)
