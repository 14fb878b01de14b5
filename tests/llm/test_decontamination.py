"""Tests for benchmark overlap detection, checked against a brute-force comparison of all alignments."""

import random
from itertools import combinations

import pytest

from itinera.llm import queries
from itinera.llm.decontamination import (
    MASKS,
    MIN_AGREEING,
    WINDOW,
    find_benchmark_overlaps,
    contamination_report,
    drop_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_FOLDER,
    generate_words,
    create_docs_df,
    query_sample,
)
from tests.support import assert_rows_equal, create_df, collect_rows

ITEM_SCHEMA = "item_id long, text string"
# Synthetic benchmark question.
QUESTION = "Which Straße in the old town leads from the école past the harbour to the northern gate?"


def max_match_count(doc: list[str], item: list[str]) -> int:
    max_count = 0
    for offset in range(-len(item), len(doc)):
        matches = [
            0 <= offset + pos < len(doc) and doc[offset + pos] == word
            for pos, word in enumerate(item)
        ]
        max_count = max(
            max_count,
            *(sum(matches[start : start + WINDOW]) for start in range(len(item))),
        )
    return max_count


def test_masks_tolerate_any_three_substitutions():
    mask_positions = [
        {start + pos for pos, bit in enumerate(mask) if bit == "1"}
        for mask in MASKS
        for start in range(WINDOW - len(mask) + 1)
    ]
    for substituted in combinations(range(WINDOW), WINDOW - MIN_AGREEING):
        assert any(positions.isdisjoint(substituted) for positions in mask_positions)


@pytest.mark.parametrize("bitmap_bits", [6, 26])
def test_overlaps_match_brute_force_even_with_saturated_bitmap(spark, bitmap_bits):
    rng = random.Random(0)
    items = [generate_words(rng, n_words, 60) for n_words in (8, 9, 10, 12, 13, 14, 25)]
    docs = []
    for _ in range(250):
        passage = rng.choice(items)[rng.choice([0, 0, 2]) :]
        substitution_rate = rng.choice([0, 0.1, 0.25, 0.4])
        prefix, suffix = (
            generate_words(rng, rng.choice([0, 1, 9]), 60) for _ in range(2)
        )
        docs.append(
            prefix
            + [
                "other" if rng.random() < substitution_rate else word
                for word in passage
            ]
            + suffix
        )
    match_counts = [
        (doc_id, item_id, max_match_count(doc, item))
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
    ]
    expected = [
        (doc_id, item_id, n)
        for doc_id, item_id, n in match_counts
        if n >= min(MIN_AGREEING, len(items[item_id]))
    ]
    assert 50 < len(expected) < 200
    benchmark = create_df(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    overlaps = find_benchmark_overlaps(
        create_docs_df(spark, list(map(" ".join, docs))),
        benchmark,
        bitmap_bits=bitmap_bits,
    )
    assert_rows_equal(overlaps.drop("first_word"), expected)


def test_query_flags_documents_containing_benchmark_items(spark):
    words_sql = r"' ' || trim(regexp_replace(replace(lower(text), 'ß', 'ss'), '[^\pL\pN]+', ' ', 'g')) || ' ' AS words"
    expected = query_sample(
        f"""SELECT doc_id, count(item_id) > 0, count(item_id), min(item_id)
        FROM (SELECT doc_id, {words_sql} FROM documents) d
        LEFT JOIN (SELECT item_id, {words_sql} FROM benchmark) b ON contains(d.words, b.words) GROUP BY doc_id"""
    )
    assert any(row[1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, SAMPLE_FOLDER), expected)


def test_handles_case_punctuation_short_items_and_very_long_texts(spark):
    items = [
        (7, QUESTION),
        (3, QUESTION),
        (4, "two words"),
        (5, None),
        (6, ""),
        (None, "a"),
        (8, "1 2 3 4 5 6 7"),
    ]
    texts = [
        "“" + QUESTION.upper().replace(" ", " — ") + "”",
        "filler " * 300_000 + QUESTION,
        "Two, words!",
    ]
    texts += [
        "just two words",
        "0 1 2 3 4 5 6 7 8",
        *QUESTION.split("école"),
        *EDGE_CASE_TEXTS,
    ]
    expected = [(0, 3, 0, 13), (1, 3, 300_000, 13), (2, 4, 0, 2)]
    expected += [(texts.index("two words"), 4, 0, 2), (texts.index("a"), None, 0, 1)]
    assert_rows_equal(
        find_benchmark_overlaps(
            create_docs_df(spark, texts), create_df(spark, items, ITEM_SCHEMA)
        ),
        expected,
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    clean_rows = [(2, "nothing", "x", 1), (2, "nothing", "x", 1), (3, None, None, None)]
    contaminated_rows = [
        (1, QUESTION, "x", 1),
        (1, QUESTION, "x", 1),
        (None, QUESTION, "x", 1),
    ]
    docs = create_df(
        spark,
        clean_rows + contaminated_rows,
        "doc_id long, text string, item_id string, seed int",
    )
    overlaps = find_benchmark_overlaps(
        docs, create_df(spark, [(9, QUESTION)], ITEM_SCHEMA)
    )
    assert_rows_equal(drop_contaminated(docs, overlaps), clean_rows)
    expected = [(doc_id, False, 0, None) for doc_id in (2, 2, 3)] + [
        (doc_id, True, 1, 9) for doc_id in (1, 1, None)
    ]
    assert_rows_equal(contamination_report(docs, overlaps), expected)


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, QUESTION)]), ([QUESTION], []), ([None], [(1, "")])]
)
def test_handles_empty_input(spark, texts, items):
    assert (
        collect_rows(
            find_benchmark_overlaps(
                create_docs_df(spark, texts), create_df(spark, items, ITEM_SCHEMA)
            )
        )
        == []
    )
