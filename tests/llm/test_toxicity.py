"""Tests for the toxicity classifier, including evaluation on held-out labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from itinera.llm import queries
from itinera.llm.logistic import fit_logistic, sigmoid
from itinera.llm.toxicity import ScaledNgrams, drop_toxic, fit_toxicity, with_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_words,
    create_docs_df,
    get_executed_plan,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    run_sql,
    sample_folder,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic token that is the only toxicity signal in the generated documents.
TOXIC_WORD = "grobnak"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        " ".join(generate_words(rng, 30, 500) + [TOXIC_WORD] * (doc_id % 5 == 0))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (400, 0),
        (999, 1),
    ]
    docs_df = create_docs_df(spark, [*texts, None])
    return fit_toxicity(
        docs_df.union(docs_df),
        create_df(spark, labels, LABEL_SCHEMA),
        max_per_class=100,
    )


def test_held_out_precision_and_recall_meet_thresholds(spark):
    folder = sample_folder("sf0.1")
    labels = dict(collect_rows(run_sql(folder, "SELECT doc_id, toxic FROM labels")))
    rows = collect_rows(queries.toxicity_scores(spark, folder))
    assert (
        len(rows)
        == collect_rows(run_sql(folder, "SELECT count(*) FROM documents"))[0][0]
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in rows
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((0, 1)))


def test_scores_ignore_held_out_labels_and_extra_columns(spark, tmp_path):
    folder = sample_folder("sf0.001")
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    texts_only = pq.read_table(
        f"{folder}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(texts_only, tmp_path / "documents.parquet")
    assert_rows_equal(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, folder),
    )


def test_edge_cases_score_clean_and_toxic_suffix_of_long_text_is_detected(spark, model):
    filler = " ".join(generate_words(random.Random(1), 150_000, 500))
    scored_df = with_toxicity(
        create_docs_df(
            spark,
            [*EDGE_CASE_TEXTS, filler, filler + f" {TOXIC_WORD.upper()}" * 10_000],
        ),
        model,
    )
    *clean_scores, toxic_score = [
        score for _, score in sorted(collect_rows(scored_df.select("doc_id", "score")))
    ]
    assert clean_scores[0] == clean_scores[1] and max(clean_scores) < 0.5 <= toxic_score
    assert "Exchange" not in get_executed_plan(scored_df)


def test_batch_scores_match_individual_scores(model):
    texts = ["grob", "nak", "", TOXIC_WORD, "w1"]
    assert model.scores(pa.array(texts)).tolist() == [
        model.scores(pa.array([text]))[0] for text in texts
    ]


def test_filter_preserves_duplicates_null_ids_and_conflicting_columns(spark, model):
    clean_rows = [(None, "w1 w2", "high"), (None, "w1 w2", "high"), (2, None, None)]
    docs_df = create_df(
        spark,
        [*clean_rows, (3, f"w1 {TOXIC_WORD}", "low")],
        "doc_id long, text string, score string",
    )
    assert_rows_equal(drop_toxic(docs_df, model), clean_rows)


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(7, 1)]])
def test_model_without_toxic_examples_drops_no_rows(spark, labels):
    docs_df = create_docs_df(spark, ["some words", None])
    degenerate_model = fit_toxicity(docs_df, create_df(spark, labels, LABEL_SCHEMA))
    assert_rows_equal(drop_toxic(docs_df, degenerate_model), docs_df)
    assert (
        collect_rows(with_toxicity(create_docs_df(spark, []), degenerate_model)) == []
    )


def test_features_are_scaled_by_log_count_ratio():
    toxic_counts = np.array([9000, 1000, 5000])
    clean_counts = np.array([2000, 18000, 10000])
    ngrams = ScaledNgrams.most_telling(
        np.array([5, 6, 7]), toxic_counts, clean_counts, limit=2
    )
    assert ngrams.columns[7] == -1
    assert ngrams.ratios[ngrams.columns[[5, 6]]] == pytest.approx(
        [np.log(9), -np.log(9)], abs=0.01
    )


def test_logistic_regression_recovers_known_coefficients():
    features = np.random.default_rng(0).normal(size=(500, 3))
    coefficients, intercept = fit_logistic(
        features, sigmoid(features @ [2, -1, 0] + 0.5), np.ones(500), 1e-6
    )
    assert [*coefficients, intercept] == pytest.approx([2, -1, 0, 0.5], abs=1e-3)
