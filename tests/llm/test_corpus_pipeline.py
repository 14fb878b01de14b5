"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from itinera.session import materialize
from tests.llm.support import SAMPLE_FOLDER, generate_words, query_sample
from tests.support import create_df, collect_rows, sample_folder

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline_stages(spark, docs) -> list[list[tuple]]:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = materialize(stage(spark, docs, SAMPLE_FOLDER))
        assert (
            docs.dtypes == input_df.dtypes or stage is corpus_pipeline.encode_documents
        )
        results.append(collect_rows(docs))
    return results


def test_each_stage_removes_only_targeted_content(spark):
    rng = random.Random(0)
    first, second, third = (" ".join(generate_words(rng, 60)) for _ in range(3))
    long_text = generate_words(rng, 100_000)
    texts = {
        1: f"{first}\n{second}",
        # Synthetic text built from words labelled as toxic in the sample data.
        2: "the stupid worthless idiot is a pathetic moron and a loser",
        3: f"{third}\n{second} too",
        4: " ".join(long_text),
        5: " ".join(long_text[:50_000]) + "\n" + " ".join(long_text[50_000:]),
        6: "quoted: "
        + query_sample("SELECT text FROM benchmark ORDER BY item_id")[0][0],
        7: None,
        8: "",
        None: "no id",
    }
    rows = [
        (doc_id, text, None, "test", len(text or "")) for doc_id, text in texts.items()
    ]
    docs = create_df(spark, [*rows, rows[0]], DOCUMENT_SCHEMA)
    docs = docs.withColumns(
        {
            name: F.lit("mine")
            for name in ("score", "n_lines", "others", "fingerprint", "item_id")
        }
    )
    *filtered, encoded = run_pipeline_stages(spark, docs)
    assert [texts.keys() - {row[0] for row in rows} for rows in filtered] == [
        {2},
        {2},
        {2, 5, 8},
        {2, 5, 6, 8},
    ]
    assert {row[0]: row[1:] for row in filtered[-1]} == {
        doc_id: (text, None, "test", len(text or ""), *["mine"] * 5)
        for doc_id, text in [
            (1, texts[1]),
            (3, third),
            (4, texts[4]),
            (7, None),
            (None, "no id"),
        ]
    }
    assert len(encoded) == 5 and all(
        round_trip and n_tokens == len(ids) for _, ids, n_tokens, round_trip in encoded
    )


def test_every_stage_handles_empty_input(spark):
    assert run_pipeline_stages(spark, create_df(spark, [], DOCUMENT_SCHEMA)) == [
        []
    ] * len(corpus_pipeline.STAGES)


def test_pipeline_retains_most_sample_documents(spark):
    folder = sample_folder("sf0.001")
    doc_ids = [
        doc_id
        for doc_id, _, _, round_trip in collect_rows(corpus_pipeline.run(spark, folder))
        if round_trip
    ]
    assert len(set(doc_ids)) == len(doc_ids)
    assert len(doc_ids) / spark.read.parquet(
        f"{folder}/documents.parquet"
    ).count() == pytest.approx(0.8, abs=0.1)
