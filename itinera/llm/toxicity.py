"""Score toxicity with a linear classifier on character n-grams.

Each feature is scaled by its naive Bayes log-count ratio before a logistic regression is fitted
(Wang and Manning, 2012), so that discriminative n-grams are regularised less.
A feature is the square root of an n-gram's length-normalised frequency, so that incidental matches
do not inflate the score of a long text. Scoring uses the full text and needs no shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.llm.arrays import code_points, to_list_array
from itinera.llm.logistic import fit_logistic, sigmoid
from itinera.llm.tasks import broadcast_to_workers, text_chunks, make_text_udf
from itinera.session import drop_materialized, materialize, materialize_with_metrics

NGRAM_LENGTHS = (3, 4, 5)
THRESHOLD = 0.5
_BUCKET_BITS = 22
_N_BUCKETS = 1 << _BUCKET_BITS
# Rates are per thousand characters. Padding the length bounds the weight of a single match in a very short text.
_RATE_UNIT, _PADDING = 1000, 150
_PSEUDO_COUNT = 2
# Base feature count. One feature is added per toxic example; more would overfit.
_MIN_FEATURES = 512


def _ngram_counts(
    texts: pa.Array, column_map: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, hash bucket and rate of each distinct n-gram per text, normalising case and whitespace.

    If given, ``column_map`` maps buckets to feature columns; buckets mapped to -1 are dropped.
    """
    chars, offsets = code_points(
        [f" {' '.join(text.lower().split())} " for text in texts.to_pylist()]
    )
    lengths = np.diff(offsets)
    char_to_row = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    hashes = np.zeros(len(chars), np.uint32)
    key_arrays = []
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        last_chars = chars[length - 1 :]
        hashes = (hashes[: len(last_chars)] ^ last_chars) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        if length in NGRAM_LENGTHS:
            buckets = (hashes * np.uint32(0x85EBCA6B)) >> (32 - _BUCKET_BITS)
            buckets = buckets if column_map is None else column_map.take(buckets)
            starts = np.flatnonzero(
                (buckets >= 0)
                & (char_to_row[: len(last_chars)] == char_to_row[length - 1 :])
            )
            key_arrays.append(
                char_to_row[starts].astype(np.int64) << _BUCKET_BITS | buckets[starts]
            )
    keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
    rows = keys >> _BUCKET_BITS
    return (
        rows,
        keys & (_N_BUCKETS - 1),
        counts * _RATE_UNIT / (lengths[rows] + _PADDING),
    )


@dataclass(frozen=True)
class ScaledNgrams:
    """Selected n-gram features: each hash bucket's column index (-1 if unused) and each column's log-count ratio."""

    columns: np.ndarray
    ratios: np.ndarray

    @classmethod
    def most_telling(
        cls, buckets: np.ndarray, toxic: np.ndarray, clean: np.ndarray, limit: int
    ) -> "ScaledNgrams":
        """Select the ``limit`` most discriminative buckets by a G-test on their toxic and clean document counts."""
        toxic_prior = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
        classes = ((toxic, toxic_prior), (clean, 1 - toxic_prior))
        g_scores = sum(
            n * np.log(np.maximum(n, 1) / ((toxic + clean) * prior))
            for n, prior in classes
        )
        toxic_rate, clean_rate = (n / prior + _PSEUDO_COUNT for n, prior in classes)
        selected = np.lexsort((buckets, -g_scores))[:limit]
        columns = np.full(_N_BUCKETS, -1, np.min_scalar_type(-limit))
        columns[buckets[selected]] = np.arange(len(selected))
        return cls(columns, np.log(toxic_rate / clean_rate)[selected])

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in coordinate (COO) format: rows, columns and values."""
        rows, columns, rates = _ngram_counts(texts, self.columns)
        return rows, columns, np.sqrt(rates) * self.ratios[columns]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Its size is bounded regardless of the number of labels or documents."""

    ngrams: ScaledNgrams
    coefficients: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, assuming equal class priors."""
        rows, columns, values = self.ngrams.features(texts)
        return sigmoid(
            np.bincount(rows, values * self.coefficients[columns], len(texts))
            + self.intercept
        )


def _count_texts_per_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, _N_BUCKETS), np.int32)
    for batch in batches:
        labels = batch["label"].to_numpy()
        for row_slice, texts in text_chunks(batch["text"]):
            rows, buckets, _ = _ngram_counts(texts)
            np.add.at(
                counts.ravel(),
                labels[row_slice][rows] * _N_BUCKETS + buckets,
                np.int32(1),
            )
    non_empty = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "bucket": non_empty,
            "toxic": counts[1, non_empty],
            "clean": counts[0, non_empty],
        }
    )


def _feature_matrix(
    examples: DataFrame, ngrams: ScaledNgrams
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the examples' feature matrix and labels, ordered by id. The texts stay on the executors."""
    get_ngrams = broadcast_to_workers(examples.sparkSession, ngrams)

    def extract_sparse_features(texts: pa.Array) -> pa.Array:
        rows, columns, values = get_ngrams().features(texts)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        fields = [
            to_list_array(columns.astype(np.int32), offsets),
            to_list_array(values.astype(np.float32), offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["columns", "values"])

    features_udf = make_text_udf(
        extract_sparse_features, "columns array<int>, values array<float>"
    )
    table = (
        examples.select("id", "label", features_udf("text").alias("row"))
        .select("id", "label", "row.*")
        .toArrow()
    )
    order = np.argsort(table["id"].to_numpy())
    matrix = np.zeros((len(table), len(ngrams.ratios)), np.float32)
    for row, columns, values in zip(
        np.argsort(order), table["columns"], table["values"], strict=True
    ):
        matrix[row, columns.values.to_numpy()] = values.values.to_numpy()
    return matrix, table["label"].to_numpy()[order]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_per_class: int = 8000,
    max_features: int = 2048,
    penalty: float = 10.0,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a classifier on the texts that ``labels`` marks as toxic (1) or clean (0).

    At most ``max_per_class`` labels per class are sampled by id hash, so the training matrix has at most
    twice that many rows and ``max_features`` columns, regardless of text length. Class weights are
    balanced so that the clean majority does not outweigh rare toxic texts.

    Null labels and ids are ignored, an id with conflicting labels is toxic, and an id with several texts
    is deduplicated to the text that sorts first. With no training examples, every text scores 0.25.
    """
    valid_labels = labels.select(
        F.col(key).alias("id"), F.col(label).cast("int").alias("label")
    ).dropna()
    valid_labels = materialize(
        valid_labels.groupBy("id").agg(F.max("label").alias("label"))
    )
    labels_by_class = (
        valid_labels.filter(F.col("label") == value).orderBy(F.xxhash64("id"), "id")
        for value in (0, 1)
    )
    sampled_labels = reduce(
        DataFrame.union, (df.limit(max_per_class) for df in labels_by_class)
    )
    labelled = docs.select(
        F.col(key).alias("id"), F.col(text).cast("string").alias("text")
    )
    labelled = labelled.join(F.broadcast(sampled_labels), "id")
    examples = labelled.groupBy("id", "label").agg(F.min("text").alias("text"))
    examples, metrics = materialize_with_metrics(
        examples, n_toxic=F.count_if(F.col("label") == 1)
    )

    counts = examples.mapInArrow(
        _count_texts_per_bucket, "bucket long, toxic int, clean int"
    )
    counts = counts.groupBy("bucket").sum("toxic", "clean").toArrow()
    n_features = min(max_features, _MIN_FEATURES + metrics["n_toxic"])
    ngrams = ScaledNgrams.most_telling(
        *(column.to_numpy() for column in counts.columns), n_features
    )
    matrix, targets = _feature_matrix(examples, ngrams)
    drop_materialized(valid_labels, examples)
    if not len(targets):
        return ToxicityModel(ngrams, np.zeros(0), -np.log(3))
    class_sizes = np.bincount(targets)[targets]
    return ToxicityModel(
        ngrams, *fit_logistic(matrix, targets, class_sizes.max() / class_sizes, penalty)
    )


def _make_score_udf(docs: DataFrame, model: ToxicityModel) -> Callable[[str], Column]:
    get_model = broadcast_to_workers(docs.sparkSession, model)
    return make_text_udf(lambda texts: get_model().scores(texts), "double")


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``score``, from 0 to 1. It depends only on the text; nulls are scored as empty strings."""
    return docs.withColumn("score", _make_score_udf(docs, model)(text))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving all columns unchanged."""
    return docs.filter(_make_score_udf(docs, model)(text) < threshold)
