"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages
except the last preserve their input columns, regardless of name. Every stage handles empty DataFrames
and text of any length, and treats null text as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.llm import decontamination, queries, simhash, toxicity
from itinera.llm.line_dedup import dedup_lines
from itinera.llm.tables import read_table
from itinera.session import drop_materialized, materialize


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Rows are scored on text only."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates of earlier lines and recompute ``n_chars`` for the affected documents.

    All rows are retained, even if their text becomes empty. Duplicate rows get the same output text.
    """
    deduplicated = dedup_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("others"))
    )
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(
            F.size("removed_lines") > 0, F.length("text")
        ).otherwise(columns["n_chars"])
    return deduplicated.select(*[columns[name].alias(name) for name in docs.columns])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate group. Rows with a null ID are always retained.

    Documents with no words, including those emptied by the previous stage, form a single group.
    """
    return simhash.keep_group_representatives(
        docs, simhash.find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark passage from ``sf_dir``. Rows sharing an ID are kept or dropped together."""
    overlaps = decontamination.find_benchmark_overlaps(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, overlaps)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and a ``round_trip`` decoding check."""
    return queries.tokenise_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        drop_materialized(docs)
        docs = result
    return docs
