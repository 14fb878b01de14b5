"""Queries that run the corpus operators with production settings over a folder of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.functions.evaluation import evaluate_once
from itinera.llm import chat, decontamination, pii, simhash, toxicity
from itinera.llm.line_dedup import dedup_lines
from itinera.llm.pii_labelers import PII_KINDS
from itinera.llm.sentence_pieces import encode_and_verify
from itinera.llm.tables import read_table, tokenizer_path
from itinera.llm.token_counts import with_token_counts
from itinera.llm.top_k import quantise, top_k_by_inner_product
from itinera.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    index_rules,
    with_url_verdicts,
)

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the folder's labels, holding out a fifth for evaluation."""
    train_labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(read_table(spark, folder, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = toxicity.with_toxicity(
        read_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def tokenise_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ids, token count and whether decoding reproduces its text."""
    encoded = encode_and_verify(
        docs.select("doc_id", "text"), tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return encoded.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "round_trip",
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents as SentencePiece ids and verify the round trip."""
    return tokenise_documents(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and how many benchmark items it overlaps."""
    docs = read_table(spark, folder, "documents")
    overlaps = decontamination.find_benchmark_overlaps(
        docs, read_table(spark, folder, "benchmark")
    )
    return decontamination.contamination_report(docs, overlaps)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's span counts and digest for the base PII kinds, plus all its spans as a string."""

    def serialise_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    def count_spans(kind_name: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind_name))
            .cast("long")
            .alias(f"n_{kind_name}")
        )

    docs_with_spans = pii.with_pii_spans(read_table(spark, folder, "documents"))
    return docs_with_spans.select("doc_id", evaluate_once(F.col("spans"))).select(
        "doc_id",
        *[count_spans(kind.name) for kind in PII_KINDS if kind.base],
        F.sha2(
            serialise_spans(F.filter("spans", lambda span: span["base"])), 256
        ).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
    )


def conversation_digests(df: DataFrame) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role`` and ``text`` rows as conversations, then parse them back and hash them.

    A digest needs its entire input in one value, so conversations are not split into segments here.
    """
    turns = df.withColumn(
        "parts", F.array(chat.content_part("text", text=F.col("text")))
    )
    formatted = chat.format_conversations(turns, turns_per_segment=None)
    parsed_cols = evaluate_once(
        chat.parse_turns(F.col("formatted")).alias("turns"),
        chat.extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias(
            "trained"
        ),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return formatted.select("conv_id", parsed_cols).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, returning each document's text and removed line count."""
    deduplicated = dedup_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "text", "n_lines", F.size("removed_lines").alias("n_removed")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, quantised to steps of 1/1024."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantise("embedding", 1024).alias("vector")
    )
    return top_k_by_inner_product(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, matching rule and allow/block verdict."""
    rules = index_rules(spark.createDataFrame(URL_RULES, RULE_SCHEMA))
    pages_with_verdicts = with_url_verdicts(read_table(spark, folder, "pages"), rules)
    return pages_with_verdicts.select("page_id", "host", "path", "rule", "verdict")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs_with_counts = with_token_counts(
        read_table(spark, folder, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return docs_with_counts.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )
