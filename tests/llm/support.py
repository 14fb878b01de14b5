"""Shared helpers for the corpus operator tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df, collect_rows, run_sql, sample_folder

SAMPLE_FOLDER = sample_folder("sf0.01")
DOC_SCHEMA = "doc_id long, text string"

# Synthetic texts covering edge cases in the handling of characters, whitespace and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "a",
    "two words",
    "  leading and trailing  ",
    "tabs\tand\r\nbreaks\x0b\x0c\n\n here \n",
    "It's they're we've I'm he'll she'd don't 'S 'tis ''s !'s x'",
    "ÉCOLE Straße İstanbul ǅ ΟΔΟΣ e\u0301",
    "東京タワー 한국어 🙂👩\u200d🚀 \U000e0041",
    "no\u00a0break\u2003wide \u0085next\x1cfile \u200bzero\ufeff",
    "nul\x00one\x01 \ufffd",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|endoftext|><|endoftext|>  <|endoftext|>'s <|endoftext",
    "1234567890 3.14 ½ ٣٤",
    " " * 45 + "x" + " " * 16,
    "=" * 300 + "a" * 301,
]


def create_docs_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its ``doc_id``."""
    return create_df(spark, list(enumerate(texts)), DOC_SCHEMA)


def query_sample(statement: str) -> list[tuple]:
    return collect_rows(run_sql(SAMPLE_FOLDER, statement))


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 1_000_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
