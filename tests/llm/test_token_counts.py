"""Tests for token counting, checked against the reference tokenizer libraries."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from itinera.llm import queries
from itinera.llm.pre_tokens import load_splitter
from itinera.llm.tables import tokenizer_path
from itinera.llm.token_counts import TokenCountTable, TokenCounter, with_token_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_FOLDER,
    create_docs_df,
    get_executed_plan,
    query_sample,
)
from tests.support import assert_rows_equal, create_df, collect_rows

BYTE_LEVEL_TOKENIZER_PATH = tokenizer_path(queries.COUNTING_TOKENIZER)
TOKENIZER_FILES = [queries.COUNTING_TOKENIZER, "word_bpe_49k.json", queries.PIECE_MODEL]
# U+A7CE is a letter only in the latest versions of Unicode.
FRAGMENTS = [
    *"  \n\t''stdm1.é▁東\u00a0\u0301\ua7ce",
    "re",
    "ve",
    "ll",
    "the",
    "<|endoftext|>",
    "<|",
]


def reference_token_counts(path: str, texts: list[str | None]) -> list[int]:
    texts = [text or "" for text in texts]
    if path.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    return list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )


def generate_random_texts() -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)]


def test_query_matches_reference_counts_without_shuffle(spark):
    rows = query_sample("SELECT doc_id, text FROM documents")
    counts = reference_token_counts(
        BYTE_LEVEL_TOKENIZER_PATH, [text for _, text in rows]
    )
    result = queries.token_counts(spark, SAMPLE_FOLDER)
    assert_rows_equal(
        result,
        [
            (doc_id, len(text.encode()), n, n > 1024)
            for (doc_id, text), n in zip(rows, counts)
        ],
    )
    assert "Exchange" not in get_executed_plan(result)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_reference_on_edge_cases_and_very_long_texts(spark, name):
    path = tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(),
        "many words " * 110_000,
        "xq" * 20_000,
    ]
    result = with_token_counts(create_docs_df(spark, texts), path, table_entries=50)
    assert sorted(collect_rows(result.select("doc_id", "n_tokens"))) == list(
        enumerate(reference_token_counts(path, texts))
    )


def test_byte_level_pre_tokens_match_reference():
    texts = [text for text in generate_random_texts() if "endoftext" not in text]
    pre_tokenize = Tokenizer.from_file(
        BYTE_LEVEL_TOKENIZER_PATH
    ).pre_tokenizer.pre_tokenize_str
    joined = "".join(texts)
    spans = load_splitter(
        BYTE_LEVEL_TOKENIZER_PATH, Path(BYTE_LEVEL_TOKENIZER_PATH).read_bytes()
    ).spans(texts)
    assert [joined[start:end] for start, end in zip(*spans)] == [
        text[start:end] for text in texts for _, (start, end) in pre_tokenize(text)
    ]


def test_encodes_only_pre_tokens_missing_from_both_cache_tiers(monkeypatch):
    splitter = load_splitter(
        BYTE_LEVEL_TOKENIZER_PATH, Path(BYTE_LEVEL_TOKENIZER_PATH).read_bytes()
    )
    encoded = []
    counter = TokenCounter(
        splitter, pa.array([" tea tea tea pot pot lid"]), n_entries=1
    )
    monkeypatch.setattr(splitter, "count", lambda text: encoded.append(text) or 1)
    assert [
        counter.count(pa.array([" tea pot tea pot"])).tolist() for _ in range(2)
    ] == [[4], [4]]
    assert encoded == [" pot"]


def test_table_lookup_handles_slot_collisions():
    hashes = np.array([(n << 20) + n % 3 - 1 for n in range(1, 200)], np.uint64)
    table = TokenCountTable(hashes[:100], np.arange(1, 101))
    assert table.lookup(hashes).tolist() == [*range(1, 101), *[0] * 99]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [(None, "a b", "x"), (None, "a b", "x"), (1, None, None)]
    docs = create_df(spark, rows, "doc_id long, text string, n_tokens string")
    assert_rows_equal(
        with_token_counts(docs, BYTE_LEVEL_TOKENIZER_PATH),
        [(None, "a b", 2), (None, "a b", 2), (1, None, 0)],
    )


@pytest.mark.parametrize("texts", [[], [None], [""]])
@pytest.mark.parametrize("name", [TOKENIZER_FILES[0], TOKENIZER_FILES[2]])
def test_handles_input_without_text(spark, name, texts):
    assert collect_rows(
        with_token_counts(create_docs_df(spark, texts), tokenizer_path(name))
    ) == [(0, text, 0) for text in texts]


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="json"):
        with_token_counts(
            create_docs_df(spark, ["a"]), tokenizer_path("byte_bpe_50k.tiktoken")
        )
