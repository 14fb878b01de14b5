"""Tests for SentencePiece encoding and round-trip decoding, checked against the reference library."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from itinera.llm import queries, viterbi
from itinera.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from itinera.llm.tables import tokenizer_path
from itinera.llm.tasks import WorkerCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_FOLDER,
    create_docs_df,
    get_executed_plan,
    query_sample,
)
from tests.support import assert_rows_equal, create_df, collect_rows

MODEL_PATH = tokenizer_path(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)


@pytest.fixture(scope="module")
def encoder() -> PieceEncoder:
    return PieceEncoder(Path(MODEL_PATH).read_bytes())


@pytest.fixture(scope="module")
def decoder() -> PieceDecoder:
    return PieceDecoder(Path(MODEL_PATH).read_bytes())


def build_unigram_model(
    scores: dict[str, float], symbols: tuple[str, ...] = ()
) -> bytes:
    """Build a synthetic unigram model without byte fallback, serialised in protobuf wire format."""
    pieces = [
        ("<unk>", 0.0, 2),
        ("<s>", 0.0, 3),
        ("</s>", 0.0, 3),
        *((symbol, 0.0, 4) for symbol in symbols),
    ]
    pieces += [(piece, score, 1) for piece, score in scores.items()]
    records = [
        bytes([0x0A, len(piece.encode())])
        + piece.encode()
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for piece, score, piece_type in pieces
    ]
    return b"".join(bytes([0x0A, len(record)]) + record for record in records)


def build_bpe_model(pieces: list[str], symbols: tuple[str, ...]) -> bytes:
    """Build a serialised model without byte fallback from pieces in merge order, with a BPE trainer spec."""
    return build_unigram_model(
        {piece: -rank for rank, piece in enumerate(pieces)}, symbols
    ) + bytes([0x12, 2, 0x18, 2])


def test_query_matches_reference_ids_and_round_trips_all_texts(spark):
    encoded = [
        (doc_id, REFERENCE_TOKENIZER.encode(text))
        for doc_id, text in query_sample("SELECT doc_id, text FROM documents")
    ]
    result = queries.document_pieces(spark, SAMPLE_FOLDER)
    assert_rows_equal(
        result, [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]
    )
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("by_chunks(") == 1
    )


def test_round_trips_edge_cases_and_very_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "many words " * 250_000, "ab" * 5000, None]
    result = decode_pieces(
        encode_pieces(create_docs_df(spark, texts), MODEL_PATH), MODEL_PATH
    )
    assert sorted(collect_rows(result)) == [
        (doc_id, text or "", REFERENCE_TOKENIZER.encode(text or ""))
        for doc_id, text in enumerate(texts)
    ]


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(st.one_of(st.text(), st.text(" ▁\rthein=-*;{}", max_size=80)), min_size=1)
)
def test_encoding_matches_reference_on_arbitrary_text(encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


def test_merges_match_reference_on_concatenated_pieces_and_whitespace_runs(
    encoder, monkeypatch
):
    monkeypatch.setattr(WorkerCache, "MAX_BYTES", 0)
    rng = random.Random(0)
    pieces = [
        REFERENCE_TOKENIZER.id_to_piece(piece_id)
        for piece_id in range(259, len(REFERENCE_TOKENIZER))
    ]
    texts = pieces + [
        "".join(rng.choices(pieces, k=3)).replace("▁", "") for _ in range(20_000)
    ]
    texts += [
        f"a{char * length}{suffix}"
        for char in " -*.\r"
        for length in range(70)
        for suffix in ("", "the", "{\r")
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


@pytest.mark.parametrize(
    ("stride", "overlap", "length"), [(1680, 64, 30_000), (7, 1, 300), (48, 20, 900)]
)
def test_windowed_encoding_matches_reference_on_unsplittable_text(
    encoder, monkeypatch, stride, overlap, length
):
    monkeypatch.setattr(viterbi, "_STRIDE", stride)
    monkeypatch.setattr(viterbi, "_OVERLAP", overlap)
    rng = random.Random(length)
    texts = [
        (pattern * length)[: length + n]
        for n, pattern in enumerate(["a", " ", "=", "the", "information"])
    ]
    texts += [
        "".join(rng.choices(alphabet, k=length + 9 * len(alphabet)))
        for alphabet in ("acgt", "--=", "eintr")
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


def test_unigram_model_selects_most_likely_segmentation():
    rng = random.Random(1)
    words = ["".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60)]
    pieces = ["▁", "a", "b", "c", "ax", *words, *(f"▁{word}" for word in words[:20])]
    model = build_unigram_model(
        {piece: -rng.randrange(1024, 9000) / 1024 for piece in pieces}
    )
    texts = [
        "".join(rng.choices("aaabbbccc xy", k=rng.randrange(40))) for _ in range(2000)
    ]
    reference = SentencePieceProcessor(model_proto=model)
    ids = PieceEncoder(model).encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert PieceDecoder(model).decode(ids).to_pylist() == reference.decode(
        ids.to_pylist()
    )


def test_user_defined_symbols_are_not_split_and_use_longest_match():
    rng = random.Random(3)
    symbols = ("<a>", "<a>b", "bca", "[*]", "▁▁", "c<")
    model = build_bpe_model(
        ["ab", "▁a", "bc", "abc", "▁ab", "aa", "▁", "a", "b", "c", "<"], symbols
    )
    texts = [
        "".join(rng.choices([*"aabbc <>", *symbols], k=rng.randrange(25)))
        for _ in range(2000)
    ]
    reference = SentencePieceProcessor(model_proto=model)
    ids = PieceEncoder(model).encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert set(map(reference.piece_to_id, symbols)) <= set(ids.flatten().to_pylist())


def test_decoding_matches_reference_on_control_ids_and_invalid_utf8(decoder):
    rng = random.Random(2)
    rows = [
        rng.choices([0, 1, 2, 35, 198, 229, 133, 172, 259, 272, 28706], k=n % 7)
        for n in range(1, 400)
    ]
    rows = [row for row in rows if not {1, 2} & set(row[1:-1])]
    assert decoder.decode(
        pa.array(rows, pa.list_(pa.int32()))
    ).to_pylist() == REFERENCE_TOKENIZER.decode(rows)


def test_decodes_null_and_out_of_range_ids(spark):
    token_ids_df = create_df(
        spark, [(None,), ([],), ([272, None, -1, 10**6],)], "token_ids array<int>"
    )
    assert_rows_equal(
        decode_pieces(token_ids_df, MODEL_PATH).select("text"),
        [("",), ("",), (REFERENCE_TOKENIZER.decode([272, 0, 0, 0]),)],
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [(None, "the", "x", 1.5), (None, "the", "x", 1.5), (3, "a▁b", None, None)]
    docs = create_df(
        spark, rows, "doc_id long, text string, token_ids string, digest double"
    )
    assert encode_pieces(docs, MODEL_PATH).columns == docs.columns
    assert_rows_equal(
        queries.tokenise_documents(docs),
        [(None, [272], 1, True)] * 2
        + [(3, REFERENCE_TOKENIZER.encode("a b"), 2, False)],
    )


def test_handles_empty_input(spark):
    assert collect_rows(queries.tokenise_documents(create_docs_df(spark, []))) == []
