"""Encode texts as SentencePiece token ids and decode them, without a shuffle.

The SentencePiece library loads the model and normalises the texts. They are then split into words
wherever no piece spans two adjacent characters. Distinct words missing from the worker's cache are
batched by length and segmented by ``viterbi``. The resulting ids match the library's.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from itinera.llm.arrays import (
    to_binary_array,
    bounded_slices,
    to_byte_buffer,
    code_points,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from itinera.llm.tables import read_tokenizer_file
from itinera.llm.tasks import WorkerCache, broadcast_to_workers, make_text_udf
from itinera.llm.viterbi import Lattice, MergeLattice

# Use large chunks so that many words of the same length can be batched together.
_CHUNK_BYTES = 1 << 20
_CODE_POINTS_PER_BATCH = 1 << 16
_IDS_PER_BATCH = 1 << 18
_PAIR_BITS = 20
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)
# A model file starts with one protobuf record per piece: tag and length first and, for a user-defined symbol, its type last.
_RECORD_START = re.compile(rb"\x0a([\x80-\xff]*[\x00-\x7f])")
_USER_DEFINED = b"\x18\x04"


def _hash_bigrams(codepoints: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent code points."""
    return (
        (codepoints[:-1] * np.uint32(0x9E3779B1) + codepoints[1:])
        * np.uint32(0x85EBCA6B)
    ) >> (32 - _PAIR_BITS)


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which other model types do not support."""
    try:
        return bool(model.nbest_encode_as_ids("a", 1))
    except RuntimeError:
        return False


def _user_defined_ids(model_file: bytes, vocab_size: int) -> Iterator[int]:
    """Parse the ids of user-defined symbols from the model file, since the library has no check for this piece type."""
    end = 0
    for piece_id in range(vocab_size):
        record = _RECORD_START.match(model_file, end)
        end = record.end() + sum(
            (byte & 0x7F) << 7 * position for position, byte in enumerate(record[1])
        )
        if model_file.endswith(_USER_DEFINED, 0, end):
            yield piece_id


class PieceEncoder:
    """Encoder for unigram and BPE SentencePiece models.

    For BPE, user-defined symbols are extracted first by leftmost-longest match and are never merged.
    For unigram, they are treated as ordinary pieces, without the small score bonus the library gives them.
    """

    def __init__(self, model_file: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(n): n
            for n in range(len(model))
            if not any(check(n) for check in special_checks)
        }
        symbols = (
            []
            if _is_unigram(model)
            else [*map(model.id_to_piece, _user_defined_ids(model_file, len(model)))]
        )
        self._symbol_ids = {
            symbol.encode("utf-32-le"): np.int32(vocab.pop(symbol)).tobytes()
            for symbol in symbols
        }
        self._symbols = re.compile(
            "|".join(map(re.escape, sorted(symbols, key=len, reverse=True)))
        )
        scores = {piece: model.get_score(piece_id) for piece, piece_id in vocab.items()}
        self._lattice = (Lattice if _is_unigram(model) else MergeLattice)(
            vocab, scores, len(model), model.unk_id()
        )
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._has_bytes = model.is_byte(int(self._byte_ids[0]))
        self._spanned = np.zeros(1 << _PAIR_BITS, bool)
        self._spanned[
            _hash_bigrams(
                code_points([a + b for piece in vocab for a, b in pairwise(piece)])[0]
            )[::2]
        ] = True
        self._cache = WorkerCache()

    def _segment_alike(self, words: np.ndarray) -> list[bytes]:
        """Return the packed token ids for each row of code points, using byte fallback for unknown characters."""
        paths = self._lattice.best_paths(words)
        n_ids = (paths >= 0).astype(np.int64)
        is_unknown = paths == self._lattice.unknown
        n_ids[is_unknown] += np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, words[is_unknown], "right"
        )
        ids = np.repeat(paths.ravel(), n_ids.ravel())
        fallback_bytes = words[is_unknown].tobytes().decode("utf-32-le").encode()
        ids[ids == self._lattice.unknown] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return to_binary_array(ids, lengths_to_offsets(n_ids.sum(axis=1))).to_numpy(
            zero_copy_only=False
        )

    def _segment(self, words: list[bytes]) -> list[bytes]:
        """Return the packed token ids for each UTF-32 encoded word."""
        codepoints = np.frombuffer(b"".join(words), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64) // codepoints.itemsize
        starts = lengths_to_offsets(lengths)
        packed_ids = np.empty(len(words), object)
        for length in np.unique(lengths):
            bucket = np.flatnonzero(lengths == length)
            for batch in bounded_slices(
                lengths[bucket], max(_CODE_POINTS_PER_BATCH, 16 * length)
            ):
                packed_ids[bucket[batch]] = self._segment_alike(
                    codepoints[starts[bucket[batch], None] + np.arange(length)]
                )
        return list(map(self._symbol_ids.get, words, packed_ids))

    def _borders(
        self, texts: list[str], codepoints: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return each word's start offset, plus the final end offset. A user-defined symbol counts as one word."""
        is_boundary = np.ones(len(codepoints) + 1, bool)
        is_boundary[1:-1] = ~self._spanned.take(_hash_bigrams(codepoints))
        is_boundary[text_offsets] = True
        if self._symbol_ids:
            for text, offset in zip(texts, text_offsets):
                for match in self._symbols.finditer(text):
                    start = offset + match.start()
                    end = offset + match.end()
                    is_boundary[start:end] = False
                    is_boundary[[start, end]] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        normalised = [self._model.normalize(text) for text in texts.to_pylist()]
        codepoints, text_offsets = code_points(normalised)
        boundaries = self._borders(normalised, codepoints, text_offsets)
        words = to_binary_array(codepoints, boundaries).dictionary_encode()
        packed_ids = self._cache.get(
            words.dictionary.to_numpy(zero_copy_only=False).tolist(), self._segment
        )
        distinct_word_tokens = np.frombuffer(b"".join(packed_ids), np.int32)
        word_indices = words.indices.to_numpy()
        n_ids = (
            np.fromiter(map(len, packed_ids), np.int64) // distinct_word_tokens.itemsize
        )
        ids = distinct_word_tokens[
            concat_ranges(lengths_to_offsets(n_ids)[word_indices], n_ids[word_indices])
        ]
        offsets = lengths_to_offsets(n_ids[word_indices])[
            np.searchsorted(boundaries, text_offsets)
        ]
        return (
            to_list_array(ids, offsets)
            if self._has_bytes
            else self._fuse_unknowns(ids, offsets)
        )

    def _fuse_unknowns(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Collapse consecutive unknown ids into one, for models without byte fallback."""
        is_unknown = ids == self._lattice.unknown
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = ~(is_unknown[1:] & is_unknown[:-1])
        keep_mask[offsets] = True
        return to_list_array(
            ids[keep_mask[:-1]], lengths_to_offsets(keep_mask[:-1])[offsets]
        )


class PieceDecoder:
    """Decoder that concatenates the surface bytes of each token id."""

    def __init__(self, model_file: bytes):
        model = SentencePieceProcessor(model_proto=model_file)

        def get_surface(piece_id: int, is_first: bool) -> bytes:
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                return bytes([int(piece.strip("<>"), 16)])
            decode_standalone = (
                is_first or model.is_control(piece_id) or model.is_unknown(piece_id)
            )
            return (
                model.decode([piece_id])
                if decode_standalone
                else piece.replace("▁", " ")
            ).encode()

        # The second half holds each piece's start-of-text form, without the dummy prefix space.
        self._surfaces = pa.array(
            [
                get_surface(n, is_first)
                for is_first in (False, True)
                for n in range(len(model))
            ]
        )
        self._is_control = np.array([model.is_control(n) for n in range(len(model))])
        self._unknown = model.unk_id()

    def _decode(self, id_lists: pa.Array, lengths: np.ndarray) -> pa.Array:
        vocab_size = len(self._is_control)
        offsets = lengths_to_offsets(lengths)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        non_control_positions = np.flatnonzero(
            np.append(~self._is_control.take(ids), True)
        )
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += vocab_size
        data, byte_offsets = to_byte_buffer(self._surfaces.take(ids))
        text_bytes = to_binary_array(data, byte_offsets[offsets])
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in text_bytes.to_pylist()
            )
            return pa.array(
                [
                    re.sub("[\udc80-\udcff]", "\N{REPLACEMENT CHARACTER}", text)
                    for text in escaped
                ]
            )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        batches = bounded_slices(lengths, _IDS_PER_BATCH)
        return pa.concat_arrays(
            [self._decode(id_lists[batch], lengths[batch]) for batch in batches]
        )


@lru_cache(4)
def _load_codec(codec: type, model_file: bytes):
    return codec(model_file)


def encode_pieces(
    docs: DataFrame, model_path: str, text: str = "text", output: str = "token_ids"
) -> DataFrame:
    """Add or replace a column with the token ids of each full text, without BOS or EOS tokens.

    ``model_path`` points to a SentencePiece model file. Null and empty texts have no ids. Rows are encoded
    independently, so duplicate rows get the same ids and other columns do not affect the result.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_to_workers(
        spark, _load_codec(PieceEncoder, read_tokenizer_file(spark, model_path))
    )
    encode_udf = make_text_udf(
        lambda texts: get_encoder().encode(texts), "array<int>", _CHUNK_BYTES
    )
    return docs.withColumn(output, encode_udf(text))


def decode_pieces(
    df: DataFrame, model_path: str, ids: str = "token_ids", output: str = "text"
) -> DataFrame:
    """Add or replace a column with the decoded text of each list of token ids.

    A null list decodes to an empty string. Control ids are skipped, null and out-of-vocabulary ids decode
    to the unknown piece, and each invalid UTF-8 byte becomes U+FFFD. Decoding restores the input as
    normalised by the model; every model treats U+2581 as a space.
    """
    spark = df.sparkSession
    get_decoder = broadcast_to_workers(
        spark, _load_codec(PieceDecoder, read_tokenizer_file(spark, model_path))
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        return get_decoder().decode(id_lists)

    return df.withColumn(output, F.arrow_udf(decode, "string")(ids))


def encode_and_verify(
    docs: DataFrame, model_path: str, text: str = "text"
) -> DataFrame:
    """Add or replace ``token_ids`` and ``round_trip`` (whether decoding reproduces the text), treating null as empty.

    Encoding and decoding run on one chunk of texts at a time, so the decoded texts never leave the task.
    """
    spark = docs.sparkSession
    model_file = read_tokenizer_file(docs.sparkSession, model_path)
    get_codecs = broadcast_to_workers(
        spark,
        (_load_codec(PieceEncoder, model_file), _load_codec(PieceDecoder, model_file)),
    )

    def verify_round_trip(texts: pa.Array) -> pa.Array:
        encoder, decoder = get_codecs()
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(decoder.decode(ids), texts)], ["token_ids", "round_trip"]
        )

    verified = make_text_udf(
        verify_round_trip, "token_ids array<int>, round_trip boolean", _CHUNK_BYTES
    )(text)
    return docs.withColumns(
        {name: verified[name] for name in ("token_ids", "round_trip")}
    )
