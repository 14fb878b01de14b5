"""Split texts into pre-tokens: the substrings that a tokenizer encodes independently."""

import json
import re

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from itinera.llm.arrays import SPACE, code_points, run_starts

_UNSEEN, _LETTER, _DIGIT, _SYMBOL, _BLANK = range(5)
# English contraction suffixes that byte-level tokenizers keep attached to their apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SPACE_MARK = ord("▁")
_VALIDATION_TEXT = " It's  2024,\n\n the café's   (new) menu: \t tea ▁ & 東京 cake… "


class SpaceSplitter:
    """Pre-tokenizer for tokenizers whose tokens never cross the space after a word."""

    def __init__(self, tokenizer: Tokenizer | SentencePieceProcessor):
        self._tokenizer = tokenizer

    def count(self, text: str) -> int:
        """Count the tokens in a text using the underlying tokenizer."""
        if isinstance(self._tokenizer, Tokenizer):
            return len(self._tokenizer.encode(text, add_special_tokens=False))
        return len(self._tokenizer.encode(text))

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the pre-token starts and ends as code point offsets into the concatenated texts.

        The space at each split is excluded, since the tokenizer either drops it or prepends one to every text.
        """
        codepoints, offsets = code_points(texts)
        splits = codepoints == SPACE
        splits[1:] &= (codepoints[:-1] != SPACE) & (codepoints[:-1] != _SPACE_MARK)
        boundaries = np.unique(offsets)
        splits[boundaries[:-1]] = splits[boundaries[1:] - 1] = False
        splits = np.flatnonzero(splits)
        return np.sort(np.append(boundaries[:-1], splits + 1)), np.sort(
            np.append(boundaries[1:], splits)
        )


class ByteLevelSplitter(SpaceSplitter):
    """Byte-level pre-tokenizer: splits into letter, digit, symbol or whitespace runs, contractions and added tokens.

    Each character is classified on first use by probing the tokenizer itself, since regex
    engines support different Unicode versions.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._kinds = np.zeros(0x110000, np.uint8)
        added_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )

    def _kind(self, character: str) -> int:
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        probes = {"a": _LETTER, "1": _DIGIT, "!": _SYMBOL}
        return next(
            (
                kind
                for probe, kind in probes.items()
                if len(split(probe + character)) == 1
            ),
            _BLANK,
        )

    def _kinds_of(self, codepoints: np.ndarray) -> np.ndarray:
        kinds = self._kinds.take(codepoints)
        unseen = np.unique(codepoints[kinds == _UNSEEN])
        self._kinds[unseen] = [self._kind(chr(codepoint)) for codepoint in unseen]
        return self._kinds.take(codepoints) if len(unseen) else kinds

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        codepoints, offsets = code_points(texts)
        kinds = self._kinds_of(codepoints)
        added_token_spans = [
            (offset + match.start(), offset + match.end())
            for offset, text in zip(offsets, texts)
            for match in self._added.finditer(text)
        ]
        # Splitting rules never cross a text boundary or an added-token boundary.
        is_hard_boundary = np.zeros(len(codepoints) + 3, bool)
        is_hard_boundary[offsets] = is_hard_boundary[
            np.array(added_token_spans, np.int64)
        ] = True
        is_start = is_hard_boundary.copy()
        is_start[: len(codepoints)] |= run_starts(kinds)

        # Split off the last whitespace character before a word: a space prefixes the word, any other is its own pre-token.
        is_whitespace = kinds == _BLANK
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1]
            & ~is_whitespace[1:]
            & ~is_hard_boundary[1 : max(len(codepoints), 1)]
        )
        is_start[last_whitespace] = True
        is_start[last_whitespace + 1] = codepoints[last_whitespace] != SPACE

        apostrophes = np.flatnonzero(
            is_start[: len(codepoints)] & (codepoints == ord("'"))
        )
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for step, letter in enumerate(suffix, 1):
                positions = positions[~is_hard_boundary[positions + step]]
                positions = positions[codepoints[positions + step] == ord(letter)]
            is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True

        for start, end in added_token_spans:
            is_start[start + 1 : end] = False
        boundaries = np.flatnonzero(is_start)
        return boundaries[:-1], boundaries[1:]


def _splitter_from_json(content: bytes) -> SpaceSplitter:
    config = json.loads(content)
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer_config = {"use_regex": True} | (config["pre_tokenizer"] or {})
    is_byte_level = (
        pre_tokenizer_config.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
    )
    flags = ("lstrip", "rstrip", "single_word")
    matches_verbatim = not any(
        token[flag] for token in config["added_tokens"] for flag in flags
    )
    return (
        ByteLevelSplitter
        if is_byte_level and matches_verbatim and not config["normalizer"]
        else SpaceSplitter
    )(tokenizer)


def load_splitter(path: str, content: bytes) -> SpaceSplitter:
    """Load the splitter for a ``.json`` or ``.model`` file. Reject it if per-pre-token counts don't sum to the total."""
    if not path.endswith((".json", ".model")):
        raise ValueError(f"Expected a .json or .model tokenizer, not {path}.")
    is_json = path.endswith(".json")
    splitter = (
        _splitter_from_json(content)
        if is_json
        else SpaceSplitter(SentencePieceProcessor(model_proto=content))
    )
    pre_tokens = [
        _VALIDATION_TEXT[start:end]
        for start, end in zip(*splitter.spans([_VALIDATION_TEXT]))
    ]
    if sum(map(splitter.count, pre_tokens)) != splitter.count(_VALIDATION_TEXT):
        raise ValueError(
            f"The tokens of {path} reach across words, so they cannot be counted word by word."
        )
    return splitter
