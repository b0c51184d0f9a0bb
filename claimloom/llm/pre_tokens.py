"""Pre-tokenization for a ``tokenizers`` file: split texts into the pre-tokens that its model encodes independently."""

import codecs
import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from claimloom.llm.batches import (
    lengths_to_offsets,
    count_flags_per_run,
    array_from_bytes,
    get_bytes_and_offsets,
)
from claimloom.llm.vocabularies import resolve_vocabulary_path
from claimloom.llm.words import Runs, dictionary_encode_lists, split_words

# Sentinel for any added token, such as an end-of-text marker. Real pre-tokens are never empty.
ADDED_TOKEN = ""

# Normalizer and pre-tokenizer steps of lowercase word vocabularies, whose pre-tokens never span whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Characters that never compose, have a single lowercase form, and have the same category in all Unicode versions
# in use: Latin, Cyrillic, dashes and quotes, kana, common ideographs and Hangul syllables.
FAST_PATH_CHARS = "!-~¡-įı-ɏЀ-҂‐-‧ぁ-ゖァ-ヺ一-龥가-힣"

# Byte-level vocabularies map non-printable bytes to the characters starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
HIGH_BYTE_TO_CHAR = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(b)
        if b in _NON_PRINTABLE_BYTES and b >= 0x80
        else b
    )
    for b in range(256)
)


def _split_fast_path(words: pa.Array) -> pa.ListArray:
    """Apply ``WORD_STEPS`` in Arrow to words that contain only ``FAST_PATH_CHARS``."""
    space_delimited = pc.ascii_rtrim_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(words), WORD_PATTERN, r"\0 ")
    )
    data, offsets = get_bytes_and_offsets(space_delimited)
    mapped_bytes = codecs.charmap_decode(data.tobytes(), "strict", HIGH_BYTE_TO_CHAR)[
        0
    ].encode()
    mapped_offsets = offsets + lengths_to_offsets(
        count_flags_per_run(data >= 0x80, offsets)
    )
    return pc.split_pattern(
        array_from_bytes(
            np.frombuffer(mapped_bytes, np.uint8), mapped_offsets, pa.string()
        ),
        " ",
    )


@dataclass(frozen=True)
class PreTokenizer:
    """Runs a tokenizer's normalization and pre-tokenization steps, and counts the tokens in each pre-token."""

    tokenizer: Broadcast
    added_tokens: str
    splits_at_spaces: bool

    @classmethod
    def load(cls, spark: SparkSession, file: str | Path) -> "PreTokenizer":
        """Load and broadcast a tokenizer, rejecting it if pre-token encoding is random or context-dependent."""
        tokenizer_json = resolve_vocabulary_path(file).read_text(encoding="utf-8")
        spec = json.loads(tokenizer_json)
        added_tokens = spec.get("added_tokens", [])
        is_context_dependent = any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        if (
            is_context_dependent
            or spec["model"].get("dropout")
            or spec["normalizer"]
            and any(t["normalized"] for t in added_tokens)
        ):
            raise ValueError(
                f"{file} has dropout, or added tokens that aren't matched as plain text"
            )
        if '"prepend_scheme": "first"' in json.dumps(spec["pre_tokenizer"]):
            raise ValueError(
                f"{file} treats the start of a text differently from what follows an added token"
            )
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        steps = steps + (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        tokenizer = spark.sparkContext.broadcast(Tokenizer.from_str(tokenizer_json))
        return cls(
            tokenizer,
            "|".join(map(re.escape, longest_first)),
            _splits_at_spaces(steps, longest_first),
        )

    def _by_library(self, texts: pa.Array) -> pa.ListArray:
        normalizer = self.tokenizer.value.normalizer
        pre_tokenizer = self.tokenizer.value.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            segments = (
                re.split(self.added_tokens, text) if self.added_tokens else [text]
            )
            pre_tokens = [ADDED_TOKEN] * (len(segments) - 1)
            for segment in filter(
                None,
                map(normalizer.normalize_str, segments) if normalizer else segments,
            ):
                pre_tokens += (
                    [
                        pre_token
                        for pre_token, _ in pre_tokenizer.pre_tokenize_str(segment)
                    ]
                    if pre_tokenizer
                    else [segment]
                )
            return pre_tokens

        return pa.array(
            [pre_tokenize(text) for text in texts.to_pylist()], pa.list_(pa.string())
        )

    def split(self, texts: pa.Array) -> tuple[Runs, pa.Array]:
        """Return each text's dictionary-encoded pre-tokens, in no guaranteed order, and the dictionary.

        When the tokenizer allows it, each distinct word is split only once, using the Arrow fast path if possible.
        """
        if not self.splits_at_spaces:
            return dictionary_encode_lists(self._by_library(texts))
        word_ids, distinct_words = split_words(texts)
        is_fast_path = pc.match_substring_regex(
            distinct_words, f"^[{FAST_PATH_CHARS}]+$"
        )
        if self.added_tokens:
            is_fast_path = pc.and_not(
                is_fast_path,
                pc.match_substring_regex(distinct_words, self.added_tokens),
            )
        word_splits = [
            self._by_library(distinct_words.filter(pc.invert(is_fast_path))),
            _split_fast_path(distinct_words.filter(is_fast_path)),
        ]
        pre_token_ids, pre_tokens = dictionary_encode_lists(
            pa.concat_arrays(word_splits)
        )
        split_indices = (
            pc.rank(is_fast_path, tiebreaker="first").to_numpy().astype(np.int32) - 1
        )
        return (
            Runs(split_indices[word_ids.values], word_ids.bounds).expand(pre_token_ids),
            pre_tokens,
        )

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of tokens that each pre-token encodes to."""
        tokenize = self.tokenizer.value.model.tokenize
        return pa.array(
            [
                1 if pre_token == ADDED_TOKEN else len(tokenize(pre_token))
                for pre_token in pre_tokens.to_pylist()
            ],
            pa.int64(),
        )


def _splits_at_spaces(steps: list[dict], added_tokens: list[str]) -> bool:
    return steps == WORD_STEPS and not any(
        re.search(r"\s", token) for token in added_tokens
    )
