"""Secret detection: find credentials by regex, and random strings by their low token efficiency.

A BPE vocabulary has long tokens for frequent character sequences. Prose averages three to four
characters per token, while a random key averages fewer than two.
"""

import base64
import re
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from claimloom.llm.batches import map_texts
from claimloom.llm.vocabularies import resolve_vocabulary_path

RANDOM_KIND = "random"
PLACEHOLDER = "[REDACTED]"
# The tokenizer slows down or fails on a million consecutive letters, so candidates are tokenized in chunks.
CHARS_PER_CHUNK = 1024
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

# Pre-tokenization regex for the byte-level rank files, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class SecretPattern(NamedTuple):
    """A regex for one kind of secret. ``min_length`` applies to its last group, or the whole match if it has none."""

    kind: str
    pattern: str
    min_length: int = 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)

# Digests and identifiers that look random but aren't credentials.
ALLOWLIST = {
    "subresource integrity digest": r"sha(?:1|256|384|512)-[A-Za-z0-9+/]{27,86}={0,2}",
    "UUID": r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    "MD5 or SHA digest": "(?:0x)?(?:"
    + "|".join(f"[0-9A-Fa-f]{{{n}}}" for n in (32, 40, 56, 64, 96, 128))
    + ")",
    "object id": r"[0-9a-f]{24}",
    "ULID": r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "content id": r"Qm[1-9A-HJ-NP-Za-km-z]{44}",
    "number, date or time": r"[0-9]+(?:[-_/T][0-9]+)*",
}
ALLOWLIST_PATTERN = re.compile(
    f"(?<![A-Za-z0-9])(?:{'|'.join(ALLOWLIST.values())})(?![A-Za-z0-9])"
)
# Code identifiers and paths: single-case words joined by separators, or camel case words.
IDENTIFIER_PATTERN = re.compile(
    r"[-_/]*(?:(?:[A-Z]?[a-z]{1,15}|[A-Z]{1,15})[0-9]{0,4}(?:[-_/]+|$)){2,}"
    r"|[A-Z]?[a-z]{2,15}(?:[A-Z][a-z]{2,15}[0-9]{0,4})+"
)


@dataclass(frozen=True)
class TokenEfficiencyTest:
    """Thresholds for flagging a candidate string as random: length, distinct characters and characters per token."""

    vocabulary: str | Path = "byte_bpe_50k.tiktoken"
    max_chars_per_token: float = 1.8
    min_length: int = 20
    min_distinct_chars: int = 10


@dataclass(frozen=True)
class _Scanner:
    test: TokenEfficiencyTest
    encoding: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, efficiency_test: TokenEfficiencyTest
    ) -> "_Scanner":
        lines = (
            resolve_vocabulary_path(efficiency_test.vocabulary)
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        encoding = tiktoken.Encoding(
            "efficiency",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return cls(efficiency_test, spark.sparkContext.broadcast(encoding))

    def _is_random(self, candidate: str) -> bool:
        remainder = ALLOWLIST_PATTERN.sub("", candidate)
        if (
            len(remainder) < self.test.min_length
            or len(set(remainder)) < self.test.min_distinct_chars
            or IDENTIFIER_PATTERN.fullmatch(remainder)
        ):
            return False
        # Vocabularies have few uppercase tokens, so lowercase all-caps words before tokenizing.
        normalized = (
            remainder.lower()
            if remainder.isalpha() and remainder.isupper()
            else remainder
        )
        chunks = (
            normalized[start : start + CHARS_PER_CHUNK]
            for start in range(0, len(remainder), CHARS_PER_CHUNK)
        )
        num_tokens = sum(
            len(self.encoding.value.encode_ordinary(chunk)) for chunk in chunks
        )
        return len(remainder) <= self.test.max_chars_per_token * num_tokens

    def _spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Find each text's secret spans. Arrow's linear-time regex engine prefilters, so Python scans few texts."""
        spans_by_row = [[] for _ in range(len(texts))]
        candidate_pattern = SecretPattern(
            RANDOM_KIND, f"[A-Za-z0-9+/_-]{{{self.test.min_length},}}={{0,2}}"
        )
        for kind, pattern, min_length in (*SECRET_PATTERNS, candidate_pattern):
            for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
                for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                    if len(match[match.re.groups]) >= min_length and (
                        kind != RANDOM_KIND or self._is_random(match[0])
                    ):
                        spans_by_row[row].append((kind, *match.span()))
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]

    def spans(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._spans(texts), SPANS_TYPE)

    def redacted(self, texts: pa.Array) -> pa.Array:
        """Return the redacted texts, with null for texts without secrets to avoid serializing them again."""
        pairs = zip(texts, self._spans(texts), strict=True)
        return pa.array(
            [
                _redact_spans(text.as_py(), spans) if spans else None
                for text, spans in pairs
            ],
            pa.string(),
        )


def _redact_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    clean_segments, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            clean_segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return PLACEHOLDER.join([*clean_segments, text[cursor:]])


def find_secrets(
    documents: DataFrame, efficiency_test: TokenEfficiencyTest = TokenEfficiencyTest()
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every finding in the full ``text``.

    The kinds are those in ``SECRET_PATTERNS``, each matched leftmost without overlaps, plus ``random`` for strings
    flagged by ``efficiency_test``. Spans cover whole matches, use end-exclusive code point offsets, and are ordered
    by start and then by kind. Null and empty texts have no findings. All rows are preserved, including duplicates,
    and an existing ``secrets`` column is replaced. No shuffle is required.
    """
    find_spans = _Scanner.load(documents.sparkSession, efficiency_test).spans
    return documents.withColumn(
        "secrets",
        map_texts(find_spans, "text", "array<struct<kind:string,start:long,end:long>>"),
    )


def redact_secrets(
    documents: DataFrame, efficiency_test: TokenEfficiencyTest = TokenEfficiencyTest()
) -> DataFrame:
    """Replace each ``find_secrets`` finding in ``text`` with a placeholder, merging overlapping findings.

    All rows are preserved. Other columns, null texts and texts without secrets are unchanged.
    """
    redact = _Scanner.load(documents.sparkSession, efficiency_test).redacted
    return documents.withColumn(
        "text", coalesce(map_texts(redact, "text", "string"), "text")
    )
