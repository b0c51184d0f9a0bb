"""Detect license texts and notices: find candidates by winnowing, then score them with banded local alignment."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from claimloom.llm.batches import map_texts, offsets_to_parent_indices
from claimloom.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from claimloom.llm.words import (
    InvertedIndex,
    normalize_texts,
    distinct,
    shingle_hashes,
    hash_words,
)

MATCH_SCORE, EDIT_COST = 2, 1
LICENSE_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


@dataclass(frozen=True)
class LicenseSearchSettings:
    """Fingerprinting and alignment settings for license detection.

    Any ``gram_words + window - 1`` consecutive words shared by a text and a template contain a fingerprint.
    A region with at least the ``min_fingerprints`` fraction of a template's fingerprints is aligned within ``band``
    words of those hits, and matches if it covers at least ``min_coverage`` of the template's words. Templates
    shorter than ``exact_below`` words only name their license and require an exact match.
    """

    gram_words: int = 3
    window: int = 4
    min_fingerprints: float = 0.2
    band: int = 16
    min_coverage: float = 0.7
    exact_below: int = 12


class Alignment(NamedTuple):
    """An aligned word span ``[start, end)`` with its score and the number of template words matched in order."""

    score: int
    matched: int
    start: int
    end: int


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window, taking the rightmost on ties."""
    window_size = min(window_size, len(hashes))
    offsets_from_right = sliding_window_view(hashes, window_size)[:, ::-1].argmin(
        axis=1
    )
    return distinct(
        np.arange(len(offsets_from_right)) + window_size - 1 - offsets_from_right
    )


def align(
    template: Sequence[int], words: Sequence[int], min_diag: int, max_diag: int
) -> Alignment:
    """Return the best banded local alignment of ``template`` against ``words``.

    Template word ``i`` can only align with words ``i + min_diag`` through ``i + max_diag``. Each cell stores the
    score, match count and start position of its best path, so no traceback is needed.
    """
    empty_cell = (0, 0, 0)
    best = Alignment(0, 0, 0, 0)
    prev_row = [empty_cell] * (max_diag - min_diag + 2)
    for row, template_word in enumerate(template):
        curr_row = [empty_cell] * len(prev_row)
        for pos in range(max(0, row + min_diag), min(len(words), row + max_diag + 1)):
            band_idx = pos - row - min_diag
            if words[pos] == template_word:
                score, matched, start = prev_row[band_idx]
                curr_row[band_idx] = (
                    score + MATCH_SCORE,
                    matched + 1,
                    start if score else pos,
                )
                if curr_row[band_idx][0] > best.score:
                    best = Alignment(*curr_row[band_idx], pos + 1)
            else:
                score, matched, start = max(
                    prev_row[band_idx], prev_row[band_idx + 1], curr_row[band_idx - 1]
                )
                if score > EDIT_COST:
                    curr_row[band_idx] = score - EDIT_COST, matched, start
        prev_row = curr_row
    return best


class TemplateIndex:
    """Hashed template words and an inverted index from fingerprint to template and position."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], settings: LicenseSearchSettings
    ):
        self.search = settings
        self.licenses = [template.license for template in templates]
        self.words = hash_words(
            normalize_texts(
                pa.array([template.text for template in templates], pa.string())
            )
        )
        shingles = shingle_hashes(self.words, settings.gram_words)
        if not templates or not shingles.lengths().all():
            raise ValueError(
                f"there must be a template, and each needs at least {settings.gram_words} words"
            )
        self.template_of = offsets_to_parent_indices(shingles.bounds)
        self.position_of = (
            np.arange(len(shingles.values)) - shingles.bounds[self.template_of]
        )
        selected = np.concatenate(
            [
                shingles.bounds[i] + winnow(shingles.of(i), settings.window)
                for i in range(len(templates))
            ]
        )
        self.fingerprints = InvertedIndex(shingles.values[selected], selected)
        self.needed = settings.min_fingerprints * np.bincount(
            self.template_of[selected]
        )
        self.is_exact = self.words.lengths() < settings.exact_below
        self.bands = np.where(
            self.is_exact, 0, np.minimum(settings.band, self.words.lengths() // 2)
        )

    def _candidates(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(template_idx, min_diag, max_diag)`` for each cluster with enough fingerprint hits."""
        positions, hits = self.fingerprints.find(shingles)
        template_indices = self.template_of[hits]
        diagonals = positions - self.position_of[hits]
        order = np.lexsort((diagonals, template_indices))
        is_boundary = (np.diff(template_indices[order]) != 0) | (
            np.diff(diagonals[order]) > self.bands[template_indices[order[1:]]]
        )
        for cluster in np.split(order, np.flatnonzero(is_boundary) + 1):
            template_idx = template_indices[cluster[0]]
            if len(set(hits[cluster].tolist())) >= self.needed[template_idx]:
                band = self.bands[template_idx]
                yield template_idx, int(diagonals[cluster[0]] - band), int(
                    diagonals[cluster[-1]] + band
                )

    def _alignments(
        self, words: np.ndarray, shingles: np.ndarray
    ) -> Iterator[tuple[Alignment, float, str]]:
        for template_idx, min_diag, max_diag in self._candidates(shingles):
            template = self.words.of(template_idx).tolist()
            offset = max(0, min_diag)
            alignment = align(
                template,
                words[offset : max_diag + len(template)].tolist(),
                min_diag - offset,
                max_diag - offset,
            )
            coverage = alignment.matched / len(template)
            if coverage >= (
                1 if self.is_exact[template_idx] else self.search.min_coverage
            ):
                yield alignment._replace(
                    start=offset + alignment.start, end=offset + alignment.end
                ), coverage, self.licenses[template_idx]

    def _findings(
        self, normalized_text: str, words: np.ndarray, shingles: np.ndarray
    ) -> list[tuple]:
        """Greedily select non-overlapping alignments by score and convert word positions to code point offsets."""
        in_word = np.frombuffer(
            f" {normalized_text} ".encode("utf-32-le"), np.uint32
        ) != ord(" ")
        word_spans = np.flatnonzero(np.diff(in_word)).reshape(-1, 2)
        is_covered = np.zeros(len(words), bool)
        matches = []
        for alignment, coverage, license_id in sorted(
            self._alignments(words, shingles), key=lambda a: (-a[0].score, -a[1], a[2])
        ):
            if not is_covered[alignment.start : alignment.end].any():
                is_covered[alignment.start : alignment.end] = True
                matches.append(
                    (
                        license_id,
                        coverage,
                        word_spans[alignment.start, 0],
                        word_spans[alignment.end - 1, 1],
                    )
                )
        return sorted(matches, key=lambda match: match[2])

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the list of license matches for each text."""
        normalized = normalize_texts(texts)
        words = hash_words(normalized)
        shingles = shingle_hashes(words, self.search.gram_words)
        hit_positions = self.fingerprints.places_of_known(shingles.values)
        matches = [[] for _ in range(len(texts))]
        for text_idx in distinct(
            np.searchsorted(shingles.bounds, hit_positions, "right") - 1
        ):
            matches[text_idx] = self._findings(
                normalized[text_idx].as_py(), words.of(text_idx), shingles.of(text_idx)
            )
        return pa.array(matches, pa.list_(LICENSE_MATCH_TYPE))


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES,
    settings: LicenseSearchSettings = LicenseSearchSettings(),
) -> DataFrame:
    """Add a ``licenses`` column with the ``license``, ``coverage``, ``start`` and ``end`` of each match.

    The full ``text`` is scanned, ignoring case, punctuation, comment markers and line breaks. Coverage is the
    fraction of template words matched in order. Spans are end-exclusive code point offsets, sorted by start.
    When matches overlap, the highest-scoring one is kept; ties are broken by higher coverage, then license name.

    Null or empty texts have no matches. All rows are preserved, including duplicates, and an existing ``licenses``
    column is replaced. Does not trigger a shuffle.
    """
    return_type = (
        "array<struct<license: string, coverage: double, start: long, end: long>>"
    )
    return documents.withColumn(
        "licenses",
        map_texts(TemplateIndex(templates, settings).scan, "text", return_type),
    )
