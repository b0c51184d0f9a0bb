"""Vectorized word splitting and 64-bit shingle hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from claimloom.llm.batches import (
    lengths_to_offsets,
    count_flags_per_run,
    array_from_bytes,
    concat_ranges,
    get_bytes_and_offsets,
)

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# The pattern matches Latin-1, general and CJK spaces and punctuation. The table maps ASCII punctuation to spaces.
UNICODE_PUNCTUATION_PATTERN = "[\u0080-\u00bf\u2000-\u206f\u3000-\u3003]"
PUNCTUATION_TO_SPACE_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
)


class Runs(NamedTuple):
    """A ragged array with one list of numbers per text. List ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def grouped(
        cls, values: np.ndarray, group_ids: np.ndarray, num_groups: int
    ) -> "Runs":
        """Group the values into one list per group id, from 0 to ``num_groups - 1``."""
        return cls(
            values[np.argsort(group_ids, kind="stable")],
            lengths_to_offsets(np.bincount(group_ids, minlength=num_groups)),
        )

    def of(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> "Runs":
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        return Runs(
            self.values[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def expand(self, replacements: "Runs") -> "Runs":
        """Replace each value ``n`` with list ``n`` of ``replacements``."""
        expanded = replacements.take(self.values)
        return Runs(expanded.values, expanded.bounds[self.bounds])


def dictionary_encode_lists(lists: pa.ListArray) -> tuple[Runs, pa.Array]:
    """Dictionary-encode the lists, returning lists of indices and the dictionary of distinct values."""
    encoded = lists.flatten().dictionary_encode()
    return (
        Runs(
            encoded.indices.to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        ),
        encoded.dictionary,
    )


def split_words(texts: pa.Array) -> tuple[Runs, pa.Array]:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D) and dictionary-encode the words."""
    words, dictionary = dictionary_encode_lists(pc.ascii_split_whitespace(texts))
    is_blank = words.values == dictionary.index("").as_py()
    return (
        Runs(
            words.values[~is_blank],
            words.bounds
            - lengths_to_offsets(count_flags_per_run(is_blank, words.bounds)),
        ),
        dictionary,
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace punctuation with spaces, preserving character positions."""
    data, offsets = get_bytes_and_offsets(
        pc.utf8_lower(
            pc.replace_substring_regex(texts, UNICODE_PUNCTUATION_PATTERN, " ")
        )
    )
    return array_from_bytes(
        np.frombuffer(data.tobytes().translate(PUNCTUATION_TO_SPACE_TABLE), np.uint8),
        offsets,
        pa.string(),
    )


def hash_words(texts: pa.Array) -> Runs:
    """Return a 64-bit hash for each word of each text."""
    words, dictionary = split_words(texts)
    encoded = dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
    )
    return Runs(hashes[words.values], words.bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def shingle_hashes(words: Runs, shingle_size: int, short_as_one: bool = False) -> Runs:
    """Hash each shingle of ``shingle_size`` consecutive words, in order.

    A shorter text yields no hashes, or a single hash of all its words if ``short_as_one`` is set.
    """
    lengths = words.lengths()
    counts = np.maximum(lengths - shingle_size + 1, (lengths > 0) & short_as_one)
    offsets = lengths_to_offsets(counts)
    rolling_hashes = words.values.copy()
    short_text_hashes = []
    for prefix_length in range(1, shingle_size):
        if short_as_one:
            text_indices = np.flatnonzero(lengths == prefix_length)
            short_text_hashes.append(
                (offsets[text_indices], rolling_hashes[words.bounds[text_indices]])
            )
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes[:-prefix_length] += words.values[prefix_length:]
    hashes = rolling_hashes[concat_ranges(words.bounds[:-1], counts)]
    for indices, text_hashes in short_text_hashes:
        hashes[indices] = text_hashes
    return Runs(mix64(hashes), offsets)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the ``values`` found in ``sorted_values``, which must be in ascending order."""
    if not len(sorted_values):
        return np.zeros(values.shape, bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def min_hashes(
    shingles: np.ndarray, start_offsets: np.ndarray, num_permutations: int, seed: int
) -> np.ndarray:
    """Compute MinHash signatures, with one row per permutation and one column per segment of ``shingles``.

    Each segment extends from its start offset to the next and must be non-empty.
    """
    random_values = mix64(
        (np.arange(1, num_permutations + 1, dtype=np.uint64) + np.uint64(seed << 32))
        * GOLDEN_RATIO_64
    )
    halves = shingles.astype(np.uint32), (shingles >> 32).astype(np.uint32)
    permuted = np.empty_like(halves[0])
    signatures = np.empty((num_permutations, len(start_offsets)), np.uint32)
    for row, multiplier in enumerate(random_values.astype(np.uint32) | 1):
        np.multiply(halves[row % 2], multiplier, out=permuted)
        np.minimum.reduceat(permuted, start_offsets, out=signatures[row])
    return signatures


class InvertedIndex:
    """An index from 64-bit keys to entries. A bitmap prefilter rejects most missing keys before the binary search."""

    def __init__(self, keys: np.ndarray, entries: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.entries = entries[order]
        self.taken = np.zeros(1 << min(26, len(keys).bit_length() + 5), bool)
        self.taken[self._cells(keys)] = True

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self.taken) - 1)

    def places_of_known(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the ``keys`` that have at least one entry."""
        candidate_indices = np.flatnonzero(self.taken[self._cells(keys)])
        return candidate_indices[isin_sorted(keys[candidate_indices], self.keys)]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``keys`` and the entry for every match."""
        indices = self.places_of_known(keys)
        starts, ends = (
            np.searchsorted(self.keys, keys[indices], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(indices, ends - starts),
            self.entries[concat_ranges(starts, ends - starts)],
        )
