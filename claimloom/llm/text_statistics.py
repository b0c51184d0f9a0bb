"""Per-text counts of words, lines, character classes and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from claimloom.llm.batches import (
    count_flags_per_run,
    map_texts,
    offsets_to_parent_indices,
    to_struct_array,
    get_bytes_and_offsets,
)
from claimloom.llm.words import (
    InvertedIndex,
    Runs,
    dictionary_encode_lists,
    shingle_hashes,
    hash_words,
)

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_marks",
)

_LETTER, _SPACE, _TRAILING_BYTE, _SYMBOL, _CAPITAL, _DIGIT, _MARK = range(7)


def _build_byte_classes() -> bytes:
    byte_classes = bytearray(
        [_LETTER] * 0x80 + [_TRAILING_BYTE] * 0x40 + [_LETTER] * 0x40
    )
    for byte_class, characters in (
        (_SPACE, string.whitespace),
        (_CAPITAL, string.ascii_uppercase),
        (_DIGIT, string.digits),
        (_MARK, string.punctuation),
        (_SYMBOL, SYMBOLS),
    ):
        for byte in characters.encode():
            byte_classes[byte] = byte_class
    return bytes(byte_classes)


BYTE_CLASSES = _build_byte_classes()


def _count_repeated_words(words: Runs) -> np.ndarray:
    """Count the words in each text covered by a shingle that occurs more than once in that text."""
    shingles = shingle_hashes(words, REPEAT_WINDOW)
    text_indices = offsets_to_parent_indices(shingles.bounds)
    keys = shingles.values + text_indices.view(np.uint64)
    sorted_keys = np.sort(keys)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    duplicate_indices = InvertedIndex(duplicate_keys, duplicate_keys).places_of_known(
        keys
    )
    starts = (
        duplicate_indices
        + (words.bounds - shingles.bounds)[text_indices[duplicate_indices]]
    )
    newly_covered = np.minimum(np.diff(starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW)
    return np.bincount(
        text_indices[duplicate_indices], newly_covered, len(words.bounds) - 1
    ).astype(np.int64)


def _count_consecutive_repeats(words: Runs) -> np.ndarray:
    """Count the words in each text that equal the preceding word."""
    is_repeat = np.concatenate(
        [[False], words.values[1:] == words.values[:-1], [False]]
    )
    is_repeat[words.bounds] = False
    return count_flags_per_run(is_repeat, words.bounds)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines, dictionary = dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    has_word = np.asarray(pc.match_substring_regex(dictionary, r"[^\x20\x09-\x0D]"))[
        lines.values
    ]
    distinct_keys = np.unique(
        (offsets_to_parent_indices(lines.bounds) << 32 | lines.values)[has_word]
    )
    return count_flags_per_run(has_word, lines.bounds), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def count_all(texts: pa.Array) -> pa.StructArray:
    """Compute the ``COUNT_FIELDS`` for each text."""
    data, offsets = get_bytes_and_offsets(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(BYTE_CLASSES), np.uint8)
    words, (line_counts, distinct_line_counts) = hash_words(texts), _count_lines(texts)
    return to_struct_array(
        n_words=words.lengths(),
        word_chars=np.diff(offsets)
        - count_flags_per_run(
            (byte_classes == _SPACE) | (byte_classes == _TRAILING_BYTE), offsets
        ),
        n_symbols=count_flags_per_run(byte_classes == _SYMBOL, offsets),
        n_dup_lines=line_counts - distinct_line_counts,
        n_repeat_words=_count_repeated_words(words),
        n_echoes=_count_consecutive_repeats(words),
        n_lines=line_counts,
        n_capitals=count_flags_per_run(byte_classes == _CAPITAL, offsets),
        n_digits=count_flags_per_run(byte_classes == _DIGIT, offsets),
        n_marks=count_flags_per_run(byte_classes == _MARK, offsets),
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the ``COUNT_FIELDS``, all 0 for a null text. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those
    that duplicate an earlier line. ``n_repeat_words`` counts the words in repeated 8-grams, including first
    occurrences, and ``n_echoes`` the words equal to the preceding word. Uppercase, digit and punctuation counts
    cover ASCII only, and punctuation (``n_marks``) excludes ``SYMBOLS``.
    """
    return map_texts(
        count_all,
        text,
        f"struct<{', '.join(f'{name}: long' for name in COUNT_FIELDS)}>",
    )
