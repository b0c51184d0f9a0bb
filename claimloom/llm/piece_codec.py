"""SentencePiece encoding and decoding built on ``tokenizers`` and verified against the reference implementation.

A piece cannot span a byte pair that appears nowhere in the vocabulary. Normalized texts are split at all such
boundaries into segments, mostly words and punctuation, and each distinct segment is encoded once per batch.
"""

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size
from sentencepiece import SentencePieceProcessor

from claimloom.llm.batches import (
    lengths_to_offsets,
    count_flags_per_run,
    array_from_bytes,
    map_texts,
    iter_slices,
    to_struct_array,
    get_bytes_and_offsets,
)
from claimloom.llm.frames import with_struct_fields
from claimloom.llm.piece_model import (
    METASPACE,
    NORMAL,
    USER_DEFINED,
    NO_NORMALIZATION_SPEC,
    PieceModel,
)
from claimloom.llm.vocabularies import resolve_vocabulary_path
from claimloom.llm.words import Runs, dictionary_encode_lists

# Larger batches reduce how often the same segment is re-encoded.
BYTES_PER_BATCH = 4 << 20
IDS_PER_BATCH = 1 << 18
SEGMENTS_PER_CALL = 8192


def _build_split_table(model: PieceModel) -> np.ndarray:
    """Flag the byte pairs that are safe to split. Adjacent unknown characters encode to one ID and are never split."""
    can_split = np.ones((256, 256), bool)
    piece_bytes = [
        text.replace(METASPACE, " ").encode()
        for text in model.texts_of(NORMAL, USER_DEFINED)
    ]
    for first, second in {
        pair for piece in piece_bytes for pair in zip(piece, piece[1:], strict=False)
    }:
        can_split[first, second] = False
    can_split[:, 0x80:0xC0] = False
    if not model.byte_fallback:
        is_piece = np.isin(
            np.arange(256), [piece[0] for piece in piece_bytes if len(piece) == 1]
        )
        can_split &= is_piece[:, None] | is_piece
    return can_split.ravel()


def _to_list_array(id_lists: list[list[int]]) -> pa.ListArray:
    offsets = lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    )
    return pa.ListArray.from_arrays(
        offsets, np.fromiter(chain.from_iterable(id_lists), np.int32, offsets[-1])
    )


def _decode_utf8(byte_strings: pa.Array) -> pa.Array:
    """Decode a binary array as UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return byte_strings.cast(pa.string())
    except pa.ArrowInvalid:
        texts = (
            data.decode(errors="surrogateescape") for data in byte_strings.to_pylist()
        )
        return pa.array([re.sub("[\udc80-\udcff]", "\ufffd", text) for text in texts])


class PieceCodec:
    """A serializable encoder and decoder for using a rebuilt SentencePiece model in Spark tasks.

    ``threads`` is the number of encoding threads per task. It defaults to ``spark.task.cpus`` with a minimum
    of two, since a task spends part of its time waiting for input.
    """

    def __init__(
        self, spark: SparkSession, model_file: str | Path, threads: int | None = None
    ):
        model_proto = resolve_vocabulary_path(model_file).read_bytes()
        model = PieceModel.parse(model_proto)
        broadcast = spark.sparkContext.broadcast
        self.threads = threads or max(2, int(spark.conf.get("spark.task.cpus", "1")))
        self._normalizer = model.normalizer()
        self._may_cut = _build_split_table(model)
        self._surfaces = pa.array(model.surfaces(), pa.binary())
        self._has_prefix = model.adds_dummy_prefix
        self._starts_word = np.array(
            [piece.text.startswith(METASPACE) for piece in model.pieces]
        )
        self._rebuilt = broadcast(model.rebuild(normalizing=False))
        self._original = broadcast(SentencePieceProcessor(model_proto=model_proto))
        self._original_for_stretches = broadcast(
            SentencePieceProcessor(model_proto=model_proto + NO_NORMALIZATION_SPEC)
        )

    def _stretches(self, normalized: pa.Array) -> tuple[Runs, pa.Array]:
        data, offsets = get_bytes_and_offsets(normalized)
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        return dictionary_encode_lists(
            pa.ListArray.from_arrays(
                np.searchsorted(starts, offsets),
                array_from_bytes(data, starts, pa.string()),
            )
        )

    def _encode_stretches(
        self, segments: pa.Array, verify: bool
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return each segment's token IDs and, if ``verify`` is set, a mask of mismatches with SentencePiece."""
        os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
        encoded, mismatches = [_to_list_array([])], []
        for start in range(0, len(segments), SEGMENTS_PER_CALL):
            batch = (
                segments[start : start + SEGMENTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = [
                encoding.ids
                for encoding in self._rebuilt.value.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            encoded.append(_to_list_array(ids))
            if verify:
                expected = self._original_for_stretches.value.encode(
                    batch, num_threads=self.threads
                )
                mismatches += map(list.__ne__, ids, expected)
        return pa.concat_arrays(encoded), np.array(mismatches, bool)

    def encode(self, texts: pa.Array, verify: bool) -> pa.StructArray:
        """Encode each text to token ``ids``, adding ``parity`` and ``round_trip`` flags if ``verify`` is set."""

        def apply_normalizer(normalize: Callable[[str], str]) -> pa.Array:
            return pa.array(
                [
                    normalize(text.as_py()).replace(METASPACE, " ").encode()
                    for text in texts
                ],
                pa.string(),
            )

        normalized = apply_normalizer(self._normalizer)
        segment_indices, unique_segments = self._stretches(normalized)
        encoded, mismatches = self._encode_stretches(unique_segments, verify)
        ids_per_segment = encoded.take(segment_indices.values)
        ids = pa.ListArray.from_arrays(
            ids_per_segment.offsets.take(segment_indices.bounds), ids_per_segment.values
        )
        if not verify:
            return to_struct_array(ids=ids)
        same_text = np.asarray(
            pc.equal(normalized, apply_normalizer(self._original.value.normalize))
        )
        same_ids = (
            count_flags_per_run(
                mismatches[segment_indices.values], segment_indices.bounds
            )
            == 0
        )
        decoded = pa.concat_arrays(list(self.decode_in_parts(ids)))
        return to_struct_array(
            ids=ids, parity=same_text & same_ids, round_trip=pc.equal(decoded, texts)
        )

    def decode_in_parts(self, id_lists: pa.ListArray) -> Iterator[pa.Array]:
        """Run ``decode`` in batches with a bounded number of token IDs."""
        for batch_slice in iter_slices(
            lengths_to_offsets(id_lists.value_lengths().fill_null(0)), IDS_PER_BATCH
        ):
            yield self.decode(id_lists[batch_slice])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs, returning null if the list is null or has a null or out-of-range ID."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        list_offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        clipped_ids = ids.clip(0, len(self._surfaces) - 1)
        is_valid = (
            count_flags_per_run(clipped_ids != ids, list_offsets) == 0
        ) & np.asarray(id_lists.is_valid())
        data, byte_offsets = get_bytes_and_offsets(self._surfaces.take(clipped_ids))
        texts = _decode_utf8(
            array_from_bytes(data, byte_offsets[list_offsets], pa.binary())
        )
        if self._has_prefix and len(data):
            first_nonempty_ids = clipped_ids.take(
                np.searchsorted(byte_offsets, byte_offsets[list_offsets[:-1]], "right")
                - 1,
                mode="clip",
            )
            texts = pc.if_else(
                self._starts_word[first_nonempty_ids],
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        return pc.if_else(is_valid, texts, None)


def encode_texts(
    documents: DataFrame, codec: PieceCodec, verify: bool = True
) -> DataFrame:
    """Tokenize each ``text`` in full, without BOS or EOS tokens, and add ``ids`` and ``n_tokens`` columns.

    With ``verify``, SentencePiece also normalizes every text and encodes every segment. ``parity`` indicates whether
    both implementations agree on the entire text, and ``round_trip`` whether the IDs decode to exactly the input.

    Null or empty texts produce no tokens. All rows are preserved, including duplicates, and existing columns are
    kept unless an output column has the same name. Does not trigger a shuffle.
    """
    return_type = f"struct<ids: array<int>{', parity: boolean, round_trip: boolean' if verify else ''}>"
    encoded = map_texts(
        lambda texts: codec.encode(texts, verify), "text", return_type, BYTES_PER_BATCH
    )
    return with_struct_fields(documents, encoded).withColumn(
        "n_tokens", size("ids").cast("long")
    )


def decode_ids(encoded: DataFrame, codec: PieceCodec) -> DataFrame:
    """Decode ``ids`` to normalized text, adding or replacing the ``decoded`` column.

    Control tokens and empty lists decode to an empty string. The result is null if the list is null or contains a
    null or out-of-range ID. All rows are preserved. Does not trigger a shuffle.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from codec.decode_in_parts(id_lists)

    return encoded.withColumn(
        "decoded", arrow_udf(decode, "string").asNondeterministic()("ids")
    )
