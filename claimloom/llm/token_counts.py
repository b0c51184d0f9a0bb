"""Exact token counts without materializing token ids. Each distinct pre-token in the corpus is encoded once."""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, floor, log2, octet_length

from claimloom.llm.batches import (
    map_texts,
    offsets_to_parent_indices,
    to_valid_utf8,
    iter_slices,
    get_bytes_and_offsets,
)
from claimloom.llm.pre_tokens import PreTokenizer
from claimloom.session import stored

# Larger batches reduce how often the same word is pre-tokenized again.
BYTES_PER_BATCH = 8 << 20
MAX_COMMON_PRE_TOKEN_BYTES = 32


def _slice_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    for batch in batches:
        for row_slice in iter_slices(
            get_bytes_and_offsets(batch["text"])[1], BYTES_PER_BATCH
        ):
            yield batch[row_slice], batch[row_slice]["text"].cast(pa.string())


def _count_pieces(texts_df: DataFrame, pre_tokenizer: PreTokenizer) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus frequency (``uses``) and token count (``pieces``)."""

    def count_occurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, texts in _slice_batches(batches):
            codes, pre_tokens = pre_tokenizer.split(texts)
            yield pa.record_batch(
                {
                    "pre_token": pre_tokens,
                    "uses": np.bincount(codes.values, None, len(pre_tokens)),
                }
            )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_occurrences, "pre_token string, uses long"
    )
    totals_df = partial_counts_df.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    return totals_df.withColumn(
        "pieces", map_texts(pre_tokenizer.count_pieces, "pre_token", "long")
    )


def _most_frequent_pre_tokens(vocabulary_df: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent short pre-tokens, using a frequency histogram to pick the cutoff."""
    short_df = vocabulary_df.filter(
        octet_length("pre_token") <= MAX_COMMON_PRE_TOKEN_BYTES
    )
    binned_df = short_df.withColumn("level", floor(4 * log2("uses")))
    histogram = sorted(binned_df.groupBy("level").count().collect(), reverse=True)
    num_levels = np.searchsorted(
        np.cumsum([count for _, count in histogram]), limit, "right"
    )
    frequent_df = binned_df.filter(
        col("level").isin([level for level, _ in histogram[:num_levels]])
    )
    return frequent_df.select("pre_token", "pieces").toArrow().combine_chunks()


def _count_pre_token_frequencies(
    texts_df: DataFrame, pre_tokenizer: PreTokenizer, lookup: pa.Table
) -> DataFrame:
    """Count pre-tokens per document and join them map-side with the ``lookup`` of common pre-tokens.

    Each document gets one subtotal row, with a null pre-token, holding the token count of its common pre-tokens.
    This covers most of the document. Each remaining pre-token gets its own row.
    """
    broadcast_lookup = texts_df.sparkSession.sparkContext.broadcast(lookup)

    def count_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in _slice_batches(batches):
            codes, pre_tokens = pre_tokenizer.split(texts)
            pairs, frequency = np.unique(
                offsets_to_parent_indices(codes.bounds) << 32 | codes.values,
                return_counts=True,
            )
            row_indices = pairs >> 32
            pre_token_indices = pairs & 0xFFFFFFFF
            lookup_indices = pc.index_in(
                pre_tokens, broadcast_lookup.value["pre_token"]
            )
            pieces = (
                broadcast_lookup.value["pieces"]
                .take(lookup_indices)
                .fill_null(-1)
                .to_numpy()[pre_token_indices]
            )
            is_rare = pieces < 0
            subtotals = {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                "settled": np.bincount(
                    row_indices, frequency * pieces.clip(0), len(texts)
                ).astype(np.int64),
            }
            unmatched = {
                "doc_id": batch["doc_id"].take(row_indices[is_rare]),
                "pre_token": pre_tokens.take(pre_token_indices[is_rare]),
                "frequency": frequency[is_rare],
            }
            yield from pa.concat_tables(
                [pa.table(subtotals), pa.table(unmatched)], promote_options="default"
            ).to_batches()

    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    return texts_df.mapInArrow(
        count_frequencies,
        f"doc_id {id_type}, n_bytes long, settled long, pre_token string, frequency long",
    )


def count_tokens(
    documents_df: DataFrame,
    tokenizer_file: str | Path,
    max_broadcast_rows: int = 250_000,
) -> DataFrame:
    """Return ``n_bytes`` and ``n_tokens`` of the full ``text`` per ``doc_id``, using a ``tokenizers`` JSON file.

    Counts match ``encode`` without added special tokens, truncation or padding. A special token string within
    a text counts as one token. Null and empty texts count as 0. Rows with the same id, including a null id, are
    summed into one row. Other columns are ignored, and empty input returns no rows.

    Up to ``max_broadcast_rows`` of the most frequent pre-tokens are broadcast to avoid skewed shuffle keys. The
    rest use a shuffle join. The limit does not affect the result.
    """
    pre_tokenizer = PreTokenizer.load(documents_df.sparkSession, tokenizer_file)
    texts_df = documents_df.select("doc_id", to_valid_utf8("text").alias("text"))
    vocabulary_df = stored(_count_pieces(texts_df, pre_tokenizer))
    frequencies_df = _count_pre_token_frequencies(
        texts_df,
        pre_tokenizer,
        _most_frequent_pre_tokens(vocabulary_df, max_broadcast_rows),
    )
    # Subtotal rows have no frequency, so any join key is safe. Salt their null key with the id to avoid skew.
    salted_df = frequencies_df.withColumn(
        "pre_token", coalesce("pre_token", concat_ws(" ", "doc_id", "n_bytes"))
    )
    joined_df = salted_df.join(
        vocabulary_df.select("pre_token", "pieces").hint("merge"), "pre_token", "left"
    )
    token_count = coalesce("settled", col("frequency") * col("pieces"))
    return joined_df.groupBy("doc_id").agg(
        F.sum("n_bytes").alias("n_bytes"), F.sum(token_count).alias("n_tokens")
    )
