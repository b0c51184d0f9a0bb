"""Language identification using a byte-level CNN over all windows of each text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from claimloom.llm.batches import (
    lengths_to_offsets,
    map_texts,
    offsets_to_parent_indices,
    to_valid_utf8,
    to_struct_array,
    get_bytes_and_offsets,
)
from claimloom.llm.byte_network import ByteNetwork, NetworkSettings
from claimloom.llm.frames import unique_column_name, with_struct_fields

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
PREDICTION_SCHEMA = "struct<lang_pred: string, score: double>"


@dataclass(frozen=True)
class LanguageModel:
    """The language labels and trained network. A model with no training examples has neither."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def _shares(self, texts: pa.Array) -> np.ndarray:
        """Average the class probabilities over each text's windows, weighted by the bytes each window adds.

        Windows overlap so that the filters cover every byte n-gram. The last window is zero-padded.
        """
        width = self.network.settings.window_bytes
        stride = width - self.network.reach + 1
        data, byte_offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
        window_offsets = lengths_to_offsets(
            np.maximum(1, -(-np.diff(byte_offsets) // stride))
        )
        text_idx = offsets_to_parent_indices(window_offsets)
        starts = byte_offsets[text_idx] + stride * (
            np.arange(len(text_idx)) - window_offsets[text_idx]
        )
        remaining = (byte_offsets[text_idx + 1] - starts)[:, None]
        windows = sliding_window_view(np.pad(data, (0, width)), width)[starts] * (
            np.arange(width) < remaining
        )
        totals = np.add.reduceat(
            self.network.probabilities(windows) * remaining.clip(1, stride),
            window_offsets[:-1],
        )
        return totals / totals.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return to_struct_array(
                lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
            )
        probs = self._shares(texts)
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN)
        return to_struct_array(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(probs.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, probs.max(axis=1).round(4), 0.0),
        )


def _sample_examples(
    labelled: DataFrame,
    max_examples: int,
    windows_per_text: int,
    settings: NetworkSettings,
) -> list[tuple]:
    """Sample up to ``max_examples`` ``(language, window)`` pairs, stratified with an equal quota per language.

    Sampling is based on text hashes, so it is independent of partitioning and duplicate texts count once.
    """
    valid_df = labelled.select(
        col("lang").cast("string"), to_valid_utf8("text").alias("text")
    )
    valid_df = valid_df.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    num_languages = labelled.select("lang").dropna().distinct().count()
    sample_key = xxhash64("digest", "draw")
    data = col("data")
    offset = pmod(
        sample_key, greatest(length(data) - settings.window_bytes + 1, lit(1))
    ).cast("int")
    windows = (
        valid_df.select("lang", col("text").cast("binary").alias("data"))
        .withColumn("digest", xxhash64(data, lit(settings.seed)))
        .withColumn("draw", explode(sequence(lit(1), lit(windows_per_text))))
        .select(
            "lang",
            sample_key.alias("ticket"),
            substring(data, offset + 1, settings.window_bytes).alias("window"),
        )
    )
    bucket = pmod(
        xxhash64("ticket"), lit(max(1, max_examples // max(1, num_languages)))
    )
    sampled_df = windows.groupBy("lang", bucket.alias("lot")).agg(
        min_by("window", "ticket").alias("window")
    )
    return [
        (row.lang, bytes(row.window))
        for row in sampled_df.orderBy("lot", "lang").limit(max_examples).collect()
    ]


def train_language_model(
    labelled: DataFrame,
    max_examples: int = 16_000,
    windows_per_text: int = 4,
    settings: NetworkSettings = NetworkSettings(),
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows with no label or no letters.

    Spark samples up to ``max_examples`` windows from all rows, and the network is fitted on that sample.
    """
    examples = _sample_examples(labelled, max_examples, windows_per_text, settings)
    if not examples:
        return LanguageModel((), None)
    label_ids = {
        language: i
        for i, language in enumerate(sorted({language for language, _ in examples}))
    }
    padded = b"".join(
        window.lower().ljust(settings.window_bytes, b"\0") for _, window in examples
    )
    windows = np.frombuffer(padded, np.uint8).reshape(len(examples), -1)
    labels = np.array([label_ids[language] for language, _ in examples])
    return LanguageModel(
        tuple(label_ids), ByteNetwork(len(label_ids), settings).fit(windows, labels)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on the full ``text``. Requires no shuffle.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties are broken alphabetically. All rows are kept, including duplicates. Existing ``lang_pred`` and ``score``
    columns are overwritten, and other columns are preserved.
    """
    return with_struct_fields(
        documents, map_texts(model.predict, "text", PREDICTION_SCHEMA)
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the unchanged rows for which ``identify_languages`` finds a language scoring at least ``min_score``."""
    name = unique_column_name(documents, "prediction")
    predicted = documents.withColumn(
        name, map_texts(model.predict, "text", PREDICTION_SCHEMA)
    )
    return predicted.filter(
        (col(name).lang_pred != UNDETERMINED) & (col(name).score >= min_score)
    ).drop(name)
