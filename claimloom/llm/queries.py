"""Queries that run each operator on a directory of tables, using the corpus build settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from claimloom.llm.decontamination import find_contamination
from claimloom.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from claimloom.llm.licenses import find_licenses
from claimloom.llm.near_duplicates import group_near_duplicates
from claimloom.llm.piece_codec import PieceCodec, encode_texts
from claimloom.llm.quality import evaluate_quality
from claimloom.llm.secret_scan import SECRET_PATTERNS, RANDOM_KIND, find_secrets
from claimloom.llm.sharding import shuffle_into_shards
from claimloom.llm.token_counts import count_tokens
from claimloom.session import new_scratch_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
NUM_SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out of language model training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_corpus_language_model(documents: DataFrame) -> LanguageModel:
    """Train a model on the labelled documents that aren't held out. Documents with a null id are never held out."""
    return train_language_model(
        documents.filter(~is_held_out().eqNullSafe(True)).select("text", "lang")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents.select("doc_id", "text"), train_corpus_language_model(documents)
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, their spans, and a digest of the pattern-matched spans.

    The output never includes secret values.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in SECRET_PATTERNS),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair in which the document contains the item."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), COUNTING_TOKENIZER)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into shards of equal row counts, and return a manifest of the written rows."""
    sharded = shuffle_into_shards(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "shards"),
        NUM_SHARDS,
    )
    text = coalesce("text", lit(""))
    return sharded.select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return group_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "n_rows"
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, with checks for reference library parity and round-trip decoding."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(documents, PieceCodec(spark, PIECE_MODEL))
    return encoded.select("doc_id", "ids", "n_tokens", "parity", "round_trip")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the coverage and span of each match."""
    matches = find_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    license_ids = sort_array(array_distinct("licenses.license")).alias("license_ids")
    return matches.select("doc_id", license_ids, col("licenses").alias("matches"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, filter result, and Mahalanobis distance within its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = evaluate_quality(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "distance")
