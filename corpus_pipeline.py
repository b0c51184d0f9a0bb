"""Convert raw documents to token IDs: filter by language, deduplicate, decontaminate, redact and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes
the full output of the previous stage. All stages except the last preserve their input columns, including any
extra ones. Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from claimloom.llm.decontamination import drop_contaminated
from claimloom.llm.language import filter_by_language_score
from claimloom.llm.near_duplicates import drop_near_duplicates
from claimloom.llm.piece_codec import PieceCodec, encode_texts
from claimloom.llm.queries import PIECE_MODEL, train_corpus_language_model, read_table
from claimloom.llm.secret_scan import PLACEHOLDER, redact_secrets
from claimloom.session import build_session, stored, workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or isn't mostly in a language learned from the labels.

    Unlabeled documents can still pass the filter. If there are no usable training labels, all rows are dropped.
    """
    return filter_by_language_score(docs, train_corpus_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. Rows with blank text or a null ID are kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. All rows are kept, and clean rows are unchanged."""
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    has_placeholder = col("text").contains(PLACEHOLDER)
    return redact_secrets(docs).withColumn(
        "n_chars", when(has_placeholder, text_length).otherwise(col("n_chars"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize text, adding ``ids``, ``n_tokens``, ``parity`` and ``round_trip``. Null or empty text yields no IDs."""
    return encode_texts(docs, PieceCodec(spark, PIECE_MODEL))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
