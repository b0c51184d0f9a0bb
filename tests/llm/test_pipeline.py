"""Tests for the corpus pipeline and named queries on a directory of Parquet tables. The test password is fake."""

import hashlib
import zlib
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from claimloom.llm import queries
from claimloom.llm.secret_scan import PLACEHOLDER
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)
from tests.samples import create_arrow_table

random = Random(1)
BENCHMARK_TEXT = generate_text(random, 30)
CLEAN_DOCUMENTS = [
    (generate_text(random, 80, language), language) for language in ["aa", "bb"] * 15
]
TEXT_WITH_SECRET = f"{generate_text(random, 80)} password=made-up-value"
REJECTED_TEXTS = [
    None,
    "",
    "1234 !!",
    CLEAN_DOCUMENTS[0][0],
    f"{CLEAN_DOCUMENTS[2][0]} kalo",
    f"{generate_text(random, 500)} {BENCHMARK_TEXT}",
]
INPUT_DOCUMENTS = [
    *CLEAN_DOCUMENTS,
    (generate_text(random, 100_000), None),
    (TEXT_WITH_SECRET, "aa"),
    *((text, "aa") for text in REJECTED_TEXTS),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, lang, None, text and len(text) or 0, "clash", "clash")
        for doc_id, (text, lang) in enumerate(INPUT_DOCUMENTS)
    ]
    pq.write_table(
        create_arrow_table(
            [*rows, rows[1]], f"{DOCUMENTS_SCHEMA}, kept string, score string"
        ),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table([(1, BENCHMARK_TEXT)], "item_id long, text string"),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, data_dir):
    rows = collect_sorted_by_id(corpus_pipeline.run(spark, data_dir))
    expected = [text for text, _ in INPUT_DOCUMENTS[:31]] + [
        TEXT_WITH_SECRET.replace("password=made-up-value", PLACEHOLDER)
    ]
    assert [(row.doc_id, row.text, row.n_chars) for row in rows] == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(expected)
    ]
    assert all(
        row.ids and row.parity and row.kept == row.score == "clash" for row in rows
    )


def test_every_stage_returns_no_rows_for_empty_input(spark, data_dir):
    empty_df = create_documents_df(spark, [])
    results = [stage(spark, empty_df, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.collect() == [] for result in results)
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])


def test_held_out_labels_are_excluded_from_training(spark):
    held_out_ids = [
        doc_id for doc_id in range(9) if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    documents_df = create_documents_df(spark, [text for text, _ in CLEAN_DOCUMENTS[:9]])
    relabelled_df = documents_df.selectExpr(
        "doc_id",
        "text",
        f"IF(doc_id IN {(*held_out_ids, -1)}, 'hidden', 'seen') AS lang",
    )
    assert held_out_ids and queries.train_corpus_language_model(
        relabelled_df
    ).languages == ("seen",)


def test_secrets_query_returns_spans_and_their_hash(spark, data_dir):
    (row,) = queries.document_secrets(spark, data_dir).filter("spans <> ''").collect()
    spans = f"assign:{TEXT_WITH_SECRET.index('password')}:{len(TEXT_WITH_SECRET)}"
    assert tuple(row) == (
        31,
        1,
        0,
        0,
        hashlib.sha256(spans.encode()).hexdigest(),
        spans,
        0,
    )


def test_manifest_sizes_and_checksums_match_written_texts(spark, data_dir):
    manifest_entries = {
        (row.doc_id, row.size, row.text_crc32)
        for row in queries.shard_manifest(spark, data_dir).collect()
    }
    encoded = [(text or "").encode() for text, _ in INPUT_DOCUMENTS]
    assert manifest_entries == {
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in enumerate(encoded)
    }
