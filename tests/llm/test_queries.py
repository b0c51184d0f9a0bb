"""Test the named queries on realistic data against their reference SQL and the dataset's labels."""

import os
from pathlib import Path

import duckdb
import pytest

from claimloom.llm import queries, statements
from tests.samples import collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


def run_sql(statement: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "labels"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return sorted(connection.sql(statement).fetchall())


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert (
        collect_sorted_rows(query(spark, data_dir))
        == run_sql(getattr(statements, query.__name__.upper()), data_dir)
        != []
    )


def test_language_predictions_match_held_out_labels(spark, data_dir):
    lang_by_doc_id = dict(run_sql("SELECT doc_id, lang FROM documents", data_dir))
    held_out_rows = (
        queries.document_languages(spark, data_dir).filter("held_out").collect()
    )
    assert (
        sum(row.lang_pred == lang_by_doc_id[row.doc_id] for row in held_out_rows)
        >= 0.97 * len(held_out_rows)
        > 0
    )


def test_license_query_matches_exactly_the_documents_with_license_text(spark, data_dir):
    expected_ids = run_sql(
        "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)license|reserved')",
        data_dir,
    )
    assert (
        collect_sorted_rows(
            queries.document_licenses(spark, data_dir).filter("size(license_ids) > 0"),
            "doc_id",
        )
        == expected_ids
        != []
    )
