"""Helpers for comparing Spark results with DuckDB reference results over the same tables."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column order, types and rows (including duplicates) match the SQL result."""
    actual = _sort_rows(result_df.toArrow())
    expected = _sort_rows(run_sql(sql, data_dir))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in expected.schema.names:
        if not actual[name].equals(expected[name]):
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            mismatches = [pair for pair in pairs if not _values_equal(*pair)]
            assert (
                not mismatches
            ), f"{name} differs in {len(mismatches)} rows, such as {mismatches[:3]}"


def assert_query_matches_sql(
    spark: SparkSession,
    data_dirs: dict,
    queries: dict,
    reference_sql: dict,
    dataset: str,
    query_name: str,
) -> None:
    """Assert that the query ``query_name`` matches its reference SQL on ``dataset``."""
    assert_matches_sql(
        queries[query_name](spark, data_dirs[dataset]),
        reference_sql[query_name],
        data_dirs[dataset],
    )


def compute_roc_auc(scores_and_labels: list[tuple]) -> float:
    """Compute the area under the ROC curve from ranks, ignoring unlabelled rows."""
    negatives = sorted(score for score, label in scores_and_labels if label == 0)
    positives = [score for score, label in scores_and_labels if label == 1]
    u_statistic = sum(
        (bisect_left(negatives, score) + bisect_right(negatives, score)) / 2
        for score in positives
    )
    return u_statistic / (len(positives) * len(negatives))


def submit_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str, str], None]
) -> Iterator[dict[tuple, Future]]:
    """Submit ``check(data, name)`` for each of the module's selected tests that uses the requesting fixture.

    A single small query leaves most cores idle, so checks run concurrently and each test waits on its own future.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        test.callspec.params
        for test in tests
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["name"]): pool.submit(check, case["data"], case["name"])
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
