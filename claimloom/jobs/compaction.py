"""Compaction of the small files that repeated loads leave in a table."""

import logging
import math
import posixpath
from collections import Counter
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import DataFrame

from claimloom.operators.population import yearly_claims
from claimloom.session import create_small_df
from claimloom.sources.year_table import YearTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


def _find_small_files(table: YearTable, target_bytes: int) -> list[dict[str, int]]:
    """Return the names and sizes of files under half the target size, for each partition with at least two."""
    small_files = sorted(
        (name, size)
        for name, size in table.file_sizes().items()
        if size < target_bytes / 2
    )
    partitions = (
        dict(group)
        for _, group in groupby(small_files, lambda entry: posixpath.dirname(entry[0]))
    )
    return [file_sizes for file_sizes in partitions if len(file_sizes) > 1]


def compact(table: YearTable, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each year partition's small files into files of about ``target_bytes``, range-partitioned by key.

    Rows and columns are unchanged, and large files are skipped. Merged data compresses better, so the output
    files may still be small; compaction repeats until each partition has at most one small file. The job is
    therefore idempotent, and rerunning it completes an interrupted run.
    """
    if target_bytes < 1:
        raise ValueError(f"the target size must be positive, not {target_bytes}")
    table.finish_rewrites()
    while partitions := _find_small_files(table, target_bytes):
        output_file_counts = [
            math.ceil(sum(file_sizes.values()) / target_bytes)
            for file_sizes in partitions
        ]
        merged_dfs = map(
            table.in_ranges, map(table.read_files, partitions), output_file_counts
        )
        input_files = [name for file_sizes in partitions for name in file_sizes]
        table.replace_files(
            input_files,
            reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), merged_dfs
            ),
        )
        log.info(
            "Merged %d small files in %d years of %s",
            len(input_files),
            len(partitions),
            table.path,
        )


def _count_files_per_year(table: YearTable) -> Counter[int]:
    return Counter(
        int(posixpath.dirname(name).partition("=")[2]) for name in table.file_sizes()
    )


def compact_and_report(
    silver: YearTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact Silver and return per-year file counts before and after, with post-compaction claim totals."""
    before = _count_files_per_year(silver)
    compact(silver, target_bytes)
    after = _count_files_per_year(silver)
    file_counts = [
        {"claim_year": year, "files_before": before[year], "files_after": after[year]}
        for year in after
    ]
    counts_df = create_small_df(
        silver.spark,
        file_counts,
        "claim_year int, files_before bigint, files_after bigint",
    )
    totals_df = yearly_claims(silver.read()).select(
        "claim_year", "claim_count", "patient_count", "total_payment"
    )
    return counts_df.join(totals_df, "claim_year")
