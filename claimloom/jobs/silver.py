"""Write the Silver layer: run full builds from Bronze, merge deltas and quarantine rejected records."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, struct, when

from claimloom.functions.measures import coalesce_zero
from claimloom.functions.parsing import parse_stamp
from claimloom.operators import cleaning
from claimloom.operators.joins import (
    fits_broadcast,
    is_small_input,
    prefilter_by_patients,
    split_by_bloom_filter,
    split_duplicate_candidates,
    anti_join,
)
from claimloom.schemas import ARRIVAL, CLAIM_KEY, RAW_KEY, UNDATED_YEAR
from claimloom.session import Materializer, shuffle_partitions, workspace
from claimloom.sources.pages import parse_error_counts, page_records, parse_pages
from claimloom.sources.salts import register_salt
from claimloom.sources.swaps import FILE, collect_source_files
from claimloom.sources.year_table import YearTable

log = logging.getLogger(__name__)

# Each task writes one file per year partition it has rows for. Above this many tasks, a build repartitions first.
MAX_TASKS_WRITING_ALL_YEARS = 32


class RunSummary(NamedTuple):
    """Record counts for a run, where ``records_read = dropped_bad_keys + dropped_duplicates + records_written``."""

    records_read: int
    dropped_bad_keys: int
    undated_records: int
    dropped_duplicates: int
    records_written: int
    sentinel_written: int


def _deduplicate_with_counts(
    records: DataFrame,
    salt: str,
    materialize: Materializer,
    is_table: bool,
    repartition: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return deduplicated Silver rows with version counts. Records missing a required key are counted under a null key.

    For large inputs, only potential duplicates are shuffled and then redistributed by ``repartition``.
    This takes three passes, so records that aren't already in a table are masked and materialized first.
    """
    validated = cleaning.normalize_claim_schema(records).withColumns(
        {key: when(cleaning.has_required_keys(), col(key)) for key in RAW_KEY}
    )
    versions = cleaning.mask_and_key_claims(validated, salt)
    is_undated = col("claim_start_date").isNull()

    def deduplicate(df: DataFrame) -> DataFrame:
        count_exprs = count("*").alias("_versions"), count_if(is_undated).alias(
            "_undated"
        )
        deduplicated = cleaning.standardize_claims(
            cleaning.tally_versions(df, *count_exprs)
        )
        return repartition(deduplicated) if repartition else deduplicated

    if is_small_input(records):
        return deduplicate(versions)
    duplicate_candidates, unique_claims = split_duplicate_candidates(
        versions if is_table else materialize(versions), CLAIM_KEY, materialize
    )
    unique_with_counts = unique_claims.withColumns(
        {"_versions": lit(1), "_undated": is_undated.cast("int")}
    )
    return deduplicate(duplicate_candidates).unionByName(
        cleaning.standardize_claims(unique_with_counts)
    )


def _observe_counts(deduplicated: DataFrame, observation: Observation) -> DataFrame:
    """Return only the Silver rows, aggregating their counts into ``observation`` in the write stage.

    Observing before the shuffle would double-count any rows recomputed after an executor is lost.
    """
    is_valid = col("claim_id").isNotNull()
    version_count = col("_versions")
    observed = deduplicated.observe(
        observation,
        coalesce_zero(F.sum(version_count)).alias("records_read"),
        coalesce_zero(F.sum(when(~is_valid, version_count))).alias("dropped_bad_keys"),
        coalesce_zero(F.sum(when(is_valid, col("_undated")))).alias("undated_records"),
        coalesce_zero(F.sum(when(is_valid, version_count - 1))).alias(
            "dropped_duplicates"
        ),
        count_if(is_valid).alias("records_written"),
        count_if(is_valid & (col("claim_year") == UNDATED_YEAR)).alias(
            "sentinel_written"
        ),
    )
    return observed.filter(is_valid).drop("_versions", "_undated")


def build_silver(
    records: DataFrame, silver: YearTable, salt: str, is_table: bool = False
) -> RunSummary:
    """Build Silver from raw records, overwriting the claim-year partitions present in the input.

    The records are read once unless ``is_table`` indicates that they come from a columnar table, which is
    cheaper to rescan than to copy.
    """
    register_salt(silver.spark, salt, silver.path)
    repartition = (
        silver.in_ranges
        if shuffle_partitions(silver.spark) > MAX_TASKS_WRITING_ALL_YEARS
        else None
    )
    observation = Observation()
    with workspace(silver.spark) as materialize:
        silver.replace_years(
            _observe_counts(
                _deduplicate_with_counts(
                    records, salt, materialize, is_table, repartition
                ),
                observation,
            )
        )
    summary = RunSummary(**observation.get)
    log.info("Wrote %s: %s", silver.path, summary)
    return summary


@contextmanager
def records_of_pages(
    pages: DataFrame, extra_fields: Sequence[str] | None = None
) -> Iterator[DataFrame]:
    """Yield the records parsed from the vendor's pages.

    The ``with`` block must read them. Parse errors are counted in that same pass and logged on exit.
    """
    parse_errors = Observation()
    yield page_records(
        parse_pages(pages, extra_fields).observe(parse_errors, *parse_error_counts())
    )
    if parse_errors.get.get("first_damaged_page") is not None:
        log.warning(
            "Some Bronze pages are damaged; the query bronze_page_damage lists them: %s",
            parse_errors.get,
        )


def _precedence_key(claims: DataFrame) -> Column:
    return struct(
        *cleaning.version_ranking_columns(claims),
        parse_stamp(col("updated_at")).alias("changed"),
    )


def _takes_precedence(incoming: Column, existing: Column) -> Column:
    """Return whether the incoming version supersedes the existing one.

    Sequence numbers and file positions aren't comparable, so if only one version has a sequence number,
    the later update time takes priority over both.
    """
    is_mixed_source = incoming.feed_seq.isNull() != existing.feed_seq.isNull()

    def sort_key(version: Column) -> Column:
        updated_at = when(is_mixed_source, version.changed).alias("changed")
        return struct(version.earliness, updated_at, version.feed_seq, version[ARRIVAL])

    return sort_key(incoming) > sort_key(existing)


def _join_matching_claims(
    existing: DataFrame, incoming: DataFrame, materialize: Materializer
) -> DataFrame:
    """Inner-join existing and incoming claims. For large deltas, a Bloom filter avoids shuffling most new claims."""
    if fits_broadcast(incoming):
        return existing.join(broadcast(incoming), CLAIM_KEY)
    existing = materialize(existing)
    match_candidates, _ = split_by_bloom_filter(incoming, existing, CLAIM_KEY)
    return existing.join(match_candidates.hint("merge"), CLAIM_KEY)


def merge_claims(delta: DataFrame, table: YearTable) -> None:
    """Upsert cleaned claims, one row per key. ``delta`` is read several times and should be materialized.

    Existing claims are found by scanning only the target table's keys; if the delta has few patients, the scan
    is pruned to their data. Only files that contain a superseded row are rewritten, together with the new rows.
    An incoming row never supersedes its own stored copy, so a merge that is interrupted at any point or run
    twice leaves no duplicates.
    """
    table.finish_rewrites()
    if not table.years():
        table.replace_files([], table.gathered(delta))
        return
    source = (
        delta
        if ARRIVAL in delta.columns
        else delta.withColumn(ARRIVAL, lit(None).cast("string"))
    )
    incoming = source.select(*CLAIM_KEY, _precedence_key(source).alias("challenger"))
    target = prefilter_by_patients(
        delta, table.read_located(f"{ARRIVAL} string"), CLAIM_KEY
    )
    existing = target.select(*CLAIM_KEY, FILE, _precedence_key(target).alias("holder"))
    is_superseded = _takes_precedence(col("challenger"), col("holder")).alias(
        "is_superseded"
    )
    with workspace(table.spark) as materialize:
        matched = materialize(
            _join_matching_claims(existing, incoming, materialize).select(
                *CLAIM_KEY, FILE, is_superseded
            )
        )
        superseded = matched.filter("is_superseded")
        not_superseded = matched.filter(~col("is_superseded"))
        affected_files = collect_source_files(superseded)
        upserts = anti_join(delta, not_superseded.select(*CLAIM_KEY), CLAIM_KEY)
        unchanged = anti_join(
            table.read_files(affected_files), superseded.select(*CLAIM_KEY), CLAIM_KEY
        )
        table.replace_files(
            affected_files,
            table.gathered(unchanged.unionByName(upserts, allowMissingColumns=True)),
        )


def merge_records(
    records: DataFrame, silver: YearTable, salt: str, is_table: bool = False
) -> RunSummary:
    """Clean a delta of raw records and merge it into Silver. The result matches a full build from all records.

    The summary covers only the delta: ``records_written`` counts the rows passed to the merge, applied or not.
    See ``build_silver`` for ``is_table``.
    """
    register_salt(silver.spark, salt, silver.path)
    observation = Observation()
    with workspace(silver.spark) as materialize:
        merge_claims(
            materialize(
                _observe_counts(
                    _deduplicate_with_counts(records, salt, materialize, is_table),
                    observation,
                )
            ),
            silver,
        )
    summary = RunSummary(**observation.get)
    log.info("Merged into %s: %s", silver.path, summary)
    return summary


def quarantine_rejects(records: DataFrame, folder: str, salt: str) -> DataFrame:
    """Write records that fail validation to a new folder, with patient IDs masked, and return them."""
    rejected = cleaning.rejected_records(records, salt)
    rejected.write.parquet(folder)
    return records.sparkSession.read.schema(rejected.schema).parquet(folder)
