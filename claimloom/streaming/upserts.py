"""Streaming upserts for Silver, the readmission alerts and the risk scores.

A correction can arrive years after its claim, and claims can be heavily skewed toward one patient.
Claim history is therefore stored in tables instead of per-patient streaming state.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.masking import pack_ids, unpack_ids
from claimloom.jobs.refresh import rescore_patients, revise_alerts
from claimloom.jobs.silver import merge_records
from claimloom.operators.cleaning import claim_versions, winning_versions
from claimloom.operators.conditions import conditions
from claimloom.operators.joins import (
    is_small_input,
    prefilter_by_patients,
    split_duplicate_candidates,
)
from claimloom.operators.readmissions import STAY_COLUMNS
from claimloom.operators.scoring import risk_scores
from claimloom.schemas import (
    ARRIVAL,
    CLAIM_KEY,
    DIAGNOSIS_COLUMNS,
    PATIENT,
    READMISSION_ALERTS,
)
from claimloom.session import Materializer, workspace
from claimloom.sources.lake import silver_table
from claimloom.sources.lookups import Lookups
from claimloom.sources.salts import register_salt
from claimloom.sources.year_table import YearTable
from claimloom.streaming.progress import StreamConfig

# Micro-batches between history compactions, which merge small files and drop superseded versions.
BATCHES_PER_COMPACTION = 100

_SCORING_COLUMNS = [*CLAIM_KEY, "claim_start_date", "claim_year", *DIAGNOSIS_COLUMNS]


def alerts_table(spark: SparkSession, path: str) -> YearTable:
    """Return the table of active readmission alerts at ``path``."""
    return YearTable(spark, path, "claim_year", READMISSION_ALERTS, tuple(CLAIM_KEY))


def upsert_silver(
    feed: DataFrame, silver: YearTable, salt: str, progress: StreamConfig
) -> StreamingQuery:
    """Merge each micro-batch of raw records into the Silver table."""
    register_salt(silver.spark, salt, silver.path)
    return progress.for_each_batch(
        feed, lambda batch, _batch_id: merge_records(batch, silver, salt)
    )


def _deduplicate_versions(versions: DataFrame, materialize: Materializer) -> DataFrame:
    """Deduplicate a claim history with ``winning_versions``. In large inputs, single-version claims aren't shuffled."""
    if is_small_input(versions):
        return winning_versions(versions)
    duplicate_candidates, unique_claims = split_duplicate_candidates(
        versions, CLAIM_KEY, materialize
    )
    return winning_versions(duplicate_candidates).unionByName(unique_claims)


def _make_patient_batch_handler(
    history: YearTable,
    columns: Sequence[str],
    salt: str,
    refresh: Callable[[DataFrame, DataFrame], None],
) -> Callable[[DataFrame, int], None]:
    """Build a handler that appends a batch to ``history`` and calls ``refresh`` with its patients and all their claims.

    Versions are append-only and deduplicated on read, so a batch adds only its own rows to the
    history and is safe to replay. ``refresh`` may also receive claims for a few patients outside the batch
    and must ignore them.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with workspace(history.spark) as materialize:
            delta = materialize(
                claim_versions(batch, salt).select(
                    "feed_seq", *{ARRIVAL} & {*batch.columns}, *columns
                )
            )
            history.append(history.gathered(delta))
            patients = materialize(
                unpack_ids(pack_ids(delta.select(PATIENT)).distinct())
            )
            refresh(
                patients,
                _deduplicate_versions(
                    prefilter_by_patients(
                        patients, history.read_located(f"{ARRIVAL} string")
                    ),
                    materialize,
                ),
            )
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            history.rewrite_years(
                history.in_ranges(winning_versions(history.read_all_columns())),
                history.years(),
            )

    return process_batch


def track_readmissions(
    feed: DataFrame, history: str, alerts: YearTable, salt: str, progress: StreamConfig
) -> StreamingQuery:
    """Incrementally maintain readmission ``alerts`` over all claims so far, storing claim dates in ``history``."""
    register_salt(alerts.spark, salt, history, alerts.path)
    stays = silver_table(alerts.spark, history)
    refresh_alerts = partial(revise_alerts, alerts=alerts)
    return progress.for_each_batch(
        feed, _make_patient_batch_handler(stays, STAY_COLUMNS, salt, refresh_alerts)
    )


def track_scores(
    feed: DataFrame,
    history: str,
    mart: YearTable,
    demographics: DataFrame,
    lookups: Lookups,
    salt: str,
    progress: StreamConfig,
) -> StreamingQuery:
    """Incrementally maintain risk scores in ``mart`` over all claims so far, storing diagnoses in ``history``.

    Before the first claim arrives, the mart is initialized with every patient's demographic weight.
    """
    register_salt(mart.spark, salt, history, mart.path)
    claims = silver_table(mart.spark, history)
    claims.finish_rewrites()
    if not claims.years():
        empty_conditions = conditions(
            claims.read_all_columns(), lookups.crosswalk, lookups.hierarchy
        )
        mart.replace_all(risk_scores(demographics, empty_conditions, lookups.weights))
    rescore = partial(
        rescore_patients, mart=mart, demographics=demographics, lookups=lookups
    )
    return progress.for_each_batch(
        feed, _make_patient_batch_handler(claims, _SCORING_COLUMNS, salt, rescore)
    )
