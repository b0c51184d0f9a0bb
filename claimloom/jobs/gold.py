"""Build the Gold tables from the Silver table, Bronze enrollment and the lookup tables."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from claimloom.functions.parsing import is_non_empty, parse_date
from claimloom.operators import quality
from claimloom.operators.conditions import (
    active_conditions,
    to_flag_columns,
    condition_sets,
    conditions,
)
from claimloom.operators.demographics import demographics
from claimloom.operators.readmissions import label_patient_years
from claimloom.operators.scoring import risk_scores
from claimloom.operators.staging import staged_beneficiaries, staged_claims
from claimloom.schemas import PATIENT
from claimloom.session import run_concurrently, workspace
from claimloom.sources.lake import Gold
from claimloom.sources.lookups import Lookups
from claimloom.sources.salts import register_salt, require_salt
from claimloom.sources.year_table import YearTable

log = logging.getLogger(__name__)

SCORING_TABLES = (
    "stage_claims",
    "stage_beneficiaries",
    "patient_demographics",
    "condition_flags",
    "condition_flags_suppressed",
    "patient_risk_scores",
)


def _write_beneficiaries(enrollment: DataFrame, gold: Gold, salt: str) -> DataFrame:
    birth_date = col("bene_birth_dt")
    observation = Observation()
    observed = enrollment.observe(
        observation,
        count_if(~is_non_empty(birth_date)).alias("missing"),
        count_if(is_non_empty(birth_date) & parse_date(birth_date).isNull()).alias(
            "unreadable"
        ),
    )
    beneficiaries = gold.store(
        "stage_beneficiaries", staged_beneficiaries(observed, salt)
    )
    log.info(
        "Staged beneficiaries with %(missing)d missing and %(unreadable)d unreadable birth dates",
        observation.get,
    )
    return beneficiaries


def write_staged_beneficiaries(
    enrollment: DataFrame, gold: Gold, salt: str
) -> DataFrame:
    """Validate IDs before and after masking, then write and return the staging table."""
    quality.require_checks_passed(quality.enrollment_id_tests(enrollment, salt))
    register_salt(gold.spark, salt, gold["stage_beneficiaries"].path)
    return _write_beneficiaries(enrollment, gold, salt)


def write_staged_claims(silver: DataFrame, gold: Gold) -> DataFrame:
    """Validate patient IDs, then write and return the staging table."""
    staged = staged_claims(silver)
    quality.require_checks_passed(quality.not_null_tests(staged, stage_claims=PATIENT))
    return gold.store("stage_claims", staged)


def build_gold(
    silver: YearTable, enrollment: DataFrame, lookups: Lookups, gold: Gold, salt: str
) -> None:
    """Overwrite the six scoring tables. ``salt`` must match the salt used to mask Silver.

    Not-null checks run before anything is written. Independent tables are built concurrently,
    and a failure aborts the build before any downstream step starts.
    """
    require_salt(gold.spark, salt, silver.path)
    claims = staged_claims(silver.read())
    quality.require_checks_passed(quality.patient_id_tests(claims, enrollment, salt))
    register_salt(gold.spark, salt, *(gold[name].path for name in SCORING_TABLES))
    with workspace(gold.spark) as materialize:
        patient_conditions, beneficiaries, _ = run_concurrently(
            gold.spark,
            lambda: materialize(
                condition_sets(conditions(claims, lookups.crosswalk, lookups.hierarchy))
            ),
            lambda: _write_beneficiaries(enrollment, gold, salt),
            lambda: gold["stage_claims"].replace_all(claims),
        )

        def write_demographics_and_scores() -> None:
            patient_demographics = gold.store(
                "patient_demographics", demographics(beneficiaries)
            )
            gold["patient_risk_scores"].replace_all(
                risk_scores(
                    patient_demographics,
                    active_conditions(patient_conditions),
                    lookups.weights,
                )
            )

        # Apply the tables' sort order before expanding to flag columns to avoid sorting wide rows.
        sorted_conditions = patient_conditions.sortWithinPartitions(
            "claim_year", PATIENT
        )
        run_concurrently(
            gold.spark,
            write_demographics_and_scores,
            lambda: gold["condition_flags"].replace_all(
                to_flag_columns(sorted_conditions, "shown")
            ),
            lambda: gold["condition_flags_suppressed"].replace_all(
                to_flag_columns(sorted_conditions, "active")
            ),
        )
    log.info("Built %s in %s", ", ".join(SCORING_TABLES), gold.folder)


def write_labels(gold: Gold) -> DataFrame:
    """Rebuild the readmission labels table from the staged claims and return it."""
    return gold.store(
        "readmission_labels", label_patient_years(gold["stage_claims"].read())
    )


def get_scoring_table_counts(gold: Gold) -> DataFrame:
    """Return row and patient counts, per year and in total, for each stored scoring table."""
    return quality.relation_counts(
        {name: (gold[name].read(), gold[name].year_column) for name in SCORING_TABLES}
    )
