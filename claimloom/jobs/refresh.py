"""Incrementally refresh per-patient tables, recomputing only the patients in a delta.

Every patient in the delta is recomputed across all years, whether or not any of their claims
changed. A refresh interrupted between tables can therefore be completed by rerunning it.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from claimloom.functions.masking import pack_ids, shuffle_key, unpack_ids
from claimloom.jobs.silver import merge_claims
from claimloom.operators.cleaning import silver_claims
from claimloom.operators.conditions import (
    active_conditions,
    to_flag_columns,
    condition_sets,
    conditions,
)
from claimloom.operators.joins import (
    join_lookup,
    prefilter_by_patients,
    filter_by_patients,
    semi_join,
    anti_join,
)
from claimloom.operators.readmissions import flag_readmissions, label_patient_years
from claimloom.operators.scoring import risk_scores
from claimloom.operators.staging import staged_claims
from claimloom.schemas import PATIENT
from claimloom.session import run_concurrently, workspace
from claimloom.sources.lake import Gold
from claimloom.sources.lookups import Lookups
from claimloom.sources.salts import register_salt
from claimloom.sources.swaps import FILE, collect_source_files
from claimloom.sources.year_table import YearTable


def _replace_patient_rows(
    table: YearTable, patients: DataFrame, fresh: DataFrame
) -> None:
    """Replace all rows for ``patients`` with their rows in ``fresh``, rewriting only files with changed rows.

    Rows for other patients are ignored. They are filtered out after the diff, when little data is left to shuffle.
    """
    table.finish_rewrites()
    if not table.years():
        with workspace(table.spark) as materialize:
            table.append(filter_by_patients(patients, materialize(fresh)))
        return
    row_hash = expr(f"unhex(md5(to_json(struct({', '.join(fresh.columns)}))))").alias(
        "_digest"
    )
    patient_key = shuffle_key(PATIENT).alias("_owner")
    with workspace(table.spark) as materialize:
        fresh = materialize(fresh.select("*", row_hash))
        existing = prefilter_by_patients(patients, table.read_located()).select(
            row_hash, patient_key, FILE
        )
        all_hashes = existing.unionByName(
            fresh.select("_digest", patient_key), allowMissingColumns=True
        )
        hash_counts = all_hashes.groupBy("_digest", "_owner").agg(
            F.max(FILE).alias(FILE), count("*").alias("sides")
        )
        unmatched = materialize(hash_counts.filter("sides = 1"))
        changed = materialize(
            join_lookup(
                unmatched, patients.select(patient_key), ["_owner"], "left_semi"
            ).select("_digest", FILE)
        )
        changed_hashes = changed.select("_digest")
        affected_files = collect_source_files(changed)
        unchanged = anti_join(
            table.read_files(affected_files).select("*", row_hash),
            changed_hashes,
            ["_digest"],
        )
        merged = unchanged.unionByName(
            semi_join(fresh, changed_hashes, ["_digest"]), allowMissingColumns=True
        )
        table.replace_files(affected_files, table.gathered(merged.drop("_digest")))


def rescore_patients(
    patients: DataFrame,
    their_claims: DataFrame,
    mart: YearTable,
    demographics: DataFrame,
    lookups: Lookups,
) -> None:
    """Recompute risk scores for the given patients and replace their rows in the mart."""
    patient_conditions = conditions(
        pack_ids(their_claims), lookups.crosswalk, lookups.hierarchy
    )
    patient_demographics = pack_ids(prefilter_by_patients(patients, demographics))
    _replace_patient_rows(
        mart,
        patients,
        unpack_ids(
            risk_scores(patient_demographics, patient_conditions, lookups.weights)
        ),
    )


def revise_alerts(
    patients: DataFrame, their_claims: DataFrame, alerts: YearTable
) -> None:
    """Insert, update or delete readmission alerts for the given patients."""
    readmissions = unpack_ids(
        flag_readmissions(pack_ids(their_claims)).filter(col("is_readmit") == 1)
    )
    _replace_patient_rows(
        alerts, patients, readmissions.drop("claim_end_date", "is_readmit")
    )


def refresh_scores(
    records: DataFrame,
    silver: YearTable,
    mart: YearTable,
    demographics: DataFrame,
    lookups: Lookups,
    salt: str,
) -> None:
    """Merge a delta of raw records into Silver and rescore the affected patients in the mart."""
    register_salt(silver.spark, salt, silver.path, mart.path)
    with workspace(silver.spark) as materialize:
        delta = materialize(silver_claims(records, salt))
        merge_claims(delta, silver)
        patients = materialize(delta.select(PATIENT).distinct())
        rescore_patients(
            patients,
            prefilter_by_patients(patients, silver.read()),
            mart,
            demographics,
            lookups,
        )


def refresh_gold(
    patients: DataFrame, silver: YearTable, gold: Gold, lookups: Lookups
) -> None:
    """Replace the given patients' rows in every Gold table that depends on claims, including the labels.

    The result matches a full build provided that enrollment, lookups and all other patients' claims are unchanged.
    """
    with workspace(silver.spark) as materialize:
        patients = materialize(patients.select(PATIENT).distinct())
        if patients.isEmpty():
            return
        claims = materialize(
            staged_claims(prefilter_by_patients(patients, silver.read()))
        )
        patient_conditions = materialize(
            condition_sets(conditions(claims, lookups.crosswalk, lookups.hierarchy))
        )
        patient_demographics = prefilter_by_patients(
            patients, gold["patient_demographics"].read()
        )
        updates = {
            "stage_claims": claims,
            "condition_flags": to_flag_columns(patient_conditions, "shown"),
            "condition_flags_suppressed": to_flag_columns(patient_conditions, "active"),
            "patient_risk_scores": risk_scores(
                patient_demographics,
                active_conditions(patient_conditions),
                lookups.weights,
            ),
            "readmission_labels": label_patient_years(claims),
        }
        run_concurrently(
            gold.spark,
            *(
                partial(_replace_patient_rows, gold[name], patients, updates[name])
                for name in updates
            ),
        )
