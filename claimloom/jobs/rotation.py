"""Rotate the masking salt of stored tables."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    lower,
    min_by,
    posexplode,
    raise_error,
    unhex,
    xxhash64,
)

from claimloom.errors import DataQualityError
from claimloom.functions.masking import redacted_salt_column, mask_id, shuffle_key
from claimloom.operators.joins import join_lookup
from claimloom.schemas import PATIENT, quoted
from claimloom.session import run_concurrently, workspace
from claimloom.sources import files
from claimloom.sources.lake import Lake
from claimloom.sources.salts import change_salt
from claimloom.sources.swaps import replaced_files_dir
from claimloom.sources.year_table import YearTable

log = logging.getLogger(__name__)


def _to_hex(packed_hash: str) -> Column:
    return lower(F.hex(packed_hash))


def build_hash_mapping(
    bronze: Sequence[DataFrame], old_salt: str, new_salt: str
) -> DataFrame:
    """Return the ``old_hash`` and ``new_hash`` of every raw ID in the Bronze tables. Raw IDs are never shuffled."""
    raw_ids = reduce(
        DataFrame.union, (df.select("desynpuf_id") for df in bronze)
    ).dropna()
    old_hash, new_hash = (
        mask_id(col("desynpuf_id"), redacted_salt_column(raw_ids.sparkSession, salt))
        for salt in (old_salt, new_salt)
    )
    packed = raw_ids.select(
        unhex(old_hash).alias("old_hash"), unhex(new_hash).alias("new_hash")
    ).distinct()
    return packed.select(*(_to_hex(name).alias(name) for name in packed.columns))


def _build_rekey_lookup(hash_mapping: DataFrame) -> DataFrame:
    """Map the ``shuffle_key`` of both the old and the new hash to the new hash in binary form."""
    exploded = hash_mapping.select(
        posexplode(array("old_hash", "new_hash")), unhex("new_hash").alias("_renewed")
    )
    return exploded.groupBy(shuffle_key("col").alias("_patient")).agg(
        min_by("_renewed", "pos").alias("_renewed")
    )


def _rekey_table(table: YearTable, renewals: DataFrame) -> None:
    df = table.read_all_columns()
    # Hash the file path and row index so that even exact duplicates of a patient's row spread across partitions.
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    keyed = df.withColumns({"_patient": shuffle_key(PATIENT), "_place": position_hash})
    joined = join_lookup(keyed, renewals, ["_patient"], "left", ["_place"])
    new_hash = coalesce(
        _to_hex("_renewed"), raise_error(lit("a patient was added during the rotation"))
    )
    rekeyed = joined.withColumn(PATIENT, new_hash).select(*map(quoted, df.columns))
    table.rewrite_years(rekeyed, table.years())
    if files.exists(table.spark, replaced_files_dir(table.path)):
        log.warning(
            "The files under %s keep their old hashes and can be deleted",
            replaced_files_dir(table.path),
        )


def rotate_salt(
    tables: Sequence[YearTable],
    bronze: Sequence[DataFrame],
    old_salt: str,
    new_salt: str,
) -> None:
    """Rekey every row in ``tables`` by hashing its raw ID with the new salt.

    Hashes are irreversible, so the raw IDs come from ``bronze``. If any stored patient is missing from it,
    nothing is changed. Rows that already have a new hash keep it, so an interrupted rotation can be
    completed by rerunning it. Until then, the tables reject both salts.
    """
    for table in tables:
        table.finish_rewrites()
    non_empty_tables = [table for table in tables if table.years()]
    if not non_empty_tables:
        return
    spark = non_empty_tables[0].spark
    with workspace(spark) as materialize:
        rekey_lookup = materialize(
            _build_rekey_lookup(build_hash_mapping(bronze, old_salt, new_salt))
        )
        stored_ids = reduce(
            DataFrame.union,
            (table.read().select(PATIENT) for table in non_empty_tables),
        )
        patients = stored_ids.select(shuffle_key(PATIENT).alias("_patient")).distinct()
        if unmatched_count := patients.join(
            rekey_lookup.hint("merge"), "_patient", "left_anti"
        ).count():
            raise DataQualityError(
                f"{unmatched_count} stored patients match no Bronze id under either salt"
            )
        change_salt(spark, None, *(table.path for table in non_empty_tables))
        run_concurrently(
            spark,
            *(partial(_rekey_table, table, rekey_lookup) for table in non_empty_tables),
        )
    change_salt(spark, new_salt, *(table.path for table in non_empty_tables))
    log.info(
        "Rotated the salt of %s", ", ".join(table.path for table in non_empty_tables)
    )


def rotate_lake_salt(lake: Lake, old_salt: str, new_salt: str) -> None:
    """Rotate the salt of a lake's Silver and Gold tables. Subsequent runs must use the new salt."""
    rotate_salt(
        list(lake.masked_tables().values()), [lake.raw_ids()], old_salt, new_salt
    )


def count_rows_per_patient(
    tables: dict[str, YearTable], hash_mapping: DataFrame
) -> DataFrame:
    """Return each stored patient's old and new hashes, with per-table counts of rows that have the new hash."""
    tagged_ids = (
        table.read().select(col(PATIENT).alias("new_hash"), lit(name).alias("name"))
        for name, table in tables.items()
    )
    count_exprs = (count_if(col("name") == name).alias(name) for name in tables)
    row_counts = (
        reduce(DataFrame.union, tagged_ids).groupBy("new_hash").agg(*count_exprs)
    )
    return row_counts.join(hash_mapping, "new_hash", "left").select(
        "old_hash", "new_hash", *tables
    )
