"""Record and validate the salt fingerprint stored alongside every masked table.

Rows masked with a different salt match no stored patient: a merge would duplicate the claims, and a Gold build would
score every patient as healthy, both silently. Every job therefore compares fingerprints before it writes.
"""

import hashlib
from functools import lru_cache

from pyspark.sql import SparkSession

from claimloom.errors import DataQualityError
from claimloom.sources import files

_ROTATION_IN_PROGRESS = "a rotation has begun"


@lru_cache(maxsize=4)
def _fingerprint(salt: str) -> str:
    """Return a one-way hash that identifies the salt without revealing it."""
    return hashlib.pbkdf2_hmac("sha256", salt.encode(), b"claimloom", 100_000).hex()


def _record_fingerprint(spark: SparkSession, table: str, fingerprint: str) -> None:
    if files.read_last_log_entry(spark, f"{table}/_salt") != fingerprint:
        files.append_log_entry(spark, f"{table}/_salt", fingerprint)


def accepts_salt(spark: SparkSession, salt: str, table: str) -> bool:
    """Return whether the table was last masked with this salt, is empty, or has no fingerprint."""
    stored_fingerprint = files.read_last_log_entry(spark, f"{table}/_salt")
    return stored_fingerprint in (None, _fingerprint(salt)) or not files.list_names(
        spark, table
    )


def require_salt(spark: SparkSession, salt: str, *tables: str) -> None:
    """Raise ``DataQualityError`` unless all the tables accept the salt."""
    if mismatched := [
        table for table in tables if not (salt and accepts_salt(spark, salt, table))
    ]:
        raise DataQualityError(
            f"this isn't the salt of {', '.join(mismatched)}, or its rotation is unfinished"
        )


def register_salt(spark: SparkSession, salt: str, *tables: str) -> None:
    """Validate the salt before a write and record its fingerprint, so the tables reject any other salt."""
    require_salt(spark, salt, *tables)
    change_salt(spark, salt, *tables)


def change_salt(spark: SparkSession, salt: str | None, *tables: str) -> None:
    """Make the tables accept only this salt. ``None`` marks a rotation in progress, which rejects every salt."""
    for table in tables:
        _record_fingerprint(
            spark, table, _ROTATION_IN_PROGRESS if salt is None else _fingerprint(salt)
        )
