"""Patient ID masking. Claims and enrollment must both use this definition."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    md5,
    sha2,
    substr,
    unhex,
    when,
)

from claimloom.schemas import PATIENT

_DIGEST_BYTES = 32


def redacted_salt_column(spark: SparkSession, salt: str) -> Column:
    """Return the salt as a scalar subquery to keep its value out of query plans.

    A literal would appear in every query plan and leak into event logs and error messages.
    Plans don't print the contents of a single-row table.
    """
    if not salt:
        raise ValueError("a salt is required to mask patient ids")
    return spark.sql("VALUES (?)", args=[salt]).scalar()


def mask_id(raw_id: Column, salt: Column) -> Column:
    """Return the lowercase hex SHA-256 of the ID concatenated with the salt, or null for a null ID.

    Explicit null handling lets Spark evaluate the not-null filters it adds before a join
    against the raw ID, instead of computing each digest twice.
    """
    return when(raw_id.isNotNull(), coalesce(sha2(concat(raw_id, salt), 256), lit("")))


def shuffle_key(masked_id: Column | str) -> Column:
    """Hash a masked ID to a 128-bit shuffle key, a quarter of its original size."""
    return unhex(md5(masked_id))


def pack_ids(df: DataFrame) -> DataFrame:
    """Convert masked IDs from hex to binary, halving their size in a shuffle.

    Values that aren't hex digests are prefixed with padding longer than a digest to prevent collisions.
    """
    patient_id = col(PATIENT)
    is_digest = patient_id.rlike(rf"^[0-9a-f]{{{2 * _DIGEST_BYTES}}}\z")
    padded = concat(lit(bytes(_DIGEST_BYTES + 1)), patient_id.cast("binary"))
    return df.withColumn(PATIENT, when(is_digest, unhex(patient_id)).otherwise(padded))


def pack_digests(df: DataFrame) -> DataFrame:
    """Pack ``mask_id`` output like ``pack_ids``, but skip format validation and preserve the cheap null check."""
    patient_id = col(PATIENT)
    return df.withColumn(
        PATIENT, when(patient_id.isNotNull(), coalesce(unhex(patient_id), lit(b"")))
    )


def unpack_ids(df: DataFrame) -> DataFrame:
    """Convert IDs packed by ``pack_ids`` back to strings."""
    packed = col(PATIENT)
    unpadded = substr(packed, lit(_DIGEST_BYTES + 2)).cast("string")
    return df.withColumn(
        PATIENT,
        when(length(packed) == _DIGEST_BYTES, lower(F.hex(packed))).otherwise(unpadded),
    )
