"""Joins between a large, potentially skewed table and a lookup table."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from claimloom.schemas import PATIENT, quoted
from claimloom.session import Materializer, shuffle_partitions
from claimloom.sources.files import PARQUET_CODEC

BROADCAST_LIMIT_SETTING = "spark.claimloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
SMALL_INPUT_SETTING = "spark.claimloom.smallInputBytes"
DEFAULT_SMALL_INPUT = 16 * 1024 * 1024

# Files this many times smaller than the broadcast limit aren't measured, which saves a job for the risk model's tables.
SURELY_SMALL = 256
# Overhead of a broadcast hash table, in bytes per row and per value.
ROW_OVERHEAD, VALUE_OVERHEAD = 32, 8
# Maximum number of patients in an IN filter, which is pushed down to Parquet statistics and Bloom filters.
FEW_PATIENTS = 1000
# Sample one in this many rows to detect skewed keys.
ROWS_PER_COUNTED_ROW = 64
# 64-bit words and target keys per Bloom filter row. Rows hold more keys if the broadcast limit caps the filter's size.
SIEVE_WORDS, KEYS_PER_SIEVE_ROW = 16, 48


def _source_bytes(table: DataFrame) -> int:
    leaves = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def _broadcast_limit(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def is_small_input(rows: DataFrame) -> bool:
    """Check whether the source is small enough that shuffling or writing it costs less than avoiding that work."""
    return _source_bytes(rows) <= int(
        rows.sparkSession.conf.get(SMALL_INPUT_SETTING, str(DEFAULT_SMALL_INPUT))
    )


def measure_size_bytes(table: DataFrame) -> int:
    """Estimate the table's broadcast size in bytes by scanning its values."""
    size_exprs = (
        f"{VALUE_OVERHEAD}L + zeroifnull(octet_length(string({quoted(name)})))"
        for name in table.columns
    )
    return (
        table.selectExpr(f"sum({ROW_OVERHEAD} + {' + '.join(size_exprs)})").first()[0]
        or 0
    )


def fits_broadcast(table: DataFrame, size_bytes: int | None = None) -> bool:
    """Check whether the table fits the broadcast limit, using ``size_bytes`` if given and measuring it otherwise.

    Spark's own estimate assumes 20 bytes per string and ignores compression, so it is only used to reject a table.
    """
    limit = _broadcast_limit(table)
    if size_bytes is not None:
        return size_bytes <= limit
    if table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() > limit:
        return False
    # This library's Parquet codec can compress repeated strings so well that file size is not a reliable estimate.
    is_compressed = any(f".{PARQUET_CODEC}." in path for path in table.inputFiles())
    return (
        not is_compressed and SURELY_SMALL * _source_bytes(table) <= limit
    ) or measure_size_bytes(table) <= limit


def broadcast_if_small(table: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Hint a broadcast join if the table fits the limit, or a sort-merge join otherwise. For join keys without skew."""
    return (
        broadcast(table) if fits_broadcast(table, size_bytes) else table.hint("merge")
    )


def _key_hash(rows: DataFrame, on: list[str]) -> Column:
    """Hash the join key after casting to the types in ``rows``, so both sides match even if their types differ."""
    return xxhash64(*(col(name).try_cast(rows.schema[name].dataType) for name in on))


def _find_skewed_key_hashes(
    rows: DataFrame, key: Column, salt_hash: Column, num_salts: int
) -> list[int]:
    """Return the hashes of up to ``num_salts`` keys with over ``1 / num_salts`` of the rows. Affects performance only."""
    is_sampled = pmod(xxhash64(key, salt_hash), lit(ROWS_PER_COUNTED_ROW)) == 0
    counts = (
        rows.select(key.alias("key"), is_sampled.alias("is_counted"))
        .filter("is_counted")
        .groupBy("key")
        .count()
    )
    threshold = greatest(
        counts.agg(F.sum("count")).scalar() / num_salts,
        lit(num_salts / ROWS_PER_COUNTED_ROW),
    )
    return [row.key for row in counts.filter(col("count") > threshold).collect()]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str = "inner",
    spread_by: Sequence[Column | str] = (),
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` with skew handling. Supports inner, left, semi and anti joins.

    A small ``lookup`` is broadcast. Otherwise skewed keys are salted with the hash of ``spread_by``
    (all columns by default), and only the lookup rows for those keys are replicated for each salt value.
    Pass ``lookup_bytes`` if the lookup's size is already known.
    """
    if fits_broadcast(lookup, lookup_bytes):
        return rows.join(broadcast(lookup), on, how)
    salt_hash = xxhash64(*(spread_by or map(quoted, rows.columns)))
    salt_col = f"_lane_{uuid.uuid4().hex[:8]}"
    num_salts = 4 * shuffle_partitions(rows.sparkSession)
    key_hash = _key_hash(rows, on)
    is_skewed = key_hash.isin(
        _find_skewed_key_hashes(rows, key_hash, salt_hash, num_salts)
    )
    salted = rows.withColumn(
        salt_col, when(is_skewed, pmod(salt_hash, lit(num_salts))).otherwise(0)
    )
    replicated = lookup.withColumn(
        salt_col, explode(sequence(lit(0), when(is_skewed, num_salts - 1).otherwise(0)))
    )
    return salted.join(replicated.hint("merge"), [*on, salt_col], how).drop(salt_col)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``keys`` and definite non-matches.

    The Bloom filter is a table sized to fit the broadcast limit, in which each key sets three bits of one word.
    The false positive rate grows as more keys share a word. ``keys`` should be materialized and distinct.
    """
    max_buckets = _broadcast_limit(rows) // (2 * ROW_OVERHEAD + 8 * SIEVE_WORDS)
    if max_buckets < 1:
        return rows, rows.limit(0)
    num_buckets = min(keys.count() // KEYS_PER_SIEVE_ROW + 1, max_buckets)

    def assign_bucket(table: DataFrame) -> DataFrame:
        hashed = table.withColumn("_hash", _key_hash(rows, on))
        return hashed.withColumn(
            "_sieve_row", shiftrightunsigned("_hash", 26) % num_buckets
        )

    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(_hash, {shift}) % 64))"
            for shift in (0, 6, 12)
        )
    )
    word_index = (shiftrightunsigned("_hash", 18) % SIEVE_WORDS).cast("int")
    words = array(
        *(bit_or(when(word_index == i, mask).otherwise(0)) for i in range(SIEVE_WORDS))
    )
    bloom_filter = (
        assign_bucket(keys)
        .repartition("_sieve_row")
        .groupBy("_sieve_row")
        .agg(words.alias("_words"))
    )
    joined = assign_bucket(rows).join(broadcast(bloom_filter), "_sieve_row", "left")
    might_match = get("_words", word_index).bitwiseAND(mask).eqNullSafe(mask)
    columns = [*map(quoted, rows.columns)]
    return joined.filter(might_match).select(columns), joined.filter(
        ~might_match
    ).select(columns)


def semi_join(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Semi join with materialized, unskewed ``keys``, shuffling at most the matches and a few false positives."""
    if fits_broadcast(keys):
        return rows.join(broadcast(keys), on, "left_semi")
    return split_by_bloom_filter(rows, keys, on)[0].join(
        keys.hint("merge"), on, "left_semi"
    )


def anti_join(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Anti join with ``keys``, shuffling at most the matches and a few false positives. May scan ``rows`` twice."""
    if fits_broadcast(keys):
        return rows.join(broadcast(keys), on, "left_anti")
    candidates, unmatched = split_by_bloom_filter(rows, keys, on)
    return candidates.join(keys.hint("merge"), on, "left_anti").unionByName(unmatched)


def split_duplicate_candidates(
    rows: DataFrame, on: list[str], materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Split materialized ``rows`` into potential duplicates and rows with a unique key, shuffling only key hashes."""
    hashed = rows.withColumn("_key", xxhash64(*on))
    candidates, unique = split_by_bloom_filter(
        hashed,
        materialize(hashed.groupBy("_key").count().filter("count > 1").drop("count")),
        ["_key"],
    )
    return candidates.drop("_key"), unique.drop("_key")


def _build_patient_filter(patients: DataFrame) -> Column | None:
    """Return an IN filter on patient id, or None if there are too many. Sampling first usually avoids a shuffle."""
    ids = patients.select(PATIENT)
    sample_size = 4 * (FEW_PATIENTS + 1)
    sample = ids.take(sample_size)
    if len(sample) == sample_size and len(set(sample)) <= FEW_PATIENTS:
        sample = ids.distinct().take(FEW_PATIENTS + 1)
    distinct_ids = [patient_id for (patient_id,) in dict.fromkeys(sample)]
    return (
        col(PATIENT).isin(distinct_ids) if len(distinct_ids) <= FEW_PATIENTS else None
    )


def prefilter_by_patients(
    patients: DataFrame, rows: DataFrame, on: Sequence[str] = (PATIENT,)
) -> DataFrame:
    """Keep the rows matching ``patients`` on the ``on`` columns, plus a few false positives, without shuffling them.

    Small patient sets use an IN filter so that predicate pushdown can skip the remaining data.
    """
    predicate = _build_patient_filter(patients)
    return (
        split_by_bloom_filter(rows, patients, list(on))[0]
        if predicate is None
        else rows.filter(predicate)
    )


def filter_by_patients(patients: DataFrame, rows: DataFrame) -> DataFrame:
    """Filter ``rows`` to the given patients, handling skew when one patient has a large share of the claims."""
    predicate = _build_patient_filter(patients)
    spread_by = [name for name in ("claim_id", "feed_seq") if name in rows.columns]
    if predicate is not None:
        return rows.filter(predicate)
    if not spread_by:
        return rows.join(broadcast_if_small(patients), PATIENT, "left_semi")
    return join_lookup(rows, patients, [PATIENT], "left_semi", spread_by)
