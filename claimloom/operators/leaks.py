"""Detect raw patient ids that have leaked into masked tables through remarks and other free-text columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    trim,
    upper,
)

from claimloom.functions.masking import redacted_salt_column, mask_id
from claimloom.operators.joins import join_lookup, split_by_bloom_filter
from claimloom.schemas import CLAIM_KEY, PATIENT, quoted
from claimloom.session import stored

_ID = "[0-9A-Fa-f]{16}"
_MENTION = f"(?<![0-9A-Za-z]){_ID}(?![0-9A-Za-z])"


def find_raw_id_leaks(claims: DataFrame, raw_ids: DataFrame, salt: str) -> DataFrame:
    """Return one row per claim and string column that contains a ``desynpuf_id`` value from ``raw_ids``.

    An id is 16 hexadecimal digits, ignoring case and surrounding spaces, and must not be part of a longer
    word. ``names_own_patient`` flags the most severe leaks, which re-identify the row's own patient. Ids and
    mentions are compared as salted hashes, so raw values are never shuffled, stored or returned.

    Only claims that match the id pattern are unpivoted by column. Known ids are prefiltered with a Bloom
    filter, so only mentioned ids and a few false positives are shuffled.
    """
    salt_col = redacted_salt_column(claims.sparkSession, salt)
    raw_id = col("desynpuf_id")

    def normalize_and_hash(text: Column) -> Column:
        return mask_id(upper(trim(text)), salt_col).alias("id")

    string_cols = [name for name, dtype in claims.dtypes if dtype == "string"]
    candidate_claims = claims.filter(
        concat_ws(" ", *map(quoted, string_cols)).rlike(_MENTION)
    )
    unpivoted = candidate_claims.selectExpr(
        *CLAIM_KEY,
        f"posexplode(array({', '.join(map(quoted, string_cols))})) AS (place, text)",
    )
    regex_matches = explode(regexp_extract_all("text", lit(_MENTION), 0))
    extracted = unpivoted.filter(octet_length("text") >= 16).withColumn(
        "run", regex_matches
    )
    column_name = get(lit([name.lower() for name in string_cols]), "place").alias(
        "column_name"
    )
    candidate_mentions = stored(
        extracted.select(*CLAIM_KEY, column_name, normalize_and_hash(col("run")))
    )

    valid_ids = raw_ids.filter(raw_id.rlike(rf"^ *{_ID} *\z")).select(
        raw_id, normalize_and_hash(raw_id)
    )
    prefiltered_ids, _ = split_by_bloom_filter(
        valid_ids, candidate_mentions.select("id").distinct(), ["id"]
    )
    known_ids = stored(
        prefiltered_ids.select(
            mask_id(raw_id, salt_col).alias(PATIENT), "id"
        ).distinct()
    )

    mentions = join_lookup(
        candidate_mentions, known_ids.select("id"), ["id"], "left_semi"
    )
    with_own_id = join_lookup(
        mentions, known_ids.withColumnRenamed("id", "own_id"), [PATIENT], "left"
    )
    return with_own_id.groupBy(*CLAIM_KEY, "column_name").agg(
        count("*").alias("mention_count"),
        count_distinct("id").alias("distinct_ids"),
        bool_or(col("id").eqNullSafe(col("own_id"))).alias("names_own_patient"),
    )
