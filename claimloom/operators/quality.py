"""Data quality checks and audits. A successful build can still produce wrong data, so its output is validated too."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from claimloom.errors import DataQualityError
from claimloom.functions.masking import shuffle_key
from claimloom.functions.measures import (
    exact_mean,
    coalesce_zero,
    safe_divide,
    sum_points,
)
from claimloom.functions.parsing import parse_date, parse_integer, parse_money
from claimloom.operators.cleaning import version_ranking_columns
from claimloom.operators.staging import staged_beneficiaries, staged_claims
from claimloom.schemas import CLAIM_KEY, PATIENT
from claimloom.session import create_small_df

# The parser for each raw date and numeric field.
CLAIM_PARSERS = {
    "clm_from_dt": parse_date,
    "clm_thru_dt": parse_date,
    "clm_pmt_amt": parse_money,
    "nch_prmry_pyr_clm_pd_amt": parse_money,
    "clm_utlzn_day_cnt": parse_money,
}
ENROLLMENT_PARSERS = {
    "bene_birth_dt": parse_date,
    "bene_smi_cvrage_tot_mons": parse_integer,
}


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def require_checks_passed(checks: DataFrame) -> None:
    """Collect the check results, one per row, and raise ``DataQualityError`` listing any that failed."""
    failed = [check.asDict() for check in checks.collect() if not check.passed]
    if failed:
        raise DataQualityError(f"failed checks: {failed}")


def not_null_tests(df: DataFrame, **columns: str) -> DataFrame:
    """Count nulls in a single scan of ``df``, returning one result row per ``relation_name=column`` argument."""

    def build_test(relation_name: str, column: str) -> Column:
        failures = count_if(col(column).isNull())
        return struct(
            lit(relation_name).alias("relation_name"),
            lit(column).alias("column_name"),
            F.count("*").alias("rows_checked"),
            failures.alias("failures"),
            (failures == 0).alias("passed"),
        )

    return df.agg(
        array(*(build_test(*item) for item in columns.items())).alias("tests")
    ).select(inline("tests"))


def enrollment_id_tests(enrollment: DataFrame, salt: str) -> DataFrame:
    """Check that no enrollment row has a null id, before or after masking."""
    staged = staged_beneficiaries(enrollment, salt, "desynpuf_id")
    return not_null_tests(
        staged, beneficiary_summary="desynpuf_id", stage_beneficiaries=PATIENT
    )


def patient_id_tests(silver: DataFrame, enrollment: DataFrame, salt: str) -> DataFrame:
    """Check that no patient id is null in either source, before or after staging. Required for the Gold build.

    Staging preserves every claim and its id, so one scan of the staged claims also covers Silver.
    """
    claim_tests = not_null_tests(
        staged_claims(silver), claims_bronze_to_silver=PATIENT, stage_claims=PATIENT
    )
    return enrollment_id_tests(enrollment, salt).union(claim_tests)


def profile_mart(mart: DataFrame) -> DataFrame:
    """Return the mart's counts and score statistics, and whether it passes validation.

    A mart with no disease weights fails, as this indicates that no patient matched between claims and enrollment.
    """
    score = col("raw_raf_score")
    disease_weight = col("disease_weight")
    profile = mart.agg(
        F.count("*").alias("row_count"),
        count_distinct(PATIENT).alias("patient_count"),
        exact_mean(score).alias("avg_raf_score"),
        F.max(score).alias("max_raf_score"),
        count_if(score < 0).alias("negative_scores"),
        count_if(disease_weight != 0).alias("rows_with_disease"),
        sum_points(disease_weight).alias("disease_total"),
        count_if(~score.eqNullSafe(col("demographic_weight") + disease_weight)).alias(
            "component_mismatches"
        ),
    )
    violation_count = col("negative_scores") + col("component_mismatches")
    return profile.withColumn(
        "passed", (violation_count == 0) & (col("rows_with_disease") > 0)
    )


def relation_counts(relations: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Count each table's rows and distinct patients per year and overall (``all``).

    ``relations`` maps a table name to its DataFrame and year column.
    """
    labelled = _union_all(
        df.select(
            lit(name).alias("relation_name"),
            explode(array(col(year_col).cast("string"), lit("all"))).alias(
                "year_label"
            ),
            shuffle_key(PATIENT).alias(PATIENT),
            lit(1).alias("rows"),
        )
        for name, (df, year_col) in relations.items()
    )
    total_keys = [{"relation_name": name, "year_label": "all"} for name in relations]
    placeholder_totals = create_small_df(
        labelled.sparkSession, total_keys, "relation_name string, year_label string"
    )
    return (
        labelled.unionByName(placeholder_totals, allowMissingColumns=True)
        .groupBy("relation_name", "year_label")
        .agg(
            F.count("rows").alias("row_count"),
            count_distinct(PATIENT).alias("patient_count"),
        )
    )


def join_overlap(claims: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """Count matched and unmatched join keys by patient and by patient-year. Mismatched salts yield no matches."""
    keys = claims.select(
        PATIENT, col("claim_year").alias("year"), lit(True).alias("is_claim")
    ).union(beneficiaries.select(PATIENT, "file_year", lit(False)))
    patient_years = keys.groupBy(PATIENT, "year").agg(
        bool_or("is_claim").alias("claimed"),
        bool_or(~col("is_claim")).alias("enrolled"),
    )
    patients = patient_years.groupBy(PATIENT).agg(
        count_if("claimed").alias("claim_keys"),
        count_if("enrolled").alias("beneficiary_keys"),
        count_if(col("claimed") & col("enrolled")).alias("matched_keys"),
    )
    claimed = col("claim_keys")
    enrolled = col("beneficiary_keys")
    matched = col("matched_keys")

    def build_level(key_level: str, *counts: Column) -> Column:
        fields = (
            coalesce_zero(count).alias(column)
            for count, column in zip(counts, patients.columns[1:], strict=True)
        )
        return struct(lit(key_level).alias("key_level"), *fields)

    levels = array(
        build_level(
            "patient",
            count_if(claimed > 0),
            count_if(enrolled > 0),
            count_if(claimed * enrolled > 0),
        ),
        build_level("patient_year", F.sum(claimed), F.sum(enrolled), F.sum(matched)),
    )
    overlap = patients.agg(levels.alias("levels")).select(inline("levels"))
    with_unmatched = overlap.withColumns(
        {"claims_only": claimed - matched, "beneficiaries_only": enrolled - matched}
    )
    return with_unmatched.withColumn("match_rate", safe_divide(matched, claimed))


def audit_duplicates(versions: DataFrame) -> DataFrame:
    """Return duplicate or undated claims, with the version that Silver keeps after deduplication."""
    records = versions.groupBy(
        *CLAIM_KEY, "feed_seq", "claim_start_date", "claim_year", "claim_payment_amount"
    ).count()
    undated_count = when(col("claim_start_date").isNull(), col("count")).otherwise(0)
    retained_version = max_by(
        struct("feed_seq", "claim_year"), struct(*version_ranking_columns(records))
    )
    claims = records.groupBy(*CLAIM_KEY).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("record_count"),
        F.sum(undated_count).alias("undated_rows"),
        count_distinct("claim_payment_amount").alias("payment_versions"),
        retained_version["feed_seq"].alias("kept_feed_seq"),
        retained_version["claim_year"].alias("kept_claim_year"),
    )
    is_duplicate = col("row_count") > 1
    is_undated = col("undated_rows") > 0
    finding = (
        when(is_duplicate & is_undated, "both")
        .when(is_duplicate, "duplicate")
        .otherwise("undated")
    )
    return claims.filter(is_duplicate | is_undated).withColumn("finding", finding)


def find_discarded_corrections(versions: DataFrame) -> DataFrame:
    """Return claims whose latest version is dropped in deduplication because its start date is later or null."""

    def build_version_struct(prefix: str) -> Column:
        fields = {
            "feed_seq": "feed_seq",
            "claim_start_date": "start_date",
            "claim_payment_amount": "payment",
        }
        return struct(
            *(
                col(column).alias(f"{prefix}_{field}")
                for column, field in fields.items()
            )
        )

    claims = versions.groupBy(*CLAIM_KEY).agg(
        max_by(
            build_version_struct("kept"), struct(*version_ranking_columns(versions))
        ).alias("kept"),
        max_by(build_version_struct("latest"), "feed_seq").alias("latest"),
    )
    return claims.select(*CLAIM_KEY, "kept.*", "latest.*").filter(
        "kept_feed_seq <> latest_feed_seq"
    )


def profile_fields(
    table_name: str, df: DataFrame, parsers: dict[str, Callable[[Column], Column]]
) -> DataFrame:
    """Count the null, empty, parseable and unparseable values of each field in ``parsers`` in a single scan."""

    def profile_field(name: str, parser: Callable[[Column], Column]) -> Column:
        raw_value = col(name)
        empty_count = count_if(raw_value == "")
        parsed_count = F.count(parser(raw_value))
        return struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            count_if(raw_value.isNull()).alias("null_count"),
            empty_count.alias("empty_count"),
            parsed_count.alias("readable_count"),
            (F.count(raw_value) - empty_count - parsed_count).alias("unreadable_count"),
        )

    profiles = array(*(profile_field(name, parser) for name, parser in parsers.items()))
    return df.agg(profiles.alias("fields")).select(inline("fields"))
