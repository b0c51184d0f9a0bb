"""Map diagnosis codes to condition categories per patient-year and apply hierarchy suppression.

Conditions use long format, one row each. A patient-year's categories are collected into a set before the
shuffle; it has at most ``MAX_CATEGORY`` elements, regardless of how many claims the patient has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    explode_outer,
    lit,
    posexplode,
    when,
)

from claimloom.operators.joins import join_lookup
from claimloom.schemas import (
    CLAIM_KEY,
    DIAGNOSIS_COLUMNS,
    MAX_CATEGORY,
    PATIENT,
    PATIENT_CLAIM_YEAR,
    flag_column,
)


def unpivot_diagnoses(claims: DataFrame) -> DataFrame:
    """Unpivot diagnoses in a single scan to one row per claim and ``slot`` with a non-null ``icd9_code``."""
    slots = claims.select(
        "*", posexplode(array(*DIAGNOSIS_COLUMNS)).alias("slot", "icd9_code")
    )
    return (
        slots.filter(col("icd9_code").isNotNull())
        .withColumn("slot", col("slot") + 1)
        .drop(*DIAGNOSIS_COLUMNS)
    )


def categorized_diagnoses(claims: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return all diagnoses with their ``cc_category``, which is null for unmapped codes."""
    return join_lookup(
        unpivot_diagnoses(claims), crosswalk, ["icd9_code"], "left", spread_by=CLAIM_KEY
    )


def scored_diagnoses(claims: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return the diagnoses that map to a category in the risk model."""
    scored_codes = crosswalk.filter(col("cc_category").between(1, MAX_CATEGORY))
    return join_lookup(
        unpivot_diagnoses(claims), scored_codes, ["icd9_code"], spread_by=CLAIM_KEY
    )


def apply_hierarchy(conditions: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Add ``suppressed_by``: the lowest-numbered direct parent of ``cc_category`` in the ``shown`` array.

    A parent suppresses its children even if it is itself suppressed. Only explicitly listed pairs apply.
    """
    parents = hierarchy.groupBy(col("excluded_hcc").alias("cc_category")).agg(
        collect_set("parent_hcc").alias("parents")
    )
    with_parents = join_lookup(
        conditions, parents, ["cc_category"], "left", spread_by=[PATIENT]
    )
    return with_parents.withColumn(
        "suppressed_by", array_min(array_intersect("parents", "shown"))
    )


def is_active() -> Column:
    """Check whether a condition is unsuppressed and therefore counts towards the score."""
    return col("suppressed_by").isNull()


def explode_condition_sets(category_sets: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Explode ``shown`` into one row per category, adding ``parents`` and ``suppressed_by``."""
    return apply_hierarchy(
        category_sets.withColumn("cc_category", explode("shown")), hierarchy
    )


def conditions(
    claims: DataFrame, crosswalk: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Return one row per patient, claim year and category, using a single shuffle on patient and year."""
    categories = collect_set("cc_category").alias("shown")
    return explode_condition_sets(
        scored_diagnoses(claims, crosswalk)
        .groupBy(*PATIENT_CLAIM_YEAR)
        .agg(categories),
        hierarchy,
    )


def aggregate_conditions(
    claims: DataFrame, crosswalk: DataFrame, hierarchy: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Return the same rows as ``conditions``, with aggregates over each condition's supporting diagnoses."""
    aggregated = (
        scored_diagnoses(claims, crosswalk)
        .groupBy(*PATIENT_CLAIM_YEAR, "cc_category")
        .agg(*agg_exprs)
    )
    categories = collect_list("cc_category").over(
        Window.partitionBy(*PATIENT_CLAIM_YEAR)
    )
    return apply_hierarchy(aggregated.withColumn("shown", categories), hierarchy)


def documented_conditions(
    claims: DataFrame, crosswalk: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Return conditions with their number of supporting claims and earliest claim date."""
    claim_count = count_distinct("claim_id").alias("claim_count")
    first_date = F.min("claim_start_date").alias("first_claim_date")
    return aggregate_conditions(claims, crosswalk, hierarchy, claim_count, first_date)


def condition_sets(conditions: DataFrame) -> DataFrame:
    """Collect arrays of all (``shown``) and unsuppressed (``active``) categories per patient and claim year."""
    return conditions.groupBy(*PATIENT_CLAIM_YEAR).agg(
        collect_list("cc_category").alias("shown"),
        collect_list(when(is_active(), col("cc_category"))).alias("active"),
    )


def active_conditions(category_sets: DataFrame) -> DataFrame:
    """Explode the output of ``condition_sets`` into one row per condition that counts towards the score."""
    null_suppressed_by = lit(None).cast("int").alias("suppressed_by")
    return category_sets.select(
        *PATIENT_CLAIM_YEAR, explode("active").alias("cc_category"), null_suppressed_by
    )


def to_flag_columns(
    category_sets: DataFrame, array_column: str, max_category: int = MAX_CATEGORY
) -> DataFrame:
    """Convert an array of categories to wide format, with one 0/1 ``hcc_N`` column per category."""
    flag_exprs = [
        f"CAST(array_contains({array_column}, {category}) AS INT) AS {flag_column(category)}"
        for category in range(1, max_category + 1)
    ]
    return category_sets.selectExpr(*PATIENT_CLAIM_YEAR, *flag_exprs)


def suppress_flags(
    flags: DataFrame, hierarchy: DataFrame, max_category: int = MAX_CATEGORY
) -> DataFrame:
    """Apply the hierarchy to a wide-format flag table. Rows with no flags set are kept."""
    categories_sql = ", ".join(
        f"IF({flag_column(category)} = 1, {category}, NULL)"
        for category in range(1, max_category + 1)
    )
    category_sets = flags.selectExpr(
        *PATIENT_CLAIM_YEAR, f"array_compact(array({categories_sql})) AS shown"
    )
    with_suppression = apply_hierarchy(
        category_sets.withColumn("cc_category", explode_outer("shown")), hierarchy
    )
    return to_flag_columns(condition_sets(with_suppression), "active", max_category)
