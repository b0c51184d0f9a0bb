"""The three lookup tables that define the risk model: code crosswalk, hierarchy and weights."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimloom import schemas
from claimloom.session import run_concurrently, workspace
from claimloom.sources.files import CSV_READ_OPTIONS

LOOKUP_SCHEMAS = {
    "icd9_crosswalk": schemas.CROSSWALK,
    "hcc_hierarchy": schemas.HIERARCHY,
    "hcc_weights": schemas.WEIGHTS,
}


class Lookups(NamedTuple):
    """The ICD-9 to HCC crosswalk, the HCC suppression hierarchy and the scoring weights."""

    crosswalk: DataFrame
    hierarchy: DataFrame
    weights: DataFrame


def read_lookups(spark: SparkSession, folder: str) -> Lookups:
    """Read the lookup tables stored as ``NAME.parquet`` in ``folder``."""
    return Lookups(
        *(
            spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")
            for name, schema in LOOKUP_SCHEMAS.items()
        )
    )


def read_lookup_csv(
    spark: SparkSession, crosswalk_path: str, hierarchy_path: str, weights_path: str
) -> Lookups:
    """Read the lookup tables from three CSV files. A header mismatch or malformed value fails the read.

    Schemas are explicit because inference would strip leading zeros from the codes.
    """
    sources = zip(
        (crosswalk_path, hierarchy_path, weights_path),
        LOOKUP_SCHEMAS.values(),
        strict=True,
    )
    return Lookups(
        *(
            spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
            for path, schema in sources
        )
    )


def store_lookups(lookups: Lookups, folder: str) -> Lookups:
    """Overwrite the three stored lookup tables and return them.

    All three are materialized first, so a corrupt input file leaves the stored model unchanged
    and the inputs can be read from ``folder`` itself.
    """
    spark = lookups.crosswalk.sparkSession
    with workspace(spark) as materialize:
        materialized = run_concurrently(
            spark, *(partial(materialize, table) for table in lookups)
        )
        writes = [
            partial(table.write.mode("overwrite").parquet, f"{folder}/{name}.parquet")
            for name, table in zip(LOOKUP_SCHEMAS, materialized, strict=True)
        ]
        run_concurrently(spark, *writes)
    return read_lookups(spark, folder)


def list_lookups(lookups: Lookups) -> DataFrame:
    """Union the three tables, tagging each row with ``table_name`` and filling missing columns with null."""
    crosswalk, hierarchy, weights = (
        table.select(lit(name).alias("table_name"), "*")
        for name, table in zip(LOOKUP_SCHEMAS, lookups, strict=True)
    )
    return crosswalk.unionByName(hierarchy, allowMissingColumns=True).unionByName(
        weights, allowMissingColumns=True
    )
