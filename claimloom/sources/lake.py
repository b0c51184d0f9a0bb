"""Storage locations and schemas of the lakehouse tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimloom import schemas
from claimloom.sources import files, salts
from claimloom.sources.enrollment import read_bronze_enrollment
from claimloom.sources.feed import read_feed
from claimloom.sources.year_table import YearTable

# Year partition column and schema for each Gold table.
GOLD_TABLES = {
    "stage_claims": ("claim_year", schemas.STAGED_CLAIMS),
    "stage_beneficiaries": ("file_year", schemas.STAGED_BENEFICIARIES),
    "patient_demographics": ("payment_year", schemas.DEMOGRAPHICS),
    "condition_flags": ("claim_year", schemas.CONDITION_FLAGS),
    "condition_flags_suppressed": ("claim_year", schemas.CONDITION_FLAGS),
    "patient_risk_scores": ("payment_year", schemas.RISK_SCORES),
    "readmission_labels": ("claim_year", schemas.READMISSION_LABELS),
    "readmission_predictions": ("payment_year", schemas.READMISSION_PREDICTIONS),
}


def silver_table(spark: SparkSession, path: str) -> YearTable:
    """Return the Silver claims table at ``path``."""
    return YearTable(
        spark, path, "claim_year", schemas.SILVER, tuple(schemas.CLAIM_KEY)
    )


@dataclass(frozen=True)
class Gold:
    """The Gold layer, stored as one subdirectory per table."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> YearTable:
        key_cols = (
            tuple(schemas.CLAIM_KEY) if name == "stage_claims" else (schemas.PATIENT,)
        )
        return YearTable(
            self.spark, f"{self.folder}/{name}", *GOLD_TABLES[name], key_cols
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        self[name].replace_all(df)
        return self[name].read()

    def scored_patients(self) -> DataFrame:
        """Join the risk score mart with patient demographics."""
        scores_df = self["patient_risk_scores"].read()
        demographics_df = self["patient_demographics"].read()
        return scores_df.join(demographics_df, schemas.PATIENT_PAYMENT_YEAR)


class Lake:
    """The standard layout of all layers under one root directory. Raw patient IDs are stored only in ``bronze``."""

    def __init__(self, spark: SparkSession, root_dir: str):
        self.spark = spark
        self.bronze_claims = f"{root_dir}/bronze/claims"
        self.bronze_enrollment = f"{root_dir}/bronze/enrollment"
        self.bronze_exports = f"{root_dir}/bronze/exports"
        self.lookups = f"{root_dir}/lookups"
        self.runs = f"{root_dir}/runs"
        self.silver = silver_table(spark, f"{root_dir}/silver/claims")
        self.gold = Gold(spark, f"{root_dir}/gold")

    def raw_ids(self) -> DataFrame:
        """Return the ``desynpuf_id`` of every claim and enrollment row in Bronze."""
        ids_df = read_feed(self.spark, self.bronze_claims, "json", ()).select(
            "desynpuf_id"
        )
        if not files.exists(self.spark, self.bronze_enrollment):
            return ids_df
        return ids_df.union(
            read_bronze_enrollment(self.spark, self.bronze_enrollment).select(
                "desynpuf_id"
            )
        )

    def masked_tables(self) -> dict[str, YearTable]:
        """Return all existing tables with masked patient IDs (Silver and Gold), keyed by name."""
        tables = {"silver_claims": self.silver} | {
            name: self.gold[name] for name in GOLD_TABLES
        }
        return {
            name: table
            for name, table in tables.items()
            if files.exists(self.spark, table.path)
        }

    def require_salt(self, salt: str) -> None:
        """Raise ``DataQualityError`` unless ``salt`` is valid for every masked table in the lake."""
        table_paths = {
            self.silver.path,
            *(table.path for table in self.masked_tables().values()),
        }
        salts.require_salt(self.spark, salt, *sorted(table_paths))
