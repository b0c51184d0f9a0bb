"""Access to a data directory's input tables and derived models for the named queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimloom import schemas
from claimloom.functions.masking import pack_digests, unpack_ids
from claimloom.operators import cleaning, readmissions, scoring
from claimloom.operators.changes import is_changed_after
from claimloom.operators.conditions import conditions
from claimloom.operators.demographics import demographics
from claimloom.operators.staging import staged_beneficiaries
from claimloom.session import new_scratch_path, stored, workspace
from claimloom.sources import files
from claimloom.sources.enrollment import read_bronze_enrollment
from claimloom.sources.feed import read_feed
from claimloom.sources.lake import Lake
from claimloom.sources.lookups import Lookups, read_lookups

# Spark redacts a config value from its logs when the key contains "secret".
SALT_SETTING = "spark.claimloom.secret.salt"

# Defaults for running the queries on synthetic data: a non-secret salt, and the watermark up to
# which the feed is treated as already loaded.
DEMO_SALT = "demo-salt-2026"
DEMO_WATERMARK = "2026-01-01T00:00:00"


class RawTables:
    """Raw tables stored as ``NAME.parquet``. Models are derived lazily, so a query is one Spark plan."""

    feed_is_table = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def salt(self) -> str:
        """The salt used to mask patient IDs."""
        return self.spark.conf.get(SALT_SETTING, DEMO_SALT)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def feed(self) -> DataFrame:
        """Raw claim records as delivered by the vendor."""
        return self._read("inpatient_claims", schemas.FEED)

    @cached_property
    def enrollment(self) -> DataFrame:
        """Rows from the yearly enrollment files."""
        return self._read("beneficiary_summary", schemas.ENROLLMENT)

    @cached_property
    def pages(self) -> DataFrame:
        """Downloaded pages, one row per file."""
        return self._read("bronze_pages", schemas.PAGES)

    @cached_property
    def enrollment_files(self) -> DataFrame:
        """Delivered enrollment files, one row per file."""
        return self._read("beneficiary_files", schemas.ENROLLMENT_FILES)

    @cached_property
    def export_files(self) -> DataFrame:
        """The vendor's bulk exports, one row per file."""
        return self._read("claim_export_files", schemas.EXPORT_FILES)

    @cached_property
    def load_runs(self) -> DataFrame:
        """The log of past delta loads."""
        return self._read("load_runs", schemas.LOAD_RUNS)

    @cached_property
    def lookups(self) -> Lookups:
        """The crosswalk, hierarchy and weights lookup tables."""
        return read_lookups(self.spark, self.folder)

    def split_feed(self, watermark: str) -> tuple[DataFrame, DataFrame]:
        """Split the feed into the history up to ``watermark`` and the delta after it.

        Records without a timestamp are included in the history.
        """
        return self.feed.filter(~is_changed_after(watermark)), self.feed.filter(
            is_changed_after(watermark)
        )

    @cached_property
    def silver(self) -> DataFrame:
        """Cleaned claims, one row per patient and claim."""
        return cleaning.silver_claims(self.feed, self.salt)

    def sharing_claims(self, *extra_columns: str, packed: bool = False) -> "RawTables":
        """Return these tables with the cleaned claims materialized once, for queries that reuse them.

        The claims include the columns needed for scoring plus ``extra_columns``. For a large feed, only claims
        with duplicate keys are shuffled. With ``packed``, claims, beneficiaries and all models derived from
        them use packed patient IDs.
        """
        tables = RawTables(self.spark, self.folder)
        scoring_columns = ["claim_year", *schemas.DIAGNOSIS_COLUMNS]
        with workspace(self.spark) as materialize:
            claims = cleaning.silver_claims(self.feed, self.salt, materialize)
            if packed:
                claims, tables.beneficiaries = pack_digests(claims), pack_digests(
                    self.beneficiaries
                )
            tables.silver = stored(
                claims.select(*schemas.CLAIM_KEY, *scoring_columns, *extra_columns)
            )
        return tables

    def sharing_stays(self, packed: bool = False) -> "RawTables":
        """Call ``sharing_claims`` with the stay dates, for queries that need both scores and readmission labels."""
        return self.sharing_claims("claim_start_date", "claim_end_date", packed=packed)

    @cached_property
    def beneficiaries(self) -> DataFrame:
        """Masked and typed enrollment rows."""
        return staged_beneficiaries(self.enrollment, self.salt)

    @cached_property
    def demographics(self) -> DataFrame:
        """One row per enrolled patient and year."""
        return demographics(self.beneficiaries)

    @cached_property
    def conditions(self) -> DataFrame:
        """One row per patient, claim year and condition category."""
        return conditions(self.silver, self.lookups.crosswalk, self.lookups.hierarchy)

    @cached_property
    def scored(self) -> DataFrame:
        """The risk score mart with demographic columns."""
        return scoring.scored_patients(
            self.demographics, self.conditions, self.lookups.weights
        )

    @cached_property
    def mart(self) -> DataFrame:
        """One risk score per Community patient and payment year."""
        return self.scored.select(*schemas.PATIENT_PAYMENT_YEAR, *schemas.SCORE_COLUMNS)

    @cached_property
    def labels(self) -> DataFrame:
        """The readmission label for each patient-year with a stay."""
        return readmissions.label_patient_years(self.silver)

    @cached_property
    def training_set(self) -> DataFrame:
        """Scored patient-years with labels. IDs dominate storage and shuffle size, so they are packed internally."""
        tables = self.sharing_stays(packed=True)
        return unpack_ids(readmissions.training_set(tables.scored, tables.labels))


class LakeTables(RawTables):
    """Tables in a lake built by the jobs. Materialized tables are read instead of recomputed."""

    feed_is_table = False

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lake = Lake(spark, folder)

    @cached_property
    def salt(self) -> str:
        """The configured salt. It must be the lake's salt, or new hashes would not match the stored ones."""
        salt = self.spark.conf.get(SALT_SETTING, DEMO_SALT)
        self.lake.require_salt(salt)
        return salt

    def sharing_claims(self, *extra_columns: str, packed: bool = False) -> RawTables:
        """Return ``self``, since lake tables are already materialized and keep their IDs as strings."""
        return self

    @cached_property
    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.lake.bronze_claims, "json", ())

    @cached_property
    def enrollment(self) -> DataFrame:
        return read_bronze_enrollment(self.spark, self.lake.bronze_enrollment)

    @cached_property
    def lookups(self) -> Lookups:
        return read_lookups(self.spark, self.lake.lookups)

    @cached_property
    def silver(self) -> DataFrame:
        return self.lake.silver.read()

    @cached_property
    def beneficiaries(self) -> DataFrame:
        return self.lake.gold["stage_beneficiaries"].read()

    @cached_property
    def demographics(self) -> DataFrame:
        return self.lake.gold["patient_demographics"].read()

    @cached_property
    def scored(self) -> DataFrame:
        return self.lake.gold.scored_patients()

    @cached_property
    def mart(self) -> DataFrame:
        return self.lake.gold["patient_risk_scores"].read()

    @cached_property
    def labels(self) -> DataFrame:
        return self.lake.gold["readmission_labels"].read()

    @cached_property
    def training_set(self) -> DataFrame:
        return readmissions.training_set(self.scored, self.labels)


def open_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """Open a data directory as ``LakeTables`` if it has a Gold layer, otherwise as ``RawTables``."""
    is_lake = files.exists(spark, Lake(spark, data_dir).gold.folder)
    return LakeTables(spark, data_dir) if is_lake else RawTables(spark, data_dir)


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Return a new, empty lake in the shared scratch directory."""
    return Lake(spark, new_scratch_path(spark, "lake"))
