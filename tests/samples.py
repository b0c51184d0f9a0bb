"""Helpers for building small test inputs. All IDs, codes and salts in the tests are synthetic."""

import hashlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom import schemas
from claimloom.operators.joins import BROADCAST_LIMIT_SETTING
from claimloom.sources.lookups import Lookups

SALT = "salt-made-up-for-tests"


def hash_patient_id(patient: str, salt: str = SALT) -> str:
    return hashlib.sha256((patient + salt).encode()).hexdigest()


def create_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from dicts (missing columns are null) or tuples in schema order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def make_claim(
    feed_seq: int,
    patient="P1",
    claim_id="C1",
    start="20240110",
    end="20240112",
    codes=(),
    **fields,
) -> dict:
    """Build a raw claim record with ``codes`` in its leading diagnosis columns."""
    return {
        "feed_seq": feed_seq,
        "desynpuf_id": patient,
        "clm_id": claim_id,
        "clm_from_dt": start,
        "clm_thru_dt": end,
        "clm_pmt_amt": "100.00",
        "updated_at": "2024-02-01T00:00:00",
        **dict(zip(schemas.DIAGNOSIS_COLUMNS, codes, strict=False)),
        **fields,
    }


def create_feed_df(spark: SparkSession, *claims: dict) -> DataFrame:
    return create_df(spark, claims, schemas.FEED)


def person(patient="P1", year=2024, born="19520615", sex="2", months="12") -> dict:
    """Build an enrollment record. Defaults to a 72-year-old woman with 12 months of coverage."""
    return {
        "desynpuf_id": patient,
        "file_year": year,
        "bene_birth_dt": born,
        "bene_sex_ident_cd": sex,
        "bene_smi_cvrage_tot_mons": months,
    }


def create_enrollment_df(spark: SparkSession, *enrollments: dict) -> DataFrame:
    return create_df(spark, enrollments, schemas.ENROLLMENT)


def create_sample_lookups(spark: SparkSession) -> Lookups:
    """Build lookups mapping code ``Dn`` to HCC n. HCC 1 suppresses 2 and 2 suppresses 3, with no (1, 3) rule."""
    community_weights = {
        "F70_74": "0.3",
        "M70_74": "0.4",
        "HCC1": "1",
        "HCC2": "0.2",
        "HCC3": "0.03",
        "HCC4": "0.004",
    }
    weight_rows = [
        (f"C_{code}", Decimal(weight), "Community", code)
        for code, weight in community_weights.items()
    ]
    return Lookups(
        create_df(
            spark,
            [(f"D{category}", category) for category in (1, 2, 3, 4, 5, 178)],
            schemas.CROSSWALK,
        ),
        create_df(spark, [(1, 2), (2, 3)], schemas.HIERARCHY),
        create_df(
            spark,
            [*weight_rows, ("I_HCC1", Decimal(9), "Institutional", "HCC1")],
            schemas.WEIGHTS,
        ),
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_files(directory: Path, file_contents: dict[str, str]) -> str:
    for name, content in file_contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def list_data_files(directory: str | Path) -> set[Path]:
    """Return the part files Spark would read, skipping path components that start with ``.`` or ``_``."""
    part_files = Path(directory).rglob("part-*")
    return {
        path
        for path in part_files
        if not any(part[0] in "._" for part in path.relative_to(directory).parts)
    }


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config. It is unset on exit, so it must start at its default."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Treat every table as too large to broadcast."""
    with setting(spark, BROADCAST_LIMIT_SETTING, "-1"), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        yield
