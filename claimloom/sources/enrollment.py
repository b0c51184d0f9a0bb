"""Parse raw yearly enrollment CSV files, and read and write the year-partitioned Bronze table.

Each file has its own header and may be malformed. Spark's CSV reader supports neither per-file
headers nor field counts, so raw files are read as text lines and parsed here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    xxhash64,
)

from claimloom.operators.joins import join_lookup
from claimloom.schemas import ENROLLMENT_FIELDS, string_schema
from claimloom.sources.catalog import register_table
from claimloom.sources.csv_records import split_fields
from claimloom.sources.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from claimloom.sources.swaps import source_file_column

SCORING_FIELDS = [
    "bene_birth_dt",
    "bene_sex_ident_cd",
    "bene_smi_cvrage_tot_mons",
    "desynpuf_id",
]
# Values may contain line breaks, so Bronze files aren't splittable. This limit keeps each file near 64 MiB.
ROWS_PER_BRONZE_FILE = 400_000

_FILE_FACTS = [
    "file_id",
    "file_year",
    "header_fields",
    "missing_columns",
    "is_accepted",
]
_BRONZE_SCHEMA = f"{string_schema(['file_id', *ENROLLMENT_FIELDS])}, year int"
# Nulls are written as empty fields and empty strings as "". They only round-trip if the
# reader's nullValue is something other than the empty string.
_BRONZE_READ_OPTIONS = {**CSV_READ_OPTIONS, "nullValue": "<no value was delivered>"}


def _file_header_metadata(header: Column) -> list[Column]:
    """Derive file metadata columns from the file name and header line."""
    column_names = coalesce(split_fields(lower(header)), array())
    year = regexp_extract("file_name", r"^(\d{4})_", 1).try_cast("int")
    return [
        col("file_id"),
        col("file_name"),
        year.alias("file_year"),
        size(column_names).alias("header_fields"),
        array_join(array_except(lit(SCORING_FIELDS), column_names), ",").alias(
            "missing_columns"
        ),
        (year.isNotNull() & (column_names == lit(ENROLLMENT_FIELDS))).alias(
            "is_accepted"
        ),
    ]


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode (``file_id``, ``file_name``, ``body``) rows into one row per data ``line``, with file metadata.

    A file with no data lines yields one row with a null ``line``.
    """
    lines = col("lines")
    return (
        files.withColumn(
            "lines", array_remove(split(coalesce("body", lit("")), r"\r?\n"), "")
        )
        .select(*_file_header_metadata(get(lines, 0)), lines)
        .select(
            *_FILE_FACTS,
            "file_name",
            explode_outer(F.slice(lines, 2, size(lines))).alias("line"),
        )
    )


def read_enrollment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read enrollment files of any size from disk, with the same output schema as ``explode_file_lines``.

    Large files are split across tasks. ``file_id`` is a hash of the file name, and lines that match
    the header are set to null.
    """
    raw_df = spark.read.text(folder, lineSep="\n").select(
        xxhash64("_metadata.file_name").alias("file_id"),
        "_metadata.file_name",
        "_metadata.file_block_start",
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    non_empty_df = raw_df.filter(col("line") != "")
    headers_df = (
        non_empty_df.filter(col("file_block_start") == 0)
        .withColumn("place", monotonically_increasing_id())
        .groupBy("file_id", "file_name")
        .agg(min_by("line", "place").alias("header"))
        .select(*_file_header_metadata(col("header")), "header")
    )
    lines_df = join_lookup(
        non_empty_df.select("file_id", "line"), headers_df, ["file_id"]
    )
    return lines_df.select(
        *_FILE_FACTS, "file_name", nullif("line", "header").alias("line")
    )


def audit_files(lines_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one audit row per file with its year, missing columns, malformed line count and acceptance status."""
    is_malformed = array_size(split_fields(col("line"))) != col("header_fields")
    by_file = lines_df.groupBy(*_FILE_FACTS, *extra_cols)
    counts_df = by_file.agg(
        count("line").alias("data_lines"), count_if(is_malformed).alias("bad_lines")
    )
    return counts_df.select(
        *_FILE_FACTS[:-1], "data_lines", "bad_lines", "is_accepted", *extra_cols
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return lines from accepted files that have the wrong number of ``fields``. They may contain raw IDs."""
    field_counts_df = lines_df.filter("is_accepted").withColumn(
        "fields", array_size(split_fields(col("line")))
    )
    return field_counts_df.filter("fields <> header_fields").select(
        "file_id", "file_name", "fields", "line"
    )


def accepted_rows(lines_df: DataFrame) -> DataFrame:
    """Parse accepted files' lines with the expected field count into string columns. Empty fields become null."""
    # Filters aren't pushed down through a generator, so each line is split only once.
    fields = explode(array(split_fields(col("line")))).alias("fields")
    return (
        lines_df.filter("is_accepted")
        .select("file_id", "file_year", fields)
        .filter(array_size("fields") == len(ENROLLMENT_FIELDS))
        .selectExpr(
            "file_id",
            "file_year",
            *(
                f"nullif(fields[{index}], '') AS {name}"
                for index, name in enumerate(ENROLLMENT_FIELDS)
            ),
        )
    )


def bronze_enrollment_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that partitions enrollment rows by ``file_year`` into ``year=YYYY`` directories."""
    file_id = col("file_id") if "file_id" in rows.columns else lit(None)
    year = col("file_year").alias("year")
    output_df = rows.select(
        file_id.cast("string").alias("file_id"), *ENROLLMENT_FIELDS, year
    )
    writer = output_df.write.format("csv").partitionBy("year")
    return writer.options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_BRONZE_FILE)


def _select_enrollment_columns(bronze: DataFrame, *extra_cols: Column) -> DataFrame:
    return bronze.select(
        col("file_id").cast("bigint"),
        col("year").alias("file_year"),
        *ENROLLMENT_FIELDS,
        *extra_cols,
    )


def _scan_bronze(
    spark: SparkSession, folder: str, only_files: Sequence[str] = ()
) -> DataFrame:
    reader = spark.read.schema(_BRONZE_SCHEMA).options(
        **_BRONZE_READ_OPTIONS, basePath=folder
    )
    return reader.csv([f"{folder}/{name}" for name in only_files] or folder)


def read_bronze_enrollment(
    spark: SparkSession, folder: str, only_files: Sequence[str] = ()
) -> DataFrame:
    """Read Bronze enrollment rows, deriving ``file_year`` from the partition path."""
    return _select_enrollment_columns(_scan_bronze(spark, folder, only_files))


def read_enrollment_with_source_file(spark: SparkSession, folder: str) -> DataFrame:
    """Read Bronze enrollment rows along with each row's source file."""
    return _select_enrollment_columns(_scan_bronze(spark, folder), source_file_column())


def register_bronze_enrollment(
    spark: SparkSession, folder: str, name: str
) -> DataFrame:
    """Register the year partitions as one external table with string data columns, and return its rows."""
    schema = _scan_bronze(spark, folder).schema
    return _select_enrollment_columns(
        register_table(spark, name, folder, "csv", schema, "year", _BRONZE_READ_OPTIONS)
    )
