"""Read and audit the vendor's bulk CSV claim exports, which have no sequence numbers or update timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    bit_xor,
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    lit,
    nullif,
    size,
    substring_index,
    when,
    xxhash64,
)

from claimloom.schemas import RAW_KEY, field_name, quoted
from claimloom.sources.csv_records import read_records, records_of_bodies


def parse_export_table(files_df: DataFrame) -> DataFrame:
    """Parse CSV records from a table with ``file_id``, ``file_name``, ``delivered_at`` and ``body`` columns."""
    return records_of_bodies(
        files_df.selectExpr(
            "file_id AS file", "file_id", "file_name", "delivered_at", "body"
        )
    )


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse CSV records from files on disk. All files get the same ``delivered_at``, so their paths set the order."""
    metadata_cols = {
        "file_id": lit(None).cast("bigint"),
        "file_name": substring_index("file", "/", -1),
        "delivered_at": lit("1970-01-01").cast("timestamp_ntz"),
    }
    return read_records(spark, path).drop("modified").withColumns(metadata_cols)


def audit_exports(records_df: DataFrame) -> DataFrame:
    """Return one audit row per file with its ``header``, number of ``records``, and rejection ``reason``, if any.

    A missing ``file_id`` defaults to a hash of the file name and contents, so a modified file is treated as new.
    """
    header = col("header")
    stats_df = records_df.groupBy(
        "file", "file_id", "file_name", "delivered_at", header
    ).agg(
        count_if(col("record_no") > 0).alias("records"),
        bool_and("is_sound").alias("is_sound"),
        F.max(array_size("fields")).alias("widest"),
        bit_xor(xxhash64("record_no", "fields")).alias("digest"),
    )
    reason = (
        when(header.isNull(), "empty_file")
        .when(~col("is_sound"), "wrong_quotes")
        .when(array_distinct(header) != header, "repeated_column")
        .when(
            size(array_except(lit([name.upper() for name in RAW_KEY]), header)) > 0,
            "missing_id_column",
        )
        .when(col("widest") > size(header), "surplus_fields")
    )
    file_id = coalesce("file_id", xxhash64("file_name", "digest")).alias("file_id")
    return stats_df.select(
        "file",
        file_id,
        "file_name",
        "delivered_at",
        header,
        "records",
        reason.alias("reason"),
    )


def format_extra_fields(columns: list[str]) -> Column:
    """Serialize the non-empty extra columns as ``|``-delimited ``NAME=value`` pairs, sorted by name."""
    pairs = sorted(
        (field_name(column), nullif(col(quoted(column)), lit(""))) for column in columns
    )
    return concat_ws("|", *(concat(lit(f"{name}="), value) for name, value in pairs))
