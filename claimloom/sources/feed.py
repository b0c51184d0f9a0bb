"""Read the claims feed from Parquet, CSV or JSON Lines, with schema inference and upper- or lowercase field names."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    from_json,
    get,
    inline,
    json_object_keys,
    lit,
    map_keys,
    monotonically_increasing_id,
    raise_error,
    size,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from claimloom.errors import DataQualityError
from claimloom.functions.arrival import (
    arrival_key,
    file_sort_key_from_parts,
    parse_path_parts,
)
from claimloom.functions.parsing import parse_stamp
from claimloom.operators.joins import fits_broadcast, is_small_input, measure_size_bytes
from claimloom.schemas import (
    ARRIVAL,
    FEED_FIELDS,
    RAW_KEY,
    feed_schema,
    extra_field_names,
    quoted,
)
from claimloom.sources import csv_records
from claimloom.sources.spellings import FieldAliases

FEED_FORMATS = ("parquet", "json", "csv")
MAX_FIELDS = 2000

_DEFAULT_FIELD_ALIASES = [
    alias for name in FEED_FIELDS for alias in (name, name.upper())
]
_FILE_METADATA_EXPRS = [
    "_metadata.file_path AS _file",
    "_metadata.file_modification_time AS _modified",
]
_LOCATION_COLUMNS = ["_file", "_modified", "_block", "_place"]
_SCHEMA_CHANGE_MESSAGE = "has fields, or lacks record numbers, unlike the files at the stream's start; start it again to take them"

Reader = DataFrameReader | DataStreamReader


def _require(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Fail the read if any row doesn't satisfy ``condition``. The error includes the file path but not the record."""
    error = raise_error(concat_ws(" ", "_file", lit(message)))
    return df.filter(when(condition, True).otherwise(error))


def _json_lines(reader: Reader, path: str | list[str]) -> DataFrame:
    return reader.text(path, recursiveFileLookup=True).filter(col("value").rlike(r"\S"))


def _monotonic_id(lines_df: DataFrame) -> Column:
    """Return an ID that increases within each task. Streams use a UDF because they don't support the built-in."""

    def generate_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offset = 0
        for batch in batches:
            yield pa.array(np.arange(offset, offset := offset + len(batch)))

    if lines_df.isStreaming:
        return arrow_udf(generate_ids, "bigint").asNondeterministic()("_block")
    return monotonically_increasing_id()


def _from_json(
    lines_df: DataFrame, aliases: FieldAliases, fail_on_new_fields: bool
) -> DataFrame:
    parsed = from_json(
        "value",
        f"{aliases.as_spelled}, _damage string",
        {"columnNameOfCorruptRecord": "_damage"},
    )
    source_df = lines_df.selectExpr(
        "value", *_FILE_METADATA_EXPRS, "_metadata.file_block_start AS _block"
    )
    if fail_on_new_fields:
        unknown_fields = array_except(json_object_keys("value"), lit(aliases.all))
        source_df = _require(
            source_df, get(unknown_fields, 0).isNull(), _SCHEMA_CHANGE_MESSAGE
        )
    indexed_df = source_df.withColumn(
        "_place", _monotonic_id(lines_df) if ARRIVAL in aliases.columns else lit(0)
    )
    # Filters aren't pushed down through a generator, so each line is parsed only once.
    records_df = indexed_df.select(
        "*",
        inline(array(parsed.cast(f"struct<{aliases.by_position}, _damage string>"))),
    )
    valid_df = _require(
        records_df,
        col("_damage").isNull(),
        "has a line that isn't a JSON object; read it as pages",
    )
    return valid_df.selectExpr(*_LOCATION_COLUMNS, *aliases.merged())


def _from_csv(
    read_fn: Callable[[Sequence[str]], DataFrame],
    aliases: FieldAliases,
    fail_on_new_fields: bool,
) -> DataFrame:
    """Read feed records from CSV, where nulls and empty values are indistinguishable and both become empty strings."""
    header_aliases = FieldAliases(name.upper() for name in aliases.all)
    names = header_aliases.all
    header = col("header")
    source_df = (
        read_fn(names)
        .filter("record_no > 0")
        .withColumnsRenamed({"file": "_file", "modified": "_modified"})
    )
    is_valid = (
        col("is_sound") & (size("fields") == size(header)) & col("has_distinct_names")
    )
    source_df = _require(
        source_df,
        is_valid,
        "repeats a column, or has a record with wrong quotes or field count",
    )
    if fail_on_new_fields:
        source_df = _require(
            source_df,
            size(array_except(header, lit(names))) == 0,
            _SCHEMA_CHANGE_MESSAGE,
        )
    field_cols = (
        csv_records.field_at_position(index).alias(f"_{index}")
        for index in range(len(names))
    )
    projected_df = source_df.select("_file", "_modified", "record_no", *field_cols)
    return projected_df.selectExpr(
        "_file",
        "_modified",
        "0 AS _block",
        "record_no AS _place",
        *header_aliases.merged(),
    )


def _from_parquet(
    reader: Reader,
    path: str | list[str],
    aliases: FieldAliases,
    file_schema: StructType,
) -> DataFrame:
    """Read Parquet using the types in ``file_schema``, then cast all fields but the sequence number to string."""
    column_aliases = FieldAliases(name.lower() for name in aliases.all)
    target_schema = StructType.fromDDL(
        feed_schema(extra_field_names(column_aliases.all))
    )
    file_fields = {f.name.lower(): f for f in file_schema}
    read_schema = StructType(
        [file_fields.get(field.name, field) for field in target_schema]
    )
    casts = (
        f"try_cast({quoted(f.name)} AS {f.dataType.simpleString()}) AS _{i}"
        for i, f in enumerate(target_schema)
    )
    source_df = reader.load(path, "parquet", read_schema, recursiveFileLookup=True)
    projected_df = source_df.selectExpr(
        *_FILE_METADATA_EXPRS, "0 AS _block", "_metadata.row_index AS _place", *casts
    )
    return projected_df.selectExpr(*_LOCATION_COLUMNS, *column_aliases.merged())


def _parquet_schema(spark: SparkSession, path: str | list[str]) -> StructType:
    reader = spark.read.options(recursiveFileLookup=True, mergeSchema=True)
    input_files = spark.read.load(
        path, "parquet", "feed_seq bigint", recursiveFileLookup=True
    ).inputFiles()
    return reader.load(path, "parquet").schema if input_files else StructType()


def distinct_names(names_df: DataFrame) -> list[str]:
    """Collect the sorted, distinct field names from a DataFrame with a single array column."""
    names = (
        names_df.select(explode(names_df.columns[0]))
        .distinct()
        .limit(MAX_FIELDS + 1)
        .collect()
    )
    if len(names) > MAX_FIELDS:
        raise DataQualityError(
            f"the files have over {MAX_FIELDS} different fields, so they can't be claims"
        )
    return sorted(name for (name,) in names)


def _collect_field_names(df: DataFrame, names: Column, feed_seq: Column) -> list[str]:
    """Collect the field names across all rows, adding ``ARRIVAL`` if any row lacks a valid sequence number."""
    names_with_arrival = when(
        feed_seq.try_cast("bigint").isNull(), array_append(names, ARRIVAL)
    )
    return distinct_names(df.select(coalesce(names_with_arrival, names).alias("names")))


def _resolve_field_aliases(
    names: list[str], path: str | list[str], is_stream: bool
) -> FieldAliases:
    """Merge default and inferred fields. A stream with no files yet gets ``ARRIVAL`` in case ``feed_seq`` is absent."""
    if names and not set(RAW_KEY) & {name.lower() for name in names}:
        raise DataQualityError(
            f"no record in {path} has a field {' or '.join(RAW_KEY)}"
        )
    return FieldAliases(
        [*_DEFAULT_FIELD_ALIASES, *([ARRIVAL] if is_stream and not names else names)]
    )


def _read_with_location(
    spark: SparkSession,
    reader: Reader,
    path: str | list[str],
    file_format: str,
    aliases: FieldAliases | None,
) -> DataFrame:
    """Read records with their ``_LOCATION_COLUMNS``. Without ``aliases``, an initial pass infers the fields."""
    is_stream = isinstance(reader, DataStreamReader)
    fail_on_new_fields = is_stream and not aliases
    resolve_aliases = partial(_resolve_field_aliases, path=path, is_stream=is_stream)
    if file_format == "json":
        if not aliases:
            maps_df = _json_lines(spark.read, path).select(
                from_json("value", "map<string,string>").alias("record")
            )
            aliases = resolve_aliases(
                _collect_field_names(
                    maps_df,
                    map_keys("record"),
                    coalesce("record.feed_seq", "record.FEED_SEQ"),
                )
            )
        return _from_json(_json_lines(reader, path), aliases, fail_on_new_fields)
    if file_format == "csv":
        read_batch = csv_records.create_record_reader(spark, path)
        if not aliases:
            records_df = read_batch(["FEED_SEQ"]).filter("record_no > 0")
            aliases = resolve_aliases(
                _collect_field_names(
                    records_df, col("header"), csv_records.field_at_position(0)
                )
            )
        return _from_csv(
            (
                partial(csv_records.stream_records, reader, path)
                if is_stream
                else read_batch
            ),
            aliases,
            fail_on_new_fields,
        )
    schema = StructType() if aliases else _parquet_schema(spark, path)
    if not aliases:
        missing_seq_df = _from_parquet(
            spark.read, path, FieldAliases(FEED_FIELDS), schema
        ).filter("feed_seq IS NULL")
        aliases = resolve_aliases(
            schema.names + ([] if missing_seq_df.isEmpty() else [ARRIVAL])
        )
    return _from_parquet(reader, path, aliases, schema)


def _with_path_parts(df: DataFrame, path: str | list[str]) -> tuple[DataFrame, Column]:
    """Return the DataFrame and its parsed path column. Large batches parse once per file if the lookup can be broadcast."""
    path_parts = parse_path_parts(col("_file"))
    if df.isStreaming or is_small_input(df):
        return df, path_parts
    files_df = df.sparkSession.read.load(
        path, "binaryFile", recursiveFileLookup=True
    ).selectExpr(*_FILE_METADATA_EXPRS)
    lookup_df = files_df.select("_file", path_parts.alias("_path_parts"))
    if not fits_broadcast(lookup_df, measure_size_bytes(lookup_df)):
        return df, path_parts
    return df.join(broadcast(lookup_df), "_file", "left"), col("_path_parts")


def _load(
    spark: SparkSession,
    reader: Reader,
    path: str | list[str],
    file_format: str,
    extra_fields: Sequence[str] | None,
) -> DataFrame:
    aliases = (
        None
        if extra_fields is None
        else FieldAliases([*_DEFAULT_FIELD_ALIASES, *extra_fields])
    )
    df = _read_with_location(spark, reader, path, file_format, aliases).withColumn(
        "feed_seq", col("feed_seq").try_cast("long")
    )
    if ARRIVAL in df.columns:
        df, path_parts = _with_path_parts(df, path)
        file_key = file_sort_key_from_parts(
            path_parts, parse_stamp(col("updated_at")), unix_millis("_modified")
        )
        fallback_key = when(
            col("feed_seq").isNull(), arrival_key(file_key, "_block", "_place")
        )
        df = df.withColumn(ARRIVAL, coalesce(ARRIVAL, fallback_key)).drop("_path_parts")
    elif df.isStreaming and not aliases:
        df = _require(df, col("feed_seq").isNotNull(), _SCHEMA_CHANGE_MESSAGE)
    return df.drop(*_LOCATION_COLUMNS)


def read_feed(
    spark: SparkSession,
    path: str | list[str],
    file_format: str = "parquet",
    extra_fields: Sequence[str] | None = None,
) -> DataFrame:
    """Recursively read claim records from ``path`` as string columns with lowercase names. Missing fields are null.

    An initial pass infers any extra fields and rejects input that has neither key field. Passing ``extra_fields``,
    spelled as in the source files, skips that pass and ignores any other unknown fields. If some records have
    no ``feed_seq``, an ``ARRIVAL`` column orders them by file and line.
    """
    return _load(spark, spark.read, path, file_format, extra_fields)


def stream_feed(
    spark: SparkSession,
    source_dir: str,
    file_format: str = "json",
    extra_fields: Sequence[str] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream claim records from files arriving in ``source_dir``. This is the streaming version of ``read_feed``.

    The schema is fixed at startup. A JSON or CSV file with a new field fails the query, so that a restart can
    ingest all of its fields. New Parquet columns are only detected on restart.
    """
    # Copied files may keep an old modification time, so raise maxFileAge to stop Spark from skipping them.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load(spark, reader, source_dir, file_format, extra_fields)
