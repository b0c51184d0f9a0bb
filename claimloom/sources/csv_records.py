"""Parse CSV files with per-file headers and line endings, and multiline quoted fields.

Spark's CSV reader uses one schema for all files, doesn't report field counts, and can't split multiline files.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_repeat,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from claimloom.functions.measures import coalesce_zero
from claimloom.operators.joins import join_lookup
from claimloom.session import stored

WHOLE_FILE_SETTING = "spark.claimloom.wholeFileLimitBytes"
DEFAULT_WHOLE_FILE_LIMIT = 64 * 1024 * 1024

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = f'(?:{_QUOTED}|[^",]*+)'
# Matches up to the next unquoted line ending. Unclosed quotes are kept so that validation can flag them.
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|"|\r(?!\n|\z))++'
_EMPTY_QUOTED_FIELD = '""(?<![^,]"")(?![^,])'
_BYTE_ORDER_MARK = "\ufeff"


def split_fields(record: Column) -> Column:
    """Split a CSV record into fields, stripping enclosing quotes and unescaping doubled quotes."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(
            field.startswith('"') & field.rlike(rf"^{_QUOTED}\z"), unescaped
        ).otherwise(field)

    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_QUOTED}|[^,]*+),"))
    return when(record.contains('"'), transform(fields, unquote)).otherwise(
        split(record, ",")
    )


def _is_well_quoted(record: Column) -> Column:
    return ~record.contains('"') | record.rlike(rf"^{_FIELD}(?:,{_FIELD})*+\z")


def _strip_bom(text: Column) -> Column:
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def _parse_records(records_df: DataFrame) -> DataFrame:
    # Many writers quote empty fields. Records with no other quotes can still use a plain comma split.
    stripped_df = records_df.withColumn(
        "bare", regexp_replace("record", _EMPTY_QUOTED_FIELD, "")
    )
    record = when(col("bare").contains('"'), col("record")).otherwise(col("bare"))
    # Filters aren't pushed down through a generator, so each record is split only once.
    parsed = struct(
        split_fields(record).alias("fields"), _is_well_quoted(record).alias("is_sound")
    )
    return stripped_df.select("*", inline(array(parsed))).drop("record", "bare")


def header_positions(names: Sequence[str]) -> Column:
    """Build ``places``: each uppercase name's zero-based index in ``header``, or null. Use on one row per file."""
    requested_names = lit(list(names)).cast("array<string>")
    positions = transform(
        requested_names, lambda name: array_position("header", name).cast("int")
    )
    return transform(
        positions, lambda position: when(position > 0, position - 1)
    ).alias("places")


def _with_header_layout(df: DataFrame, names: Sequence[str]) -> DataFrame:
    if not names:
        return df
    has_distinct_names = (array_distinct("header") == col("header")).alias(
        "has_distinct_names"
    )
    return df.select("*", header_positions(names), has_distinct_names)


def records_of_bodies(files: DataFrame, names: Sequence[str] = ()) -> DataFrame:
    """Explode each ``body`` into one row per record, with ``header``, ``record_no``, ``fields`` and ``is_sound``.

    The header is record 0, and ``header`` holds its uppercased names. Empty lines and a leading BOM are skipped.
    ``is_sound`` indicates valid quoting. A file with no records yields one row of nulls. If ``names`` is given,
    ``places`` (their header indices) and ``has_distinct_names`` are computed once per file and added to each record.
    """
    raw_records = regexp_extract_all(_strip_bom(col("body")), lit(_RECORD), 0)
    split_df = files.withColumn("texts", explode(array(raw_records))).drop("body")
    with_header_df = _with_header_layout(
        split_df.withColumn("header", split_fields(upper(get("texts", 0)))), names
    )
    records_df = with_header_df.select(
        "*", posexplode_outer("texts").alias("record_no", "record")
    ).drop("texts")
    return _parse_records(
        records_df.withColumn("record_no", col("record_no").cast("bigint"))
    )


def _assign_record_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``record_no`` and ``is_whole`` (single-line record). A line starts a record after an even quote count.

    A file block may start inside or outside a quoted field. Records are counted for both cases so that the lines
    are sorted only once; a per-block aggregate then determines which count applies.
    """
    line = col("line")
    parity = col("parity")
    opening_parity = col("opening")
    is_non_empty = ~line.isin("", "\r")
    line_window = (
        Window.partitionBy("block", "file")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    counts_df = stored(
        lines_df.withColumn(
            "odd", (octet_length(line) - octet_length(replace(line, lit('"')))) % 2
        )
        .withColumn("parity", (F.sum("odd").over(line_window) - col("odd")) % 2)
        .withColumns(
            {
                f"starts_{p}": count_if(is_non_empty & (parity == p)).over(line_window)
                for p in (0, 1)
            }
        )
    )
    start_count = when(opening_parity == 0, col("starts_0")).otherwise(col("starts_1"))
    prior_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks_df = stored(
        counts_df.groupBy("file", "block")
        .agg(
            F.sum("odd").alias("odd"),
            F.max("starts_0").alias("starts_0"),
            F.max("starts_1").alias("starts_1"),
        )
        .withColumn("opening", coalesce_zero(F.sum("odd").over(prior_blocks)) % 2)
        .select(
            "file",
            "block",
            opening_parity,
            coalesce_zero(F.sum(start_count).over(prior_blocks)).alias(
                "records_before"
            ),
        )
    )
    joined_df = join_lookup(
        counts_df, blocks_df, ["file", "block"], spread_by=["line_no"]
    )
    return joined_df.filter(is_non_empty | (parity != opening_parity)).withColumns(
        {
            "record_no": col("records_before") + start_count - 1,
            "is_whole": (parity == opening_parity) & (col("odd") == 0),
        }
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble each ``record`` from files split across tasks. Only multiline records are aggregated."""
    numbered_df = _assign_record_numbers(lines_df)
    keys = ["file", "modified", "record_no"]
    line = col("line")
    text = array_join(
        sort_array(collect_list(struct("block", "line_no", "line")))["line"], "\n"
    )
    multiline_df = (
        numbered_df.filter("NOT is_whole").groupBy(*keys).agg(text.alias("line"))
    )
    records_df = (
        numbered_df.filter("is_whole").select(*keys, "line").unionByName(multiline_df)
    )
    record = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return records_df.select(*keys, record.alias("record"))


def _read_whole_files(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    return reader.text(path, wholetext=True, recursiveFileLookup=True)


def _file_metadata_columns() -> list[Column]:
    return [
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_modification_time").alias("modified"),
    ]


def stream_records(
    reader: DataStreamReader, folder: str, names: Sequence[str] = ()
) -> DataFrame:
    """Stream incoming files through ``records_of_bodies``, adding ``file`` and ``modified`` metadata columns."""
    return records_of_bodies(
        _read_whole_files(reader, folder).select(
            *_file_metadata_columns(), col("value").alias("body")
        ),
        names,
    )


def create_record_reader(
    spark: SparkSession, path: str | list[str]
) -> Callable[[Sequence[str]], DataFrame]:
    """Return a function that takes ``names`` and batch-reads files of any size, with the ``stream_records`` schema.

    Each small file is read by a single task. Large files are split by line across tasks, once for all calls.
    """
    is_small = col("_metadata.file_size") <= int(
        spark.conf.get(WHOLE_FILE_SETTING, str(DEFAULT_WHOLE_FILE_LIMIT))
    )
    small_df = (
        _read_whole_files(spark.read, path)
        .filter(is_small)
        .select(*_file_metadata_columns(), col("value").alias("body"))
    )
    large_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).filter(
        ~is_small
    )
    if large_df.isEmpty():
        return partial(records_of_bodies, small_df)
    position_cols = col("_metadata.file_block_start").alias(
        "block"
    ), monotonically_increasing_id().alias("line_no")
    lines_df = large_df.select(
        *_file_metadata_columns(), *position_cols, col("value").alias("line")
    )
    records_df = _assemble_records(lines_df)
    headers_df = stored(
        records_df.filter("record_no = 0").select(
            "file", split_fields(upper("record")).alias("header")
        )
    )

    def read_with_positions(names: Sequence[str]) -> DataFrame:
        joined_df = join_lookup(
            records_df,
            _with_header_layout(headers_df, names),
            ["file"],
            spread_by=["record_no"],
        )
        return records_of_bodies(small_df, names).unionByName(_parse_records(joined_df))

    return read_with_positions


def read_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read CSV records using ``create_record_reader``, without header positions."""
    return create_record_reader(spark, path)(())


def field_at_position(index: int) -> Column:
    """Return the field at ``places[index]``, or null if it isn't in the header or the record is too short."""
    return get("fields", get("places", index))


def padded_fields() -> Column:
    """Pad ``fields`` with empty strings to the length of the header."""
    return concat(
        "fields", array_repeat(lit(""), size("header") - size("fields"))
    ).alias("fields")
