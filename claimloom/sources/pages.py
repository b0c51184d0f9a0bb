"""Read and parse downloaded vendor pages. Each file is JSON Lines or one JSON array, and may be malformed."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    forall,
    from_json,
    get,
    greatest,
    inline,
    lit,
    map_keys,
    map_values,
    max_by,
    posexplode,
    posexplode_outer,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    when,
    xxhash64,
)

from claimloom.functions.arrival import arrival_key, file_sort_key, extract_number_after
from claimloom.functions.measures import coalesce_zero, safe_divide
from claimloom.operators.joins import join_lookup
from claimloom.schemas import ARRIVAL, CLAIM_FIELDS, PAGE_COLUMNS, vendor_spelling
from claimloom.session import checkpointed
from claimloom.sources.feed import distinct_names
from claimloom.sources.spellings import FieldAliases

_ANY_RECORD = "struct<>"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def read_page_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder`` recursively into one row per file: ``page_id``, ``pull_id``, ``path`` and ``body``.

    The ids are the last numbers in the path that follow "page" and "pull", as in
    ``pull_7/claims_page_12.json``. A file without a page number gets a hash of its path.
    """
    path = col("_metadata.file_path")
    return spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        coalesce(extract_number_after("page", path), xxhash64(path)).alias("page_id"),
        extract_number_after("pull", path).alias("pull_id"),
        path.alias("path"),
        col("value").alias("body"),
    )


def _split_page_fragments(pages: DataFrame) -> DataFrame:
    """Split pages into independently parsed fragments: a whole array or one line. Every page yields at least one."""
    body = coalesce("body", lit(""))
    layout = (
        when(body.rlike(r"^\s*+\["), "array")
        .when(body.rlike(r"\S"), "lines")
        .otherwise("blank")
    )
    is_jsonl = col("layout") == "lines"
    fragments = when(is_jsonl, split(body, "\n")).otherwise(array(body))
    return (
        pages.withColumn("layout", layout)
        .select("*", posexplode(fragments).alias("line_no", "text"))
        .filter(~is_jsonl | col("text").rlike(r"\S"))
        .withColumn("line_no", col("line_no") + 1)
        .drop("body")
    )


def _parse(pieces: DataFrame, record_type: str) -> DataFrame:
    """Parse each fragment's text into ``records``, or set ``problem`` if it is not valid JSON.

    Spark stops parsing after the first JSON value. Wrapping the text in a document that ends with a sentinel
    field detects trailing content. The sentinel value is random, so the input cannot spoof it.
    """
    is_jsonl = col("layout") == "lines"
    as_array = when(is_jsonl, concat(lit("["), "text", lit("]"))).otherwise(col("text"))
    sentinel = uuid.uuid4().hex
    document = concat(lit('{"arrays":['), as_array, lit(f'],"closed":"{sentinel}"}}'))
    parsed = from_json(
        document,
        f"arrays array<array<{record_type}>>, closed string, corrupt string",
        _STRICT_JSON,
    )
    records = get("arrays", 0)
    is_valid = (
        col("corrupt").isNull()
        & (col("closed") == sentinel)
        & (size("arrays") == 1)
        & (~is_jsonl | (size(records) == 1))
        & forall(records, lambda record: record.isNotNull())
    )
    parse_error = (
        when(col("layout") == "blank", "empty_page")
        .when(is_valid, None)
        .when(is_jsonl, "unreadable_line")
        .otherwise("broken_array")
    )
    # Filters aren't pushed down through a generator, so each fragment is parsed only once.
    unpacked = pieces.select("*", inline(array(parsed)))
    validated = unpacked.withColumns(
        {"records": when(is_valid, records), "problem": parse_error}
    )
    return validated.drop("layout", "text", "arrays", "closed", "corrupt")


def _extra_page_fields(pages: DataFrame) -> list[str]:
    records = _parse(
        _split_page_fragments(pages.select("body")), "map<string,string>"
    ).select(explode("records").alias("record"))
    names = distinct_names(records.select(map_keys("record").alias("names")))
    return [name for name in names if name.lower() not in CLAIM_FIELDS]


def parse_pages(pages: DataFrame, extra_fields: Sequence[str] | None = ()) -> DataFrame:
    """Parse pages into one row per JSON array or line, with its claim ``records`` or a parse error in ``problem``.

    Records contain the known fields under their vendor names, plus ``extra_fields`` as given or in upper case.
    Pass ``None`` to discover all extra fields in an initial scan. Pages without a ``path`` are ordered by id.
    """
    extra = (
        _extra_page_fields(pages)
        if extra_fields is None
        else [*extra_fields, *map(str.upper, extra_fields)]
    )
    path = (
        col("path")
        if "path" in pages.columns
        else concat(lit("page_"), col("page_id").cast("string"))
    )
    with_sort_key = pages.select(
        "page_id", "pull_id", file_sort_key(path).alias("file_order"), "body"
    )
    return _parse(
        _split_page_fragments(with_sort_key),
        f"struct<{FieldAliases([*map(vendor_spelling, CLAIM_FIELDS), *extra]).as_spelled}>",
    )


def page_records(parsed: DataFrame) -> DataFrame:
    """Explode ``parse_pages`` output into records of string fields, with in-page position and global arrival key."""
    aliases = FieldAliases(
        parsed.schema["records"].dataType.elementType.names, PAGE_COLUMNS
    )
    records = col("records").cast(f"array<struct<{aliases.by_position}>>")
    exploded = parsed.select("*", posexplode(records).alias("record_no", "record"))
    arrival = arrival_key(col("file_order"), "line_no", "record_no").alias(ARRIVAL)
    flattened = exploded.select(
        "page_id", "pull_id", "line_no", "record_no", arrival, "record.*"
    )
    return flattened.selectExpr(
        "page_id", "pull_id", "line_no", "record_no", ARRIVAL, *aliases.merged()
    )


def page_parse_errors(pages: DataFrame) -> DataFrame:
    """Return the location and type of each parse error. The raw text is omitted because it may contain patient ids."""
    parsed = _parse(_split_page_fragments(pages), _ANY_RECORD)
    return parsed.filter(col("problem").isNotNull()).select(
        "page_id", "pull_id", "line_no", "problem"
    )


def parse_error_counts() -> list[Column]:
    """Return aggregate expressions that summarize the ``problem`` column for logging."""
    error_types = ("empty_page", "broken_array", "unreadable_line")
    first_error_page = F.min(when(col("problem").isNotNull(), col("page_id"))).alias(
        "first_damaged_page"
    )
    return [
        *(
            count_if(col("problem") == error).alias(f"{error}s")
            for error in error_types
        ),
        first_error_page,
    ]


def pull_completeness(pages: DataFrame) -> DataFrame:
    """Reconcile each pull's reported totals against the parseable records in the latest copy of each page."""
    page_copies = (
        _parse(_split_page_fragments(pages), _ANY_RECORD)
        .groupBy("pull_id", "page_no", "page_id", "landed_at")
        .agg(F.sum(coalesce_zero(array_size("records"))).alias("records"))
    )
    latest_count = max_by("records", struct("landed_at", "page_id")).alias("records")
    page_stats = checkpointed(
        page_copies.groupBy("pull_id", "page_no").agg(
            count("*").alias("copies"), latest_count
        )
    )
    expected_totals = pages.groupBy("pull_id").agg(
        F.max("total_pages").alias("expected_pages"),
        F.max("total_records").alias("expected_records"),
    )
    expected_pages = greatest("expected_pages", lit(0))
    pulls = (
        join_lookup(page_stats, expected_totals, ["pull_id"], spread_by=["page_no"])
        .groupBy(*expected_totals.columns)
        .agg(
            count("*").alias("landed_pages"),
            F.sum(col("copies") - 1).alias("repeated_pages"),
            (
                expected_pages - count_if(col("page_no").between(1, expected_pages))
            ).alias("missing_pages"),
            F.sum("records").alias("readable_records"),
        )
    )
    is_complete = (col("missing_pages") == 0) & (
        col("readable_records") == col("expected_records")
    )
    return pulls.withColumn("is_complete", is_complete)


def schema_profile(pages: DataFrame) -> DataFrame:
    """Count the records and pages that contain each top-level field, by JSON type."""
    # Parsing as strings drops the quotes that distinguish "12" from 12, so prefix every JSON string with "s" first.
    fragments = _split_page_fragments(pages.select("page_id", "body"))
    tagged = fragments.withColumn("text", regexp_replace("text", _JSON_STRING, '"s$1"'))
    records = _parse(tagged, "map<string,string>").select(
        "page_id", explode("records").alias("record")
    )
    # The last occurrence of a duplicate key takes precedence, so reverse the arrays and keep the first match.
    fields = records.select(
        "page_id",
        reverse(map_keys("record")).alias("names"),
        reverse(map_values("record")).alias("values"),
    ).select("*", posexplode_outer("names").alias("place", "name"))
    position = coalesce("place", lit(0))
    deduplicated = fields.filter(
        col("name").isNull() | (array_position("names", col("name")) == position + 1)
    )
    first_char = get("values", position).substr(1, 1)
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    profile = checkpointed(
        deduplicated.groupBy("name", json_type.alias("json_type")).agg(
            count("*").alias("record_count"),
            count_distinct("page_id").alias("page_count"),
            count_if(position == 0).alias("records_ended"),
        )
    )
    return profile.filter(col("name").isNotNull()).select(
        substr("name", lit(2)).alias("field_name"),
        "json_type",
        "record_count",
        "page_count",
        safe_divide("record_count", profile.agg(F.sum("records_ended")).scalar()).alias(
            "record_share"
        ),
    )
