"""String sort keys that give the arrival order of records without a sequence number."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    left,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    when,
)


def extract_number_after(prefix: str, path: Column) -> Column:
    """Extract the last number following ``prefix`` in a path, as in ``pull_7``, ``page-12`` or ``page_id=-5``."""
    return regexp_extract(path, rf"^.*{prefix}(?:_id)?[-_=]?(-?\d+)", 1).try_cast(
        "bigint"
    )


def _to_sortable_string(number: Column) -> Column:
    """Encode a 64-bit integer as a sortable 20-digit string. Null becomes an empty string, which sorts first."""
    unsigned = number.cast("decimal(20,0)") + expr(str(2**63))
    return coalesce(lpad(unsigned.cast("string"), 20, "0"), lit(""))


def _natural_sort_key(name: Column) -> Column:
    """Zero-pad the numbers in a name so that ``part_9`` sorts before ``part_10``."""
    padded = regexp_replace(name, r"(?<!\d)\d{1,9}(?![0-9A-Za-z])", "00000000$0")
    return regexp_replace(padded, r"(?<!\d)0+(?=\d{9})", "")


def parse_path_parts(path: Column) -> Column:
    """Parse a path into the struct used by ``file_sort_key_from_parts``.

    Parsing takes several regex passes, and the result can be reused for every row of a file.
    """
    page = extract_number_after("page", path)
    file_name = substring_index(path, "/", -1)
    directory = left(path, length(path) - length(file_name))
    return struct(
        _to_sortable_string(extract_number_after("pull", path)).alias("pull"),
        page.isNull().alias("lacks_page"),
        concat_ws(
            " ",
            _natural_sort_key(directory),
            _to_sortable_string(page),
            _natural_sort_key(file_name),
        ).alias("place"),
    )


def file_sort_key_from_parts(parts: Column, *timestamps: Column) -> Column:
    """Build the ``file_sort_key`` from the output of ``parse_path_parts``."""
    timestamp_keys = (
        coalesce(when(parts["lacks_page"], ts.cast("string")), lit(""))
        for ts in timestamps
    )
    return concat_ws(" ", parts["pull"], *timestamp_keys, parts["place"])


def file_sort_key(path: Column, *timestamps: Column) -> Column:
    """Build a key that sorts files by pull number, directory, page number and file name.

    Page numbers restart with each pull. If a path has no page number, ``timestamps`` take precedence
    over the directory.
    """
    return file_sort_key_from_parts(parse_path_parts(path), *timestamps)


def arrival_key(file_key: Column, *offsets: Column | str) -> Column:
    """Build a record's sort key from its file's sort key and its offsets within the file."""
    return concat_ws(
        " ",
        file_key,
        *(
            _to_sortable_string(col(offset) if isinstance(offset, str) else offset)
            for offset in offsets
        ),
    )
