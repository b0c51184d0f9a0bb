"""DataFrame helpers for adding columns without name collisions and joining materialized tables of known size."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from claimloom.operators.joins import broadcast_if_small, join_lookup

Materializer = Callable[[DataFrame], DataFrame]

# Size of a row with one or two numeric columns in a broadcast hash table.
NARROW_ROW_BYTES = 64


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Append underscores to ``base_name`` until it differs from every lowercased column name in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any column of the same name."""
    name = unique_column_name(df, "fields")
    temp_df = df.withColumn(name, struct)
    return temp_df.withColumns(
        {field: col(name)[field] for field in temp_df.schema[name].dataType.names}
    ).drop(name)


class Lookup(NamedTuple):
    """A materialized lookup table of fixed-width rows, with its size in bytes."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame, row_bytes: int = NARROW_ROW_BYTES) -> "Lookup":
        return cls(df, df.count() * row_bytes)

    def hinted(self) -> DataFrame:
        """Return the table with a broadcast hint if it is small. Intended for joins without key skew."""
        return broadcast_if_small(self.rows, self.size_bytes)

    def join_to(
        self, df: DataFrame, on: str, how: str = "inner", spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Use a broadcast join if this table is small, otherwise a shuffle join that splits skewed keys."""
        return join_lookup(
            df, self.rows, [on], how, spread_by, lookup_bytes=self.size_bytes
        )
