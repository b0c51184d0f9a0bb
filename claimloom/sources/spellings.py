"""Resolve field names that vary across files. In Spark, JSON keys are case-sensitive but column names are not."""

from collections.abc import Collection, Iterable

from claimloom.schemas import column_name, quoted, string_schema


class FieldAliases:
    """Map source field aliases to columns. Each column takes the first non-null value among its aliases."""

    def __init__(self, aliases: Iterable[str], reserved_names: Collection[str] = ()):
        self.all = list(dict.fromkeys(aliases))
        self.columns = [column_name(alias, reserved_names) for alias in self.all]
        self.as_spelled = string_schema(self.all)
        # Struct fields that differ only in case are ambiguous until the struct is cast to this positional schema.
        self.by_position = string_schema(
            f"_{position}" for position in range(len(self.all))
        )

    def merged(self) -> list[str]:
        """Return one SQL expression per column that coalesces its ``by_position`` fields."""
        fields_by_column = {name: [] for name in self.columns}
        for position, name in enumerate(self.columns):
            fields_by_column[name].append(f"_{position}")
        return [
            f"coalesce({', '.join(fields)}) AS {quoted(name)}"
            for name, fields in fields_by_column.items()
        ]
