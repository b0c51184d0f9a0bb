"""Register partitioned directories as external tables for SQL and dashboard users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimloom.sources import files


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    file_format: str,
    schema: StructType,
    partition_column: str,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Create the external table if it doesn't exist, recover its partitions, and return it.

    Raises ``ValueError`` if a table with this name exists but wasn't registered for ``path``.
    """
    # Qualify the path, since the catalog resolves relative paths against its warehouse directory.
    path = files.qualified_path(spark, path)
    table_options = {**(options or {}), "path": path}
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER({_quote_sql_string(name)}) ({schema.toDDL()}) USING {file_format} "
        f"OPTIONS ({', '.join(f'{key} {_quote_sql_string(value)}' for key, value in table_options.items())}) "
        f"PARTITIONED BY ({partition_column}) TBLPROPERTIES (folder = {_quote_sql_string(path)})"
    )
    if (
        spark.sql(f"SHOW TBLPROPERTIES IDENTIFIER({_quote_sql_string(name)}) (folder)")
        .first()
        .value
        != path
    ):
        raise ValueError(f"table {name} exists and wasn't registered for {path}")
    spark.catalog.recoverPartitions(name)
    return spark.table(name)
