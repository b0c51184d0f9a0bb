"""Replace selected files in a year-partitioned table, leaving all other files untouched.

New files are fully staged before being moved in, so no row is written twice and the next writer can complete
an interrupted swap. Replaced files aren't deleted: they are archived under ``_retired``, which readers ignore.
"""

import posixpath
from collections.abc import Callable, Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, substring_index

from claimloom.sources import files

FILE = "_file"


def source_file_column() -> Column:
    """Return the ``FILE`` column: the year partition directory and name of each row's source file."""
    return substring_index("_metadata.file_path", "/", -2).alias(FILE)


def collect_source_files(rows: DataFrame) -> list[str]:
    """Collect the distinct ``FILE`` values. The result is no larger than the file listing any table scan builds."""
    return sorted(map(unquote, rows.agg(collect_set(FILE)).first()[0]))


def replaced_files_dir(table: str) -> str:
    """Return the directory where replaced files are archived."""
    return f"{table}/_retired"


def swap_files(
    spark: SparkSession,
    table: str,
    old_files: Collection[str],
    write: Callable[[str], None],
) -> None:
    """Stage the year partitions produced by ``write`` and publish their files in place of ``old_files``."""
    with files.working_folder(spark, f"{table}/_swaps") as staging:
        write(f"{staging}/rows")
        files.write_json_atomic(spark, f"{staging}/staged.json", sorted(old_files))
        _publish(spark, table, staging)


def complete_pending_swaps(spark: SparkSession, table: str) -> None:
    """Publish any swaps left staged by an interrupted run."""
    for swap_id in files.list_names(spark, f"{table}/_swaps"):
        if files.exists(spark, f"{table}/_swaps/{swap_id}/staged.json"):
            _publish(spark, table, f"{table}/_swaps/{swap_id}")


def _publish(spark: SparkSession, table: str, staging: str) -> None:
    for old_file in files.read_json(spark, f"{staging}/staged.json"):
        if files.exists(spark, f"{table}/{old_file}"):
            archive_path = f"{replaced_files_dir(table)}/{old_file}.retired"
            files.make_dirs(spark, posixpath.dirname(archive_path))
            files.rename(spark, f"{table}/{old_file}", archive_path)
    for partition_dir in files.list_names(spark, f"{staging}/rows"):
        files.move_folder(
            spark, f"{staging}/rows/{partition_dir}", f"{table}/{partition_dir}"
        )
    files.rename(spark, f"{staging}/staged.json", f"{staging}/published.json")
