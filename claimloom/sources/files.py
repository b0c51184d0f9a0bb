"""CSV options, plus directory and small JSON file utilities for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrameWriter, SparkSession

# CSV with a header and doubled quotes, preserving line breaks and surrounding whitespace in values. Unless
# charToEscapeQuoteEscaping is set, the reader defaults it to NUL and strips that character from values.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
# Masked IDs are hex strings. zstd halves their size, while Spark's default codec doesn't compress them.
PARQUET_CODEC = "zstd"
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. ``target`` must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each non-hidden file in a directory, keyed by name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }
    return {
        name: size for name, size in sizes.items() if not name.startswith((".", "_"))
    }


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, contents: Any) -> None:
    """Write a JSON file atomically. Raises ``FileExistsError`` rather than overwriting an existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = f"{hadoop_path.getParent().toString() or '.'}/.draft-{uuid.uuid4().hex}"
    stream = fs.create(_get_filesystem_and_path(spark, temp_path)[1], False)
    try:
        stream.write(bytearray(json.dumps(contents, indent=2) + "\n", "utf-8"))
    finally:
        stream.close()
    rename(spark, temp_path, path)


def append_log_entry(spark: SparkSession, folder: str, contents: Any) -> None:
    """Append an entry to a log directory of sequentially numbered JSON files."""
    next_seq = (
        max(
            (int(name.removesuffix(".json")) for name in list_names(spark, folder)),
            default=0,
        )
        + 1
    )
    write_json_atomic(spark, f"{folder}/{next_seq:09d}.json", contents)


def read_last_log_entry(spark: SparkSession, folder: str) -> Any:
    """Return the latest entry written by ``append_log_entry``, or ``None`` if the log is empty."""
    names = list_names(spark, folder)
    return read_json(spark, f"{folder}/{names[-1]}") if names else None


def with_isolated_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a writer to append using its own staging directory.

    By default, writes to a path share a staging directory, so a commit also publishes files left by a killed run.
    """
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
    )


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a flat directory or resume an interrupted move, since directory renames aren't atomic on object stores."""
    if not exists(spark, target):
        rename(spark, source, target)
    elif exists(spark, source):
        for name in set(list_names(spark, source)) - set(list_names(spark, target)):
            rename(spark, f"{source}/{name}", f"{target}/{name}")


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new temporary directory under ``parent``, deleting it only on successful exit."""
    temp_dir = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    yield temp_dir
    fs.delete(hadoop_path, True)
