"""A year-partitioned Parquet table and the write operations that jobs use on it."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from claimloom.operators.joins import is_small_input
from claimloom.session import create_small_df
from claimloom.sources import files, swaps
from claimloom.sources.catalog import register_table


@dataclass(frozen=True)
class YearTable:
    """A plain partitioned Parquet table that any engine can read. Assumes one writer at a time.

    Files are sorted by ``key`` and have a bloom filter on its first column, so a lookup of a few
    patients skips nearly all of them. No write forces a whole year into a single task.
    """

    spark: SparkSession
    path: str
    year_column: str
    schema: str
    key: tuple[str, ...] = ()

    def years(self) -> set[int]:
        """Return the years that have a partition directory."""
        return self._years_in(self.path)

    def in_years(self, years: Collection[int]) -> Column:
        """Return a partition-pruning filter for ``years``."""
        return col(self.year_column).isin(sorted(years))

    def read(self) -> DataFrame:
        """Read the declared columns in schema order."""
        schema = StructType.fromDDL(self.schema)
        return self.spark.read.schema(schema).parquet(self.path).to(schema)

    def read_located(self, *extra_columns: str) -> DataFrame:
        """Read the declared columns, ``extra_columns`` given as ``name type``, and each row's source file."""
        df = self.spark.read.schema(", ".join([self.schema, *extra_columns])).parquet(
            self.path
        )
        return df.select("*", swaps.source_file_column())

    def read_files(self, relative_paths: Collection[str]) -> DataFrame:
        """Read all stored columns from the given files, whose paths are relative to the table root."""
        if not relative_paths:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.options(mergeSchema=True, basePath=self.path)
        return reader.parquet(
            *(f"{self.path}/{relative_path}" for relative_path in relative_paths)
        )

    def file_sizes(self) -> dict[str, int]:
        """Return each data file's size in bytes, keyed by its path relative to the table root."""
        partitions = (f"{self.year_column}={year}" for year in sorted(self.years()))
        listings = {
            partition: files.file_sizes(self.spark, f"{self.path}/{partition}")
            for partition in partitions
        }
        return {
            f"{partition}/{name}": size
            for partition, sizes in listings.items()
            for name, size in sizes.items()
        }

    def read_all_columns(self) -> DataFrame:
        """Read all stored columns, including undeclared ones, so that a rewrite preserves them."""
        if not self.years():
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.option("mergeSchema", True).parquet(self.path)

    def register(self, name: str, all_columns: bool = False) -> DataFrame:
        """Register the table in the session catalog as ``name`` and return it."""
        schema = (self.read_all_columns() if all_columns else self.read()).schema
        return register_table(
            self.spark, name, self.path, "parquet", schema, self.year_column
        )

    def in_ranges(self, df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Range-partition by year and key, so that each year gets no more files than its size requires."""
        columns = [self.year_column, *self.key]
        return (
            df.repartitionByRange(num_partitions, *columns)
            if num_partitions
            else df.repartitionByRange(*columns)
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Range-partition small inputs to avoid small files. Large inputs already fill theirs and skip the shuffle."""
        return self.in_ranges(df) if is_small_input(df) else df

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self.finish_rewrites()
        files.with_isolated_append(self._writer(df)).parquet(self.path)

    def replace_files(self, relative_paths: Collection[str], df: DataFrame) -> None:
        """Replace the given files with ``df``, which may be derived from this table."""
        swaps.swap_files(
            self.spark, self.path, relative_paths, self._writer(df).parquet
        )

    def replace_years(self, df: DataFrame) -> None:
        """Overwrite the year partitions present in ``df`` and leave the others untouched."""
        self.finish_rewrites()
        self._overwrite_years(df)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``. If computing ``df`` fails, the existing data is preserved."""
        observation = Observation()
        self.replace_years(
            df.observe(observation, collect_set(self.year_column).alias("years"))
        )
        self._empty_years(self.years() - set(observation.get["years"]), df.schema)

    def rewrite_years(self, df: DataFrame, years: Collection[int]) -> None:
        """Rewrite the ``years`` partitions with ``df``, which may be derived from this table. No old files are kept.

        Spark swaps partitions one at a time, so an interruption could lose the only copy of some rows.
        The new data is therefore fully staged first, and the next writer completes an interrupted swap.
        """
        if not years:
            return
        with files.working_folder(self.spark, self._rewrites) as staging:
            self._writer(df).parquet(f"{staging}/rows")
            manifest = {"years": sorted(years), "schema": df.schema.jsonValue()}
            files.write_json_atomic(self.spark, f"{staging}/staged.json", manifest)
            self._publish(staging)

    def finish_rewrites(self) -> None:
        """Publish swaps and rewrites staged by an interrupted run. Call this before reading the table to modify it."""
        swaps.complete_pending_swaps(self.spark, self.path)
        for rewrite_id in files.list_names(self.spark, self._rewrites):
            if files.exists(self.spark, f"{self._rewrites}/{rewrite_id}/staged.json"):
                self._publish(f"{self._rewrites}/{rewrite_id}")

    @property
    def _rewrites(self) -> str:
        return f"{self.path}/_rewrites"

    def _years_in(self, folder: str) -> set[int]:
        prefix = f"{self.year_column}="
        names = files.list_names(self.spark, folder)
        return {
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        }

    def _publish(self, staging: str) -> None:
        manifest = files.read_json(self.spark, f"{staging}/staged.json")
        schema = StructType.fromJson(manifest["schema"])
        self._overwrite_years(self.spark.read.schema(schema).parquet(f"{staging}/rows"))
        self._empty_years(
            set(manifest["years"]) - self._years_in(f"{staging}/rows"), schema
        )
        # Rename the marker instead of adding a second one: an interrupted cleanup could leave only staged.json.
        files.rename(self.spark, f"{staging}/staged.json", f"{staging}/published.json")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if not self.key:
            return df.write.partitionBy(self.year_column).options(
                compression=files.PARQUET_CODEC
            )
        bloom_options = {
            f"parquet.bloom.filter.enabled#{self.key[0]}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        sorted_df = df.sortWithinPartitions(self.year_column, *self.key)
        return sorted_df.write.partitionBy(self.year_column).options(
            compression=files.PARQUET_CODEC, **bloom_options
        )

    def _overwrite_years(self, df: DataFrame) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def _empty_years(self, years: Collection[int], schema: StructType) -> None:
        """Truncate the given partitions explicitly, because dynamic overwrite skips partitions with no new rows."""
        for year in years:
            empty_df = create_small_df(self.spark, [], schema.toDDL()).drop(
                self.year_column
            )
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{self.year_column}={year}"
            )
