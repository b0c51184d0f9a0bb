"""Streaming ingestion: land the feed, deduplicate replayed records and monitor data quality."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.streaming import StreamingQuery

from claimloom.operators.changes import daily_quality
from claimloom.operators.cleaning import claim_versions
from claimloom.schemas import CLAIM_KEY, MONEY
from claimloom.session import temporary_settings
from claimloom.sources import files
from claimloom.sources.landing import MAX_PAGE_SIZE, require_page_size
from claimloom.sources.salts import register_salt
from claimloom.streaming.progress import StreamConfig

RECORDS_SCHEMA = (
    "feed_seq bigint, patient_id_hash string, claim_id string, claim_start_date date, claim_end_date date, "
    f"claim_payment_amount {MONEY}, updated_at string"
)
_QUALITY_SCHEMA = "change_day string, record_count bigint, bad_key_count bigint, undated_count bigint, adjustment_count bigint"

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def land_stream(
    feed: DataFrame, bronze: str, config: StreamConfig, page_size: int = MAX_PAGE_SIZE
) -> StreamingQuery:
    """Append every record to Bronze as JSON Lines pages.

    The file sink's metadata log provides exactly-once writes. Spark reads only the files in that log, so nothing
    else may write to the directory.
    """
    writer = feed.writeStream.format("json").options(
        path=bronze, maxRecordsPerFile=require_page_size(page_size)
    )
    return config.start(writer)


def _deduplicate_within_partitions(records: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch by ``feed_seq``. On a stream, Spark would shuffle all duplicates to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(batch["feed_seq"].unique(), value_set=batch["feed_seq"])
            )

    return records.mapInArrow(deduplicate_batches, records.schema)


def deduplicate_stream(
    feed: DataFrame, folder: str, salt: str, config: StreamConfig
) -> StreamingQuery:
    """Append valid records to Parquet, masked, typed and deduplicated by ``feed_seq``.

    A replay can arrive at any time, so state must not be evicted by a watermark. The state holds only the
    sequence numbers, evenly hash-partitioned and stored in RocksDB instead of on the heap.
    """
    register_salt(feed.sparkSession, salt, folder)
    feed_seq = coalesce(
        "feed_seq", raise_error("without a feed_seq, a replay can't be recognized")
    ).alias("feed_seq")
    records = claim_versions(feed, salt).select(
        feed_seq,
        *CLAIM_KEY,
        "claim_start_date",
        "claim_end_date",
        "claim_payment_amount",
        "updated_at",
    )
    deduplicated = _deduplicate_within_partitions(records).dropDuplicates(["feed_seq"])
    state_store_conf = {
        name: feed.sparkSession.conf.get(name, value)
        for name, value in _ROCKSDB_STATE_CONFIG.items()
    }
    with temporary_settings(feed.sparkSession, state_store_conf):
        return config.start(
            deduplicated.writeStream.format("parquet").option("path", folder)
        )


def monitor_quality(
    feed: DataFrame, folder: str, config: StreamConfig
) -> StreamingQuery:
    """Maintain the feed's daily data quality counts under ``folder``.

    The state is one row per calendar day, so no watermark is needed and late records are never dropped.
    Start it in a session with few shuffle partitions, since each one writes a file per micro-batch.
    """
    table_path = f"{folder}/daily_feed_quality"
    files.make_dirs(feed.sparkSession, table_path)

    def write_counts(counts: DataFrame, _batch_id: int) -> None:
        counts.repartition(1).write.mode("overwrite").parquet(table_path)

    return config.for_each_batch(daily_quality(feed), write_counts, "complete")


def read_daily_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily counts written by ``monitor_quality``."""
    return spark.read.schema(_QUALITY_SCHEMA).parquet(f"{folder}/daily_feed_quality")
