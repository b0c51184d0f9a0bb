"""Change log operations on the feed: incremental reads, pagination, daily volumes and late-arriving records.

A record's change time is used only if it is a valid timestamp, as defined by ``parse_stamp``.
"""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_add,
    unix_date,
)

from claimloom.functions.measures import coalesce_zero, page_count
from claimloom.functions.parsing import (
    format_timestamp,
    parse_date,
    parse_money,
    parse_stamp,
    validate_timestamp,
)
from claimloom.operators.cleaning import has_required_keys
from claimloom.operators.ordering import (
    assign_range_blocks,
    running_max,
    running_sum,
    with_running_aggregates,
)
from claimloom.session import checkpointed
from claimloom.sources.landing import require_page_size

# Maximum number of sequence numbers that a single task sorts to extract a page.
NUMBERS_PER_TASK = 1_000_000


def change_time() -> Column:
    """Parse ``updated_at`` as a timestamp, returning null if it is missing or invalid."""
    return parse_stamp(col("updated_at"))


def is_changed_after(mark: str | None) -> Column:
    """Check that a record has a valid timestamp, strictly after the watermark ``mark`` if one is given.

    Timestamps sort lexicographically, and comparing strings lets Parquet skip row groups before the watermark.
    """
    has_timestamp = change_time().isNotNull()
    return (
        has_timestamp
        if mark is None
        else (col("updated_at") > validate_timestamp(mark)) & has_timestamp
    )


def _find_overlapping_groups(
    counts_df: DataFrame, order: str, first: int, last: int, offset: int = 0
) -> DataFrame:
    """Return the groups that overlap row positions ``first`` to ``last``, given a small table of group counts."""
    end = F.sum("count").over(Window.orderBy(order)) + offset
    ranges_df = counts_df.withColumns({"start": end - col("count") + 1, "end": end})
    return ranges_df.filter((col("start") <= last) & (col("end") >= first))


def _find_block_range(records: DataFrame, first: int, last: int, offset: int) -> Row:
    """Return the ``feed_seq`` range, ``rows`` and offset (``skipped``) of the blocks covering the given positions."""
    blocks_df = (
        assign_range_blocks(records, ["feed_seq"])
        .groupBy("block")
        .agg(
            count("*").alias("count"),
            F.min("feed_seq").alias("low"),
            F.max("feed_seq").alias("high"),
        )
        .withColumn("total", F.sum("count").over(Window.partitionBy()))
    )
    count_exprs = (
        "sum(count) AS rows",
        "min(start) - 1 AS skipped",
        "max(total) AS total",
    )
    overlapping_df = _find_overlapping_groups(blocks_df, "block", first, last, offset)
    return overlapping_df.selectExpr(
        "min(low) AS low", "max(high) AS high", *count_exprs
    ).first()


def get_changes_page(
    feed: DataFrame, updated_after: str | None, page: int, page_size: int
) -> DataFrame:
    """Return one page (1-based) of changed records in feed order, with total record and page counts.

    This avoids a global sort, and the last page costs no more than the first. Record counts per
    ``feed_seq`` block identify the blocks containing the page. Only their range is read again, and
    it is subdivided further while it is still too large.
    """
    if page < 1:
        raise ValueError(f"pages are numbered from 1, not {page}")
    last = page * require_page_size(page_size)
    first = last - page_size + 1
    changed_df = feed.filter(is_changed_after(updated_after))
    block_range = _find_block_range(changed_df, first, last, 0)
    total = block_range.total
    candidates_df = changed_df.filter(
        col("feed_seq").between(block_range.low, block_range.high)
    )
    while block_range.rows and NUMBERS_PER_TASK < block_range.rows < block_range.total:
        block_range = _find_block_range(candidates_df, first, last, block_range.skipped)
        candidates_df = changed_df.filter(
            col("feed_seq").between(block_range.low, block_range.high)
        )

    page_keys_df = _find_overlapping_groups(
        candidates_df.groupBy("feed_seq").count(),
        "feed_seq",
        first,
        last,
        block_range.skipped or 0,
    )
    # The broadcast is bounded by one page of sequence numbers.
    records_df = candidates_df.join(broadcast(page_keys_df), "feed_seq").distinct()
    positions = sequence(greatest("start", lit(first)), least("end", lit(last)))
    total_records = lit(total).cast("bigint")
    return records_df.select(
        explode(positions).alias("row_position"),
        total_records.alias("total_records"),
        page_count(total_records, page_size).alias("total_pages"),
        *feed.columns,
    )


def count_pages_per_day(feed: DataFrame, page_size: int) -> DataFrame:
    """Count records and pages for every day from the first change to the last. An empty day counts as one page."""
    day = col("change_date")
    daily_counts_df = checkpointed(
        feed.groupBy(change_time().cast("date").alias("change_date")).count()
    )
    date_range_df = daily_counts_df.agg(
        sequence(unix_date(F.min(day)), unix_date(F.max(day))).alias("days")
    )
    calendar_df = date_range_df.select(explode("days").alias("day")).select(
        date_from_unix_date("day").alias("change_date")
    )
    num_records = coalesce_zero("count")
    num_pages = greatest(page_count(num_records, require_page_size(page_size)), lit(1))
    return calendar_df.join(daily_counts_df, "change_date", "left").select(
        day, num_records.alias("record_count"), num_pages.alias("page_count")
    )


def backfill_timestamps(feed: DataFrame, base_timestamp: str) -> DataFrame:
    """Return a timestamp for every record, backfilling missing or invalid ones.

    A backfilled value is ``base_timestamp`` plus one minute for each preceding backfilled record.
    """
    has_timestamp = is_changed_after(None)
    valid_df = feed.filter(has_timestamp).select("feed_seq", "updated_at").distinct()
    missing_df = checkpointed(feed.filter(~has_timestamp).select("feed_seq").distinct())
    numbered_df = with_running_aggregates(
        assign_range_blocks(missing_df, ["feed_seq"]),
        order=["feed_seq"],
        records=running_sum(lit(1)),
    )
    timestamp = timestamp_add(
        "MINUTE",
        col("records_before"),
        lit(validate_timestamp(base_timestamp)).cast("timestamp_ntz"),
    )
    backfilled_df = numbered_df.select(
        "feed_seq", format_timestamp(timestamp), lit(True)
    )
    return valid_df.withColumn("was_backfilled", lit(False)).union(backfilled_df)


def find_late_arrivals(feed: DataFrame) -> DataFrame:
    """Return records with a timestamp at or before the watermark, the latest timestamp among earlier arrivals."""
    event_times_df = feed.groupBy("feed_seq").agg(F.max(change_time()).alias("time"))
    watermarked_df = with_running_aggregates(
        assign_range_blocks(event_times_df, ["feed_seq"]),
        order=["feed_seq"],
        mark=running_max("time"),
    )
    event_time = col("time")
    watermark = col("mark_before")
    return watermarked_df.filter(event_time <= watermark).select(
        "feed_seq",
        format_timestamp(event_time).alias("updated_at"),
        format_timestamp(watermark).alias("mark_on_arrival"),
        (watermark - event_time).cast("bigint").alias("seconds_late"),
    )


def daily_quality(feed: DataFrame) -> DataFrame:
    """Count records, bad keys, missing start dates and adjustments per change date, for batch or streaming input."""
    day = coalesce(change_time().cast("date").cast("string"), lit("unknown"))
    return feed.groupBy(day.alias("change_day")).agg(
        count("*").alias("record_count"),
        count_if(~has_required_keys()).alias("bad_key_count"),
        count_if(has_required_keys() & parse_date(col("clm_from_dt")).isNull()).alias(
            "undated_count"
        ),
        count_if(has_required_keys() & (parse_money(col("clm_pmt_amt")) < 0)).alias(
            "adjustment_count"
        ),
    )
