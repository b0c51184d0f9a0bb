"""Replay the run log of an incremental load that stored each run's wall-clock finish time as its watermark.

Such a load misses records updated while it is running. The window functions here sort only the log, which
has one row per run, plus at most one row per calendar day. The feed is equi-joined to the log on the
day and is never globally sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    last,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    unix_date,
    when,
)

from claimloom.functions.measures import coalesce_zero, page_count
from claimloom.operators.changes import change_time
from claimloom.operators.joins import join_lookup
from claimloom.sources.landing import MAX_PAGE_SIZE


def _coalesce_to_min_timestamp(timestamp: Column | str) -> Column:
    return coalesce(timestamp, lit("0000-12-31").cast("timestamp_ntz"))


def _with_update_day(feed: DataFrame) -> DataFrame:
    # Filters aren't pushed down through a generator, so explode ensures each timestamp is parsed only once.
    parsed = feed.withColumn("time", explode(array(change_time()))).dropna(
        subset="time"
    )
    return parsed.withColumn("day", unix_date(col("time").cast("date")))


def run_start_watermarks(run_log: DataFrame) -> DataFrame:
    """Return each successful, finished run with the latest watermark stored by another such run as of its start."""
    runs = run_log.filter(
        (col("run_status") == "success") & col("finished_at").isNotNull()
    )
    events = runs.select(
        "run_id",
        posexplode(array("finished_at", "started_at")).alias("is_start", "time"),
    )
    preceding_events = Window.orderBy("time", "is_start", "run_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_finish = col("is_start") == 0
    with_watermark = events.withColumn(
        "mark", F.max(when(is_finish, col("time"))).over(preceding_events)
    )
    last_finish = last(
        when(is_finish, struct("run_id", "mark")), ignorenulls=True
    ).over(preceding_events)
    # A run can't have read its own watermark, even if it is logged as finishing at or before its start.
    start_watermark = when(
        last_finish["run_id"] == col("run_id"), last_finish["mark"]
    ).otherwise(col("mark"))
    starts = with_watermark.withColumn("start_mark", start_watermark).filter(~is_finish)
    return starts.select("run_id", col("time").alias("started_at"), "start_mark")


def run_windows(
    feed: DataFrame, run_log: DataFrame, page_size: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Count the rows and pages each run should have extracted: those updated after its watermark, up to its start."""
    runs = run_start_watermarks(run_log)
    time = col("time")
    exploded_bounds = posexplode(array("start_mark", "started_at")).alias(
        "is_upper", "time"
    )
    bounds = runs.select("*", exploded_bounds).dropna(subset="time")
    bounds_by_day = bounds.groupBy(unix_date(time.cast("date")).alias("day")).agg(
        collect_set(time).alias("edges")
    )
    # Bucket each update by the next window bound on the same day, or by the end of the day if there is none.
    next_bound = array_min(F.filter("edges", lambda bound: bound >= time))
    day_end = time.cast("date").cast("timestamp_ntz") + expr(
        "INTERVAL '23:59:59.999999' HOUR TO SECOND"
    )
    updates = join_lookup(
        _with_update_day(feed), bounds_by_day, ["day"], "left", spread_by=["feed_seq"]
    )
    counts = updates.groupBy(coalesce(next_bound, day_end).alias("time")).count()
    timeline = bounds.unionByName(counts, allowMissingColumns=True)
    cumulative_count = coalesce_zero(F.sum("count").over(Window.orderBy(time)))
    return (
        timeline.withColumn(
            "rows",
            when(col("is_upper") == 1, cumulative_count).otherwise(-cumulative_count),
        )
        .dropna(subset="run_id")
        .groupBy(*runs.columns)
        .agg(F.sum("rows").alias("rows_pulled"))
        .withColumn("pages_written", page_count(col("rows_pulled"), page_size))
    )


def missed_records(feed: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return the records updated between one run's start and the next run's watermark, with the run before the gap."""
    starts = (
        run_start_watermarks(run_log)
        .groupBy("started_at")
        .agg(
            F.max("run_id").alias("run_id"),
            F.min(_coalesce_to_min_timestamp("start_mark")).alias("mark"),
        )
    )
    latest_first = Window.orderBy(desc("started_at"))
    gaps = starts.select(
        lead("run_id").over(latest_first).alias("run_id"),
        _coalesce_to_min_timestamp(lead("started_at").over(latest_first)).alias(
            "after"
        ),
        F.min("mark").over(latest_first).alias("until"),
    ).filter(col("after") < col("until"))
    days = sequence(
        *(unix_date(col(bound).cast("date")) for bound in ("after", "until"))
    )
    gaps_by_day = gaps.withColumn("day", explode(days))
    return (
        join_lookup(
            _with_update_day(feed), gaps_by_day, ["day"], spread_by=["feed_seq"]
        )
        .filter((col("time") > col("after")) & (col("time") <= col("until")))
        .select("feed_seq", "updated_at", "clm_id", "run_id")
        .distinct()
    )
