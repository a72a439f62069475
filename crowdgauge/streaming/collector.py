"""Streaming jobs that ingest readings from landed responses and track collector sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdgauge.functions.timeparts import interval_literal
from crowdgauge.jobs.collector import append_accepted_readings, open_collected_table
from crowdgauge.schemas import BIGINT, TIMESTAMP_NTZ, WEEK_KEY, columns
from crowdgauge.sources.commits import Store
from crowdgauge.sources.folders import materialize
from crowdgauge.sources.layers import LayeredTable
from crowdgauge.sources.store import weekly_table
from crowdgauge.streaming.runner import fold_batches

SESSION_GAP = timedelta(minutes=40)
POLLS = columns(seq=BIGINT, centre_id=BIGINT, ts=TIMESTAMP_NTZ)
SESSIONS = columns(
    centre_id=BIGINT, first_ts=TIMESTAMP_NTZ, last_ts=TIMESTAMP_NTZ, polls=BIGINT
)


def stream_ingest(
    snapshots: DataFrame,
    places: DataFrame,
    opening_hours: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append readings from accepted snapshots to the collected table.

    Each reading is written exactly once, no matter how late it arrives.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        append_accepted_readings(
            open_collected_table(store), batch_df, places, opening_hours
        )

    return fold_batches(snapshots, process_batch, folder, every)


def _span() -> list[Column]:
    first_ts = F.min("first_ts").alias("first_ts")
    last_ts = F.max("last_ts").alias("last_ts")
    return [first_ts, last_ts, F.sum("polls").alias("polls")]


def merge_sessions(
    intervals: DataFrame, gap: timedelta, *partition_cols: str
) -> DataFrame:
    """Merge each centre's polling intervals that overlap or are at most `gap` apart."""
    window = Window.partitionBy("centre_id", *partition_cols).orderBy(
        "first_ts", "last_ts"
    )
    prev_max_ts = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "starts", F.col("first_ts") - prev_max_ts > interval_literal(gap)
        )
        .withColumn("session_no", F.count_if("starts").over(window))
        .groupBy("centre_id", *partition_cols, "session_no")
        .agg(*_span())
        .select(*SESSIONS.fieldNames())
    )


def _sessions_table(store: Store, gap: timedelta) -> LayeredTable:
    """Return the sessions table, partitioned by start week (about one row per centre and day)."""
    key_cols = ("centre_id", "first_ts")
    table = weekly_table(store, "sessions", SESSIONS, key_cols, "first_ts")
    return LayeredTable(
        table, lambda intervals: merge_sessions(intervals, gap, *WEEK_KEY)
    )


def read_sessions(
    spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each centre's polling sessions, with the poll count in `polls`."""
    return merge_sessions(_sessions_table(Store(spark, folder), gap).read(), gap)


def write_session_batch(
    batch_df: DataFrame, store: Store, gap: timedelta = SESSION_GAP
) -> None:
    """Deduplicate a batch's polls against earlier batches, then sessionize and store them.

    Stored sessions are not read. Polls are pre-aggregated per centre into tumbling windows of
    length `gap`, so the sort stays small no matter how often a centre is polled.
    """
    polls_table = weekly_table(store, "polls", POLLS, key=("seq",))
    new_polls = materialize(
        polls_table.unseen(batch_df.select(*POLLS.fieldNames()).distinct(), batch_df)
    )
    intervals = (
        new_polls.selectExpr("*", "ts AS first_ts", "ts AS last_ts", "1 AS polls")
        .groupBy("centre_id", F.window("ts", f"{int(gap.total_seconds())} seconds"))
        .agg(*_span())
    )
    with store.change():
        _sessions_table(store, gap).add(merge_sessions(intervals, gap))
        polls_table.append(new_polls)


def stream_collector_sessions(
    snapshots: DataFrame,
    folder: str,
    every: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain the table read by `read_sessions`. Inactivity longer than `gap` ends a session."""
    return fold_batches(
        snapshots,
        lambda batch_df, store: write_session_batch(batch_df, store, gap),
        folder,
        every,
    )
