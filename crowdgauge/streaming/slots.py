"""Streaming deduplication to one reading per place and 15-minute slot, updatable or final."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdgauge.functions.timeparts import SLOT_MINUTES, interval_literal
from crowdgauge.operators.merging import union_weeks
from crowdgauge.operators.readings import floor_time
from crowdgauge.schemas import (
    BIGINT,
    COUNTER_COLUMNS,
    COUNTERS,
    READINGS,
    TIMESTAMP_NTZ,
    WEEK_KEY,
    columns,
)
from crowdgauge.shuffles import materialize_place_lookup
from crowdgauge.sources.commits import Store
from crowdgauge.sources.layers import LayeredTable
from crowdgauge.sources.store import (
    RangePartitionedRows,
    PartitionedTable,
    weekly_table,
)
from crowdgauge.streaming.runner import fold_batches

ALLOWED_LATENESS = timedelta(hours=1)
OPEN_SLOT_BUCKETS = 16
SLOT_KEY = ["place_id", "slot_start"]
SLOTS = columns(
    columns(place_id=BIGINT, slot_start=TIMESTAMP_NTZ, seq=BIGINT),
    COUNTER_COLUMNS,
    arrivals=BIGINT,
)

_MIN_SEQ = -(2**63)


def _aggregate_by_slot(rows: DataFrame, *further: Column) -> DataFrame:
    """Return each slot's last arrival, total `arrivals` and any extra aggregates in `further`."""
    latest_counters = [F.max_by(name, "seq").alias(name) for name in COUNTERS]
    total_arrivals = F.sum("arrivals").alias("arrivals")
    # Also group by week and day to avoid reshuffling rows already partitioned by those columns.
    group_cols = [
        *SLOT_KEY,
        *(name for name in (*WEEK_KEY, "day") if name in rows.columns),
    ]
    return rows.groupBy(*group_cols).agg(
        F.max("seq").alias("seq"), *latest_counters, total_arrivals, *further
    )


def slots_table(store: Store) -> LayeredTable:
    """Return the table holding the last arrival and the `arrivals` count per place and slot."""
    table = weekly_table(store, "slots", SLOTS, SLOT_KEY, "slot_start")
    return LayeredTable(table, _aggregate_by_slot, unique_in_layer=True)


def stream_slot_latest(
    readings: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `slots_table`, accepting arbitrarily late data."""

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        arrivals_df = floor_time(batch_df, into="slot_start").withColumn(
            "arrivals", F.lit(1)
        )
        slots = slots_table(store)
        slots.add(
            RangePartitionedRows(
                _aggregate_by_slot(
                    slots.table.dealt(arrivals_df.select(*SLOTS.fieldNames()))
                )
            )
        )

    return fold_batches(readings, process_batch, folder, every)


def _open_slots_table(store: Store) -> PartitionedTable:
    """Return the state table of open slots, a few per place.

    A place's maximum `last_ts` is the latest event time seen for it and drives its watermark.
    """
    schema = columns(SLOTS, last_ts=TIMESTAMP_NTZ)
    bucket = F.pmod(F.hash("place_id"), OPEN_SLOT_BUCKETS)
    return PartitionedTable(store, "open_slots", schema, SLOT_KEY, {"bucket": bucket})


def _closed_slots_table(store: Store) -> LayeredTable:
    """Return the table of emitted slots. Later layers only increment their `late_rows`."""
    schema = columns(SLOTS, late_rows=BIGINT)
    table = weekly_table(store, "final_slots", schema, SLOT_KEY, "slot_start")
    late_rows = F.sum("late_rows").alias("late_rows")
    return LayeredTable(
        table, lambda rows: _aggregate_by_slot(rows, late_rows), unique_in_layer=True
    )


def _get_cross_day_watermarks(events: DataFrame, close_delay: Column) -> DataFrame:
    """Return the watermark rows (`seq`, `ts`) that each place and `day` needs from later days.

    An event closes the slots that start at least `close_delay` before it. If that cutoff falls on
    another day, the event is copied to that day. Each day before the cutoff's day receives only
    the first event that closes all of its slots.
    """
    date_cols = {"day": F.to_date("ts"), "reach": F.to_date(F.col("ts") - close_delay)}
    dated_df = (
        events.select("place_id", "seq", "ts")
        .dropna(subset="ts")
        .withColumns(date_cols)
    )
    first_events_df = dated_df.groupBy("place_id", *date_cols).agg(
        F.struct(F.min("seq").alias("seq"), F.min_by("ts", "seq").alias("ts")).alias(
            "first"
        )
    )
    day_desc_window = Window.partitionBy("place_id").orderBy(F.desc("day"))
    closing_event = F.min("first").over(
        day_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    full_day_watermarks = (
        first_events_df.selectExpr(
            "place_id", "stack(2, reach, first, day, NULL) AS (day, first)"
        )
        .groupBy("place_id", "day")
        .agg(F.min("first").alias("first"))
        .withColumn("closing", closing_event)
        .filter("closing IS NOT NULL")
        .select("place_id", "day", "closing.*")
    )
    partial_day_watermarks = dated_df.filter("reach != day").selectExpr(
        "place_id", "reach AS day", "seq", "ts"
    )
    return full_day_watermarks.unionByName(partial_day_watermarks)


def finalize_slot_batch(batch_df: DataFrame, store: Store, lateness: timedelta) -> None:
    """Check each row for lateness, emit the slots the batch closes, and keep the rest in state.

    The batch is shuffled once, into the output table's range partitions. The rows from
    `_get_cross_day_watermarks` let each place and day be evaluated independently there, so a hot
    place is spread over many tasks.
    """
    open_table = _open_slots_table(store)
    closed_table = _closed_slots_table(store)
    buckets = open_table.partitions_of(batch_df)
    close_delay = interval_literal(timedelta(minutes=SLOT_MINUTES) + lateness)
    deadline = F.col("slot_start") + close_delay

    # An open slot aggregates its earlier rows, which all arrived on time and precede this batch.
    state_df = open_table.read(buckets).withColumnsRenamed(
        {"last_ts": "ts", "arrivals": "waited"}
    )
    combined_df = union_weeks(
        batch_df.select(*READINGS.fieldNames()), state_df.drop("slot_start", "bucket")
    )
    is_from_state = F.col("waited").isNotNull()
    n_rows = F.coalesce("waited", F.lit(1))
    arrival_order = F.when(is_from_state, _MIN_SEQ).otherwise(F.col("seq"))

    max_ts_df = materialize_place_lookup(
        combined_df.groupBy("place_id").agg(F.max("ts").alias("clock"))
    )
    max_ts_df = max_ts_df.withColumnRenamed("place_id", "clock_of")
    open_df = (
        floor_time(combined_df, into="slot_start")
        .join(max_ts_df, F.expr("place_id <=> clock_of"))
        .filter(F.col("clock") < deadline)
        .withColumn("arrivals", n_rows)
    )

    watermarks_df = _get_cross_day_watermarks(
        combined_df.withColumn("seq", arrival_order), close_delay
    ).withColumn("is_tick", F.lit(True))
    events_df = union_weeks(
        combined_df.withColumn("day", F.to_date("ts")), watermarks_df
    )
    day_start = F.col("day").cast(TIMESTAMP_NTZ)
    partitioned_df = closed_table.table.dealt(
        events_df.withColumn("slot_start", day_start), "place_id", "day"
    )
    arrival_window = Window.partitionBy(*WEEK_KEY, "place_id", "day").orderBy("turn")
    running_max_ts, final_max_ts = (
        F.max("ts").over(
            arrival_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (Window.currentRow, Window.unboundedFollowing)
    )
    windowed_df = partitioned_df.withColumn("turn", arrival_order).withColumns(
        {"clock": running_max_ts, "last_clock": final_max_ts}
    )
    is_late = ~is_from_state & (F.col("clock") >= deadline)
    closed_df = (
        floor_time(windowed_df.filter("is_tick IS NULL"), into="slot_start")
        .filter(F.col("last_clock") >= deadline)
        .withColumns(
            {
                "seq": F.when(~is_late, F.col("seq")),
                "arrivals": F.when(is_late, 0).otherwise(n_rows),
                "late_rows": is_late.cast("long"),
            }
        )
    )
    with store.change():
        closed_table.add(RangePartitionedRows(closed_table.resolve(closed_df)))
        open_table.rewrite(
            buckets, lambda _: _aggregate_by_slot(open_df, F.max("ts").alias("last_ts"))
        )


def stream_final_slots(
    readings: DataFrame,
    folder: str,
    every: str | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each place's 15-minute slot to the `final_slots` table once, when it becomes final.

    A slot is final when a reading for the same place has an event time at least `lateness` after
    the slot's end. Rows that arrive for it after that reading are only counted. Each place has its
    own watermark, which advances row by row in `seq` order, so results do not depend on batch
    boundaries and a bad timestamp at one place does not affect the others.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        finalize_slot_batch(batch_df, store, lateness)

    return fold_batches(readings, process_batch, folder, every)


def lateness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return a report that accounts for every row processed by `stream_final_slots`.

    The report has one row per place and slot. `status` is 'final' if the slot was emitted, 'open'
    if it is still pending, and 'missed' if all its rows arrived too late. Input rows are counted in
    `arrivals` (on time), `late_rows` (ignored) or `waiting_rows`. Only final slots have counters.
    """
    store = Store(spark, folder)
    closed_df = _closed_slots_table(store).read()
    open_df = _open_slots_table(store).read()
    slots_df = union_weeks(
        closed_df.withColumn("status", F.expr("IF(arrivals > 0, 'final', 'missed')")),
        open_df.selectExpr(*SLOT_KEY, "'open' AS status", "arrivals AS waiting_rows"),
    )
    row_count_cols = ["arrivals", "late_rows", "waiting_rows"]
    return slots_df.select(
        *SLOT_KEY, "status", "seq", *COUNTERS, *row_count_cols
    ).fillna(0, row_count_cols)
