"""Jobs that prepare, refresh, merge, compact and read the week-partitioned readings history."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.jobs.levels import history_table
from crowdgauge.operators import merging
from crowdgauge.operators.readings import (
    clamp_negatives,
    dedup_by_week,
    dedup_keep_last,
    get_latest_per_slot,
    prepare_readings,
)
from crowdgauge.schemas import READING_KEY, READINGS, WEEK_KEY, SchemaError
from crowdgauge.sources.commits import Store
from crowdgauge.sources.store import (
    HISTORY_TABLE,
    RangePartitionedRows,
    PartitionedTable,
    open_table,
    weekly_table,
)
from crowdgauge.sources.tables import read_table, read_tables
from crowdgauge.sources.week_range import ALL_WEEKS, WeekRange

FEED_INPUTS = ("readings", "snapshots", "weekly_logs", "places")
MIN_FILE_ROWS = 1000


def prepare(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Merge the raw `readings` into the canonical table, partitioned by week.

    The table stores each slot's `seq`, so the latest record takes precedence across runs.
    """
    prepared = prepare_readings(read_table(spark, input_dir, "readings"), by_week=True)
    table = history_table(Store(spark, output_dir), prepared.drop(*WEEK_KEY).schema)
    table.merge(
        RangePartitionedRows(prepared),
        lambda existing, updates: dedup_keep_last(existing.unionByName(updates)),
    )
    return table.read().select(*prepared.columns).drop("seq")


def merge_feeds(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Merge stored readings, landed snapshots and historical logs into one weekly table.

    The table also stores each feed's latest count, so feeds can be added incrementally across runs.
    """
    merged = merging.merge_feeds(
        merging.feed_counts(*read_tables(spark, input_dir, *FEED_INPUTS))
    )
    table = history_table(Store(spark, output_dir), merged.schema)
    table.merge(
        merged,
        lambda existing, updates: merging.merge_feeds(
            merging.last_per_feed(existing, updates)
        ),
    )
    return table.read().drop(*WEEK_KEY, *merging.FEEDS)


def refresh_weeks(
    spark: SparkSession, input_dir: str, output_dir: str, file_rows: int | None = None
) -> DataFrame:
    """Fully overwrite each (place, week) present in the re-read `fresh_readings`.

    The first run loads `readings` first. See `initialize_history` and `overwrite_place_weeks`.
    """
    store = Store(spark, output_dir)
    initialize_history(store, read_table(spark, input_dir, "readings"), file_rows)
    overwrite_place_weeks(store, read_table(spark, input_dir, "fresh_readings"))
    return open_table(store).read().drop(*WEEK_KEY)


def initialize_history(
    store: Store, readings: DataFrame, file_rows: int | None = None
) -> None:
    """Create the week-partitioned history table from `readings` if it does not exist.

    The table has one clamped row per slot, with an `origin` of 'stored' or 'fresh'. Each file in a
    week covers a range of places, so a smaller `file_rows` lets single-place pages scan less data.
    """
    _load(store, _with_origin(readings, "stored", by_week=True), file_rows)


def estimate_rows_per_file(readings: DataFrame) -> int:
    """Estimate the rows per file for a history that mostly serves single-place queries.

    Uses the square root of the row count, with a minimum of `MIN_FILE_ROWS`. As the history grows,
    files get larger while each page scans a smaller fraction of them.
    """
    return max(math.isqrt(readings.count()), MIN_FILE_ROWS)


def overwrite_place_weeks(store: Store, fresh_readings: DataFrame) -> None:
    """Atomically overwrite each (place, week) in `fresh_readings`. Other weeks are not written."""
    slots = _with_origin(fresh_readings, "fresh")
    _rewrite_affected_weeks(
        store, fresh_readings, lambda existing: merging.refresh_tail(existing, slots)
    )


def upsert_readings(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Upsert late and corrected `fresh_readings` into the stored slots without deleting any rows.

    The first run loads `readings` first. Counter values are stored unmodified.
    """
    readings, fresh_readings = read_tables(
        spark, input_dir, "readings", "fresh_readings"
    )
    store = Store(spark, output_dir)
    slots = get_latest_per_slot(readings, by_week=True).drop("seq")
    _load(store, slots.withColumn("action", F.lit("kept")))
    _rewrite_affected_weeks(
        store,
        fresh_readings,
        lambda existing: merging.upsert(existing, get_latest_per_slot(fresh_readings)),
    )
    return open_table(store).read().drop(*WEEK_KEY)


def _with_origin(readings: DataFrame, origin: str, by_week: bool = False) -> DataFrame:
    slots = clamp_negatives(get_latest_per_slot(readings, by_week).drop("seq"))
    return slots.withColumn("origin", F.lit(origin))


def _load(store: Store, slots: DataFrame, file_rows: int | None = None) -> None:
    """Write the initial history and its levels, unless the table already exists.

    `slots` must already be range-partitioned by week.
    """
    table = history_table(store, slots.schema, file_rows=file_rows)
    if not table.exists():
        with store.change():
            table.append(RangePartitionedRows(slots))
            table.keep_levels()


def _rewrite_affected_weeks(
    store: Store, fresh_readings: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply `transform` to the week partitions in `fresh_readings` and update the levels."""
    table = history_table(store, open_table(store).schema)
    table.rewrite(table.partitions_of(fresh_readings), transform)


def open_raw_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the weekly table of raw readings that collectors append to."""
    return weekly_table(Store(spark, path), HISTORY_TABLE, READINGS)


def compact(table: PartitionedTable, week_range: WeekRange = ALL_WEEKS) -> None:
    """Compact week partitions of raw readings, keeping the latest row per place and timestamp."""
    if "seq" not in table.schema.names or "streamed" in table.schema.names:
        raise SchemaError(f"{table.store.root} holds no raw readings")

    def deduplicate(existing: DataFrame) -> DataFrame | RangePartitionedRows:
        deduplicated = dedup_by_week(existing)
        return (
            RangePartitionedRows(deduplicated)
            if tuple(table.key) == READING_KEY
            else deduplicated
        )

    table.rewrite(week_range.choose(table.partitions()), deduplicate)


def compute_weekly_stats(raw_readings: DataFrame) -> DataFrame:
    """Return the row count, distinct place count, maximum `seq` and total occupancy per week."""
    return raw_readings.groupBy(*WEEK_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("place_id").alias("n_places"),
        F.max("seq").alias("max_seq"),
        F.zeroifnull(F.sum("occupancy")).alias("total"),
    )


def read_week_range(table: PartitionedTable, week_range: WeekRange) -> DataFrame:
    """Read a positional range of week partitions, pruning all others."""
    return table.read(week_range.choose(table.partitions()))
