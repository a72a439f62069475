"""Run detection (gaps and islands): frozen counters, crowding episodes and capacity periods.

These operators use exact timestamps, so the data can be heavily skewed towards one place. Runs are
therefore detected within each time block first, and only each block's first and last segments are
merged with those of the neighbouring blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.functions.timeparts import interval_literal
from crowdgauge.operators.readings import dedup_keep_last, floor_time

BLOCK_MINUTES = 6 * 60

# A counter is considered frozen when a run of identical counts reaches both thresholds.
MIN_FROZEN_READINGS = 4
MIN_FROZEN_SPAN = timedelta(hours=2)

AdjacencyPredicate = Callable[[Column, Column], Column]


def _merge_adjacent_runs(
    segments: DataFrame, is_adjacent: AdjacencyPredicate
) -> DataFrame:
    """Merge consecutive segments with equal `value` into numbered runs, per place and `block`."""
    block_window = Window.partitionBy("place_id", "block").orderBy("first_ts")
    is_consecutive = F.lag("next_ts").over(block_window).isNull()
    has_same_value = F.col("value") == F.lag("value").over(block_window)
    continues_run = (
        is_consecutive
        & has_same_value
        & is_adjacent(F.lag("last_ts").over(block_window), F.col("first_ts"))
    )
    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        segments.withColumns(
            {
                "starts": ~F.coalesce(continues_run, F.lit(False)),
                "successor": F.coalesce(
                    "next_ts", F.lead("first_ts").over(block_window)
                ),
            }
        )
        .withColumn("run_no", F.count_if("starts").over(cumulative_window))
        .groupBy("place_id", "block", "run_no", "value")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max_by("successor", "last_ts").alias("next_ts"),
            F.sum("n_readings").alias("n_readings"),
            F.max("peak").alias("peak"),
        )
    )


def find_runs(
    readings: DataFrame, value: Column, is_adjacent: AdjacencyPredicate
) -> DataFrame:
    """Find maximal runs of equal, non-null `value`. `readings` must be unique per place and time.

    `is_adjacent(prev_ts, ts)` decides whether two consecutive timestamps can belong to the same
    run. Each run has `value`, `first_ts`, `last_ts`, `n_readings`, `peak` (its maximum occupancy)
    and `next_ts` (the start of the place's next run).
    """
    single_row_segments = floor_time(readings, BLOCK_MINUTES, into="block").select(
        "place_id",
        "block",
        value.alias("value"),
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        F.lit(None).cast("timestamp_ntz").alias("next_ts"),
        F.lit(1).alias("n_readings"),
        F.col("occupancy").alias("peak"),
    )
    # Interior segments are complete and stay partitioned by block. Boundary segments get a null
    # block so that the second pass can merge them across blocks.
    is_interior = (F.col("run_no") > 1) & F.col("next_ts").isNotNull()
    segments = _merge_adjacent_runs(single_row_segments, is_adjacent).withColumn(
        "block", F.when(is_interior, F.col("block"))
    )
    return _merge_adjacent_runs(segments, is_adjacent).drop("block", "run_no")


def find_frozen_counters(
    readings: DataFrame,
    min_readings: int = MIN_FROZEN_READINGS,
    min_span: timedelta = MIN_FROZEN_SPAN,
) -> DataFrame:
    """Find periods within a day in which a counter was stuck on the same non-zero value."""
    valid_df = dedup_keep_last(readings).dropna(subset="occupancy")
    runs = find_runs(
        valid_df,
        F.col("occupancy"),
        lambda prev_ts, ts: F.to_date(prev_ts) == F.to_date(ts),
    )
    return runs.filter(
        (F.col("value") != 0)
        & (F.col("n_readings") >= min_readings)
        & (F.col("last_ts") - F.col("first_ts") >= interval_literal(min_span))
    ).select(
        "place_id",
        "first_ts",
        "last_ts",
        F.col("value").alias("occupancy"),
        "n_readings",
    )


def find_crowding_episodes(
    readings: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find episodes in which a place stayed at or above its capacity."""
    valid_df = dedup_keep_last(readings).dropna(subset=["occupancy", "capacity"])
    is_full = (F.col("capacity") > 0) & (F.col("occupancy") >= F.col("capacity"))
    runs = find_runs(
        valid_df, is_full, lambda prev_ts, ts: ts - prev_ts <= interval_literal(max_gap)
    )
    return runs.filter("value").select(
        "place_id", "first_ts", "last_ts", "n_readings", "peak"
    )


def build_capacity_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each place's capacity. The current row has a null `valid_to`."""
    valid_df = dedup_keep_last(readings).dropna(subset="capacity")
    return find_runs(
        valid_df, F.col("capacity"), lambda prev_ts, ts: F.lit(True)
    ).select(
        "place_id",
        F.col("first_ts").alias("valid_from"),
        F.col("next_ts").alias("valid_to"),
        F.col("value").alias("capacity"),
        "n_readings",
    )
