"""Arrivals, departures and length of stay, derived from cumulative turnstile counters.

Each reading is compared with the previous one. To prevent a high-frequency place from skewing a
task, windows are partitioned by hour, and a second pass handles the boundaries between hours.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crowdgauge.functions.timeparts import interval_literal, interval_to_microseconds
from crowdgauge.operators.readings import (
    dedup_keep_last,
    floor_time,
    filter_usable_counts,
)

_MICROS_PER_MINUTE = 60_000_000


def _build_hourly_windows(
    readings: DataFrame,
) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    """Return the readings with `hour_start`, plus per-hour and per-day window specs."""
    return (
        floor_time(readings, 60, into="hour_start"),
        Window.partitionBy("place_id", "hour_start").orderBy("ts"),
        Window.partitionBy("place_id", "date").orderBy("hour_start"),
    )


def _first_last_aggregates(*names: str) -> list[Column]:
    """Build `first_<name>` and `last_<name>` aggregates: the earliest and latest non-null value."""
    return [
        agg_func(name, F.when(F.col(name).isNotNull(), F.col("ts"))).alias(
            f"{prefix}_{name}"
        )
        for name in names
        for prefix, agg_func in (("first", F.min_by), ("last", F.max_by))
    ]


def _counter_deltas(current: list[Column], previous: list[Column]) -> dict[str, Column]:
    """Return the deltas between two `[entries, exits]` pairs. A reset restarts both from 0."""
    is_reset = (current[0] < previous[0]) | (current[1] < previous[1])
    arrivals, departures = (
        F.when(is_reset, c).otherwise(c - p) for c, p in zip(current, previous)
    )
    return {
        "arrivals": arrivals,
        "departures": departures,
        "resets": is_reset.cast("int"),
    }


def compute_hourly_flows(readings: DataFrame) -> DataFrame:
    """Compute `arrivals`, `departures` and counter `resets` per place and clock hour."""
    counter_cols = ("entries", "exits")
    valid_df = dedup_keep_last(readings).filter(
        (F.col("entries") >= 0) & (F.col("exits") >= 0)
    )
    valid_df, hour_window, day_window = _build_hourly_windows(valid_df)
    intra_hour_deltas = _counter_deltas(
        [F.col(c) for c in counter_cols],
        [F.lag(c).over(hour_window) for c in counter_cols],
    )
    hourly_df = (
        valid_df.withColumns(intra_hour_deltas)
        .groupBy("place_id", "hour_start")
        .agg(
            *[F.sum(name).alias(name) for name in intra_hour_deltas],
            *_first_last_aggregates(*counter_cols),
        )
        .withColumn("date", F.to_date("hour_start"))
    )
    boundary_deltas = _counter_deltas(
        [F.col(f"first_{c}") for c in counter_cols],
        [F.lag(f"last_{c}", default=0).over(day_window) for c in counter_cols],
    )
    metrics = [
        (F.zeroifnull(name) + delta).alias(name)
        for name, delta in boundary_deltas.items()
    ]
    return hourly_df.select("place_id", "hour_start", *metrics)


def compute_daily_stay_time(
    readings: DataFrame, max_hold: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute `person_minutes`, `visits` and `mean_stay` per place and day.

    Each count is carried forward to the next reading, for at most `max_hold`. `visits` is the day's
    final cumulative entry count, or null if that counter decreased during the day.
    """

    def compute_person_micros(
        occupancy_col: str, start_col: str, end_ts: Column
    ) -> Column:
        duration = F.least(end_ts - F.col(start_col), interval_literal(max_hold))
        return F.when(
            end_ts.isNotNull(),
            F.col(occupancy_col).cast("double") * interval_to_microseconds(duration),
        )

    def has_decreased(
        current_col: str, previous_col: str, window: WindowSpec
    ) -> Column:
        return F.col(current_col) < F.max(previous_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    valid_df, hour_window, day_window = _build_hourly_windows(
        filter_usable_counts(dedup_keep_last(readings))
    )
    intra_hour_exprs = {
        "spent": compute_person_micros(
            "occupancy", "ts", F.lead("ts").over(hour_window)
        ),
        "fell": has_decreased("entries", "entries", hour_window),
    }
    boundary_exprs = {
        "spent_after": compute_person_micros(
            "last_occupancy", "last_ts", F.lead("first_ts").over(day_window)
        ),
        "fell_before": has_decreased("first_entries", "last_entries", day_window),
    }
    total_person_micros = F.sum(F.zeroifnull("spent") + F.zeroifnull("spent_after"))
    is_monotonic = F.count_if(F.col("fell") | F.col("fell_before")) == 0
    return (
        valid_df.withColumns(intra_hour_exprs)
        .groupBy("place_id", "hour_start")
        .agg(
            F.sum("spent").alias("spent"),
            F.bool_or("fell").alias("fell"),
            *_first_last_aggregates("ts", "occupancy", "entries"),
        )
        .withColumn("date", F.to_date("hour_start"))
        .withColumns(boundary_exprs)
        .groupBy("place_id", "date")
        .agg(
            (total_person_micros / _MICROS_PER_MINUTE).alias("person_minutes"),
            F.when(is_monotonic, F.max("last_entries")).alias("visits"),
        )
        .withColumn(
            "mean_stay", F.expr("IF(visits > 0, person_minutes / visits, NULL)")
        )
    )
