"""Clean and deduplicate raw readings to one row per place and quarter hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.functions.timeparts import (
    CALENDAR_PARTS,
    EPOCH,
    SLOT_MINUTES,
    calendar_parts,
    iso_week_key,
    timestamp_ntz_literal,
)
from crowdgauge.schemas import READING_KEY, WEEK_KEY
from crowdgauge.shuffles import repartition_by_range


def floor_time(
    readings: DataFrame, minutes: int = SLOT_MINUTES, into: str = "ts"
) -> DataFrame:
    """Floor `ts` to a multiple of `minutes` and store the result in column `into`.

    `window` drops rows with a null timestamp, so the `coalesce` fallback is never used. It makes
    the column non-nullable, which stops later joins from pushing different null filters down into
    branches that could otherwise reuse the same scan and shuffle.
    """
    window_start = F.window("ts", f"{minutes} minutes")["start"]
    return readings.withColumn(
        into, F.coalesce(window_start, timestamp_ntz_literal(EPOCH))
    )


def dedup_keep_last(
    rows: DataFrame, keys: Sequence[str] = READING_KEY, order: str = "seq"
) -> DataFrame:
    """Deduplicate by `keys`, keeping the whole row with the highest `order`, including its nulls.

    Rows that tie on `order` must be exact duplicates. Uses an aggregation instead of a ranking
    window so that hot keys are reduced before the shuffle.
    """
    agg_exprs = [
        F.expr(f"max_by(`{c}`, `{order}`) AS `{c}`")
        for c in rows.columns
        if c not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs).select(*rows.columns)


def dedup_by_week(readings: DataFrame) -> DataFrame:
    """Apply `dedup_keep_last` after range-partitioning by week, place and time."""
    keys = (*WEEK_KEY, *READING_KEY)
    partitioned_df = repartition_by_range(
        readings.withColumns(iso_week_key("ts")), *keys
    )
    return dedup_keep_last(partitioned_df, keys).select(*readings.columns)


def get_latest_per_slot(readings: DataFrame, by_week: bool = False) -> DataFrame:
    """Return the last row to arrive for each place and quarter hour, with `ts` floored.

    Input without `seq`, such as a refreshed history, must already be floored and deduplicated. An
    off-grid timestamp violates that assumption and fails the query.

    Use `by_week` for full histories, where few rows share a slot: rows are aggregated only after
    the shuffle, in tasks of bounded size, and the output is range-partitioned like a weekly table.
    """
    if "seq" in readings.columns:
        floored_df = floor_time(readings.filter("place_id IS NOT NULL"))
        return dedup_by_week(floored_df) if by_week else dedup_keep_last(floored_df)
    error_message = F.concat(
        F.lit("readings without seq must lie on quarter hours: "), "ts"
    )
    on_grid_check = F.assert_true(
        F.col("ts") == F.col("_floored"), error_message
    ).isNull()
    return floor_time(readings, into="_floored").filter(on_grid_check).drop("_floored")


def clamp_negatives(readings: DataFrame) -> DataFrame:
    """Clamp negative occupancy, caused by counter resets, to 0. Nulls are preserved."""
    return readings.withColumn("occupancy", F.expr("IF(occupancy < 0, 0, occupancy)"))


def filter_usable_counts(readings: DataFrame) -> DataFrame:
    """Drop rows with null occupancy and clamp negative values to 0."""
    return clamp_negatives(readings.filter("occupancy IS NOT NULL"))


def build_slot_series(readings: DataFrame, by_week: bool = False) -> DataFrame:
    """Build the base series for reports, dropping slots whose last arrival has null occupancy."""
    return filter_usable_counts(get_latest_per_slot(readings, by_week)).drop("seq")


def with_calendar(rows: DataFrame, *names: str) -> DataFrame:
    """Add the named calendar columns that `rows` is missing, derived from `ts`.

    Existing columns are not overwritten, so callers can supply their own `period` or `season`.
    """
    missing_cols = [
        name for name in names if name in CALENDAR_PARTS and name not in rows.columns
    ]
    return (
        rows.withColumns(calendar_parts("ts", *missing_cols)) if missing_cols else rows
    )


def prepare_readings(readings: DataFrame, by_week: bool = False) -> DataFrame:
    """Build the canonical table: one row per place and slot, with every calendar column."""
    return with_calendar(
        clamp_negatives(get_latest_per_slot(readings, by_week)), *CALENDAR_PARTS
    )


def collect_reported_slots(readings: DataFrame) -> DataFrame:
    """Collect the distinct `slots` (at most 96) that have any raw row, per place and `date`."""
    slots_df = with_calendar(floor_time(readings), "date", "slot")
    return slots_df.groupBy("place_id", "date").agg(
        F.collect_set("slot").alias("slots")
    )


def hint_shuffle_join(lookup_df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a derived table so that neither side is broadcast.

    Spark overestimates the size of join output and would otherwise broadcast the readings.
    """
    return lookup_df.hint("merge")


def with_centre_id(rows: DataFrame, places: DataFrame, how: str = "inner") -> DataFrame:
    """Add `centre_id` from `places`. The default inner join drops unregistered places.

    `places` grows with the number of centres, so broadcasting is left to Spark's size threshold
    instead of being hinted.
    """
    return rows.drop("centre_id").join(
        places.select("place_id", "centre_id"), "place_id", how
    )
