"""Data quality metrics for raw readings: completeness, consistency and timeliness."""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.functions import timeparts
from crowdgauge.operators.hours import is_open, open_slots, with_hours, with_place_hours
from crowdgauge.operators.readings import (
    dedup_keep_last,
    floor_time,
    collect_reported_slots,
    with_calendar,
    with_centre_id,
)
from crowdgauge.schemas import WEEK_KEY
from crowdgauge.shuffles import repartition_by_hash, repartition_by_range
from crowdgauge.sources.folders import materialize


def reading_quality(readings: DataFrame, places: DataFrame) -> DataFrame:
    """Count data quality issues by type, for every place that has readings or is registered."""
    occupancy = F.col("occupancy")
    capacity = F.col("capacity")
    issue_conditions = {
        "null_rows": occupancy.isNull(),
        "negative_rows": occupancy < 0,
        "over_capacity_rows": (capacity > 0) & (occupancy > capacity),
        "off_grid_rows": F.col("ts") != F.col("slot_start"),
    }
    slot_metrics = {
        "n_rows": F.count("*"),
        "n_slots": F.lit(1),
        "conflicts": (F.min(occupancy) < F.max(occupancy)).cast("int"),
        **{name: F.count_if(condition) for name, condition in issue_conditions.items()},
    }
    # Repartition first: most slots have one row, so map-side aggregation would only waste memory.
    place_metrics_df = (
        repartition_by_hash(
            floor_time(readings, into="slot_start"), "place_id", "slot_start"
        )
        .groupBy("place_id", "slot_start")
        .agg(
            *[metric.alias(name) for name, metric in slot_metrics.items()],
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .groupBy("place_id")
        .agg(
            *[F.sum(name).alias(name) for name in slot_metrics],
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    return with_centre_id(place_metrics_df, places, "full").select(
        "place_id",
        F.col("centre_id").isNotNull().alias("registered"),
        *[F.zeroifnull(name).alias(name) for name in slot_metrics],
        "first_ts",
        "last_ts",
    )


def counter_balance(readings: DataFrame) -> DataFrame:
    """Reconcile occupancy against entries minus exits, per place and day."""
    valid_df = dedup_keep_last(readings).dropna(
        subset=["occupancy", "entries", "exits"]
    )
    discrepancy = F.col("occupancy").cast("long") - F.col("entries") + F.col("exits")
    return (
        with_calendar(valid_df, "date")
        .groupBy("place_id", "date")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(discrepancy != 0).alias("mismatches"),
            F.max(F.abs(discrepancy)).alias("max_abs_gap"),
            F.max_by(discrepancy, "ts").alias("closing_gap"),
            F.min(F.when(discrepancy != 0, F.col("ts"))).alias("first_mismatch"),
        )
    )


def collection_coverage(
    readings: DataFrame, places: DataFrame, opening_hours: DataFrame
) -> DataFrame:
    """Count the open quarter hours `expected` and `seen` per place and week, with their ratio.

    Readings are expected on every date from a place's first non-null occupancy through its last.
    """
    day, date = F.col("day"), F.col("date")
    daily_slots_df = collect_reported_slots(readings.filter("occupancy IS NOT NULL"))
    next_date = F.lead(date).over(Window.partitionBy("place_id").orderBy(date))
    seen_count = F.when(
        day == date, F.size(F.array_intersect("due", "slots"))
    ).otherwise(0)
    return (
        with_place_hours(daily_slots_df, places, opening_hours)
        .withColumn("silent_until", F.coalesce(F.date_sub(next_date, 1), date))
        .withColumn("day", F.explode(F.sequence(date, "silent_until")))
        .withColumns({"due": open_slots(day), **timeparts.iso_week_key(day)})
        .groupBy("place_id", *WEEK_KEY)
        .agg(F.sum(F.size("due")).alias("expected"), F.sum(seen_count).alias("seen"))
        .filter(F.col("expected") > 0)
        .withColumn("coverage", F.col("seen") / F.col("expected"))
    )


def find_collector_outages(
    readings: DataFrame,
    places: DataFrame,
    opening_hours: DataFrame,
    step_minutes: int = 30,
) -> DataFrame:
    """Find runs of consecutive scheduled polls for which no place in a centre reported data.

    Polls are scheduled every `step_minutes` within opening hours; the default works for both
    collector cadences. Only a successful scheduled poll ends a run, so an outage can span nights
    and closed days.
    """
    epoch_minute = F.col("at")
    centre_window = Window.partitionBy("centre_id").orderBy(epoch_minute)
    cumulative_window = centre_window.rowsBetween(Window.unboundedPreceding, 0)
    reported_slots_df = (
        with_centre_id(collect_reported_slots(readings), places)
        .select("centre_id", "date", F.explode("slots").alias("slot"))
        .distinct()
        .withColumn(
            "at", F.expr(f"unix_date(date) * {timeparts.MINUTES_PER_DAY}L + slot")
        )
        .withColumn("dow", F.weekday("date"))
    )
    window_exprs = {
        "run_no": F.count_if(is_open() & (epoch_minute % step_minutes == 0)).over(
            cumulative_window
        ),
        "next_at": F.lead(epoch_minute).over(centre_window),
    }
    next_poll = epoch_minute - F.pmod(epoch_minute, step_minutes) + step_minutes
    polls_in_gap = F.sequence(next_poll, F.col("next_at") - 1, F.lit(step_minutes))
    return (
        with_hours(reported_slots_df, opening_hours)
        .withColumns(window_exprs)
        .filter(next_poll < F.col("next_at"))
        .withColumn("due", F.explode(polls_in_gap))
        .withColumns(timeparts.weekday_and_slot(F.col("due")))
        .filter(is_open())
        .groupBy("centre_id", "run_no")
        .agg(
            timeparts.from_epoch_minutes(F.min("due")).alias("first_missed"),
            timeparts.from_epoch_minutes(F.max("due")).alias("last_missed"),
            F.count("*").alias("n_missed"),
        )
        .drop("run_no")
    )


def with_arrival_delay(readings: DataFrame) -> DataFrame:
    """Add `delay`: how far each row's `ts` lags the maximum `ts` received so far for its place.

    The running maximum is computed over range partitions of roughly equal size, regardless of skew
    across places. Only the first place in a partition can continue from the previous one, so the
    carry-over table has at most one row per shuffle partition and is broadcast. All input columns
    are materialized, so select only the required ones first.
    """
    range_partitioned_df = repartition_by_range(readings, "place_id", "seq")
    materialized_df = materialize(
        range_partitioned_df.withColumn("range_no", F.spark_partition_id())
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    prior_ranges_window = (
        Window.partitionBy("place_id").orderBy("range_no").rowsBetween(*preceding_frame)
    )
    prior_rows_window = (
        Window.partitionBy("place_id", "range_no")
        .orderBy("seq")
        .rowsBetween(*preceding_frame)
    )
    carryover_df = (
        materialized_df.groupBy("place_id", "range_no")
        .agg(F.max("ts").alias("latest"))
        .select(
            "place_id",
            "range_no",
            F.max("latest").over(prior_ranges_window).alias("carried"),
        )
        .dropna()
    )
    running_max_ts = F.greatest("ts", "carried", F.max("ts").over(prior_rows_window))
    hash_partitioned_df = repartition_by_hash(materialized_df, "place_id", "range_no")
    return hash_partitioned_df.join(
        F.broadcast(carryover_df), ["place_id", "range_no"], "left"
    ).select(*readings.columns, (running_max_ts - F.col("ts")).alias("delay"))


def late_arrivals(readings: DataFrame) -> DataFrame:
    """Count out-of-order rows per place (all, over an hour, over a day), with the maximum delay."""
    thresholds = {
        "late_rows": timedelta(0),
        "over_hour": timedelta(hours=1),
        "over_day": timedelta(1),
    }
    delay = F.col("delay")
    return (
        with_arrival_delay(readings.select("place_id", "seq", "ts"))
        .groupBy("place_id")
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.count_if(delay > timeparts.interval_literal(x)).alias(name)
                for name, x in thresholds.items()
            ],
            F.max(delay).cast("long").alias("max_delay_seconds"),
        )
    )


def lateness_limit_losses(
    readings: DataFrame, limits_minutes: Collection[int] = (15, 60, 360, 1440, 10080)
) -> DataFrame:
    """Compute the data each place would lose under each lateness limit, if enforced row by row.

    A row is dropped if an earlier arrival for its place has a timestamp at least the limit past the
    end of the row's quarter hour. `changed_slots` counts slots that would lose their last arrival,
    and `lost_slots` counts those that would lose every row.
    """
    slot_end = F.col("slot_start") + timeparts.interval_literal(
        timedelta(minutes=timeparts.SLOT_MINUTES)
    )
    limits = sorted(set(limits_minutes))
    lost_row_counts = [
        F.count_if(
            F.col("overdue") >= timeparts.interval_literal(timedelta(minutes=limit))
        )
        for limit in limits
    ]
    delay_df = floor_time(
        with_arrival_delay(readings.select("place_id", "seq", "ts")), into="slot_start"
    )
    overdue_df = delay_df.withColumn("overdue", F.col("ts") + F.col("delay") - slot_end)
    return (
        repartition_by_hash(overdue_df, "place_id", "slot_start")
        .groupBy("place_id", "slot_start")
        .agg(
            F.count("*").alias("n_rows"),
            F.map_from_arrays(F.lit(limits), F.array(*lost_row_counts)).alias(
                "lost_by_limit"
            ),
        )
        .selectExpr(
            "place_id", "n_rows", "explode(lost_by_limit) AS (limit_minutes, lost)"
        )
        .groupBy("place_id", "limit_minutes")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("lost").alias("lost_rows"),
            F.expr("count_if(lost > 0) AS changed_slots"),
            F.expr("count_if(lost = n_rows) AS lost_slots"),
        )
    )
