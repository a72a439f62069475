"""Resampling and gap filling for occupancy time series.

Instead of joining against a time grid, each reading is exploded into the grid times up to the next
reading, so every generated row already has the two neighbours needed to interpolate it. Gaps are
exploded by date first and then by slot, which keeps arrays small even for multi-year gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.functions.rounding import round_half_even
from crowdgauge.functions.timeparts import (
    MINUTES_PER_DAY,
    SLOT_MINUTES,
    to_epoch_minutes,
    from_epoch_minutes,
    weekday_and_slot,
)
from crowdgauge.operators.hours import slots_between, with_hours
from crowdgauge.operators.readings import hint_shuffle_join, with_calendar

SCOPE_PARTITION_COLUMNS = {"day": ["date"], "series": []}


def _compute_centre_spans(
    points: DataFrame, places: DataFrame, partition_cols: list[str]
) -> DataFrame:
    """Return the centre-wide `first` and `last` minute for each place and partition with data."""
    centre_window = Window.partitionBy("centre_id", *partition_cols)
    return (
        points.groupBy("place_id", *partition_cols)
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .join(places, "place_id")
        .withColumns(
            {
                "first": F.min("first").over(centre_window),
                "last": F.max("last").over(centre_window),
            }
        )
    )


def resample_grid(
    series: DataFrame,
    places: DataFrame,
    scope: str = "day",
    step_minutes: int = SLOT_MINUTES,
    opening_hours: DataFrame | None = None,
) -> DataFrame:
    """Resample to one row per place and step, from its centre's first reading to its last.

    Scope "day" builds a separate grid per date; "series" also spans nights and missing weeks.
    The output includes the columns of `places`. `occupancy` and `fill` are null in generated rows.
    `before` and `after` are the neighbouring counts, null at the edges; `gap` is the minutes
    between them and `elapsed` is the offset of `ts` into that gap. With `opening_hours`, no rows
    are generated for closed times, but readings at those times are still used as neighbours.
    """
    if scope not in SCOPE_PARTITION_COLUMNS:
        raise ValueError(
            f"scope must be one of {tuple(SCOPE_PARTITION_COLUMNS)}, not {scope!r}"
        )
    if step_minutes < 1 or SLOT_MINUTES % step_minutes:
        raise ValueError(
            f"the step must divide {SLOT_MINUTES} minutes, not {step_minutes}"
        )
    partition_cols = SCOPE_PARTITION_COLUMNS[scope]
    points = with_calendar(series, *partition_cols).select(
        "place_id",
        *partition_cols,
        to_epoch_minutes(F.col("ts")).alias("at"),
        "occupancy",
    )
    place_window = Window.partitionBy("place_id", *partition_cols).orderBy("at")
    neighbour_exprs = {
        "previous_at": F.lag("at").over(place_window),
        "next_at": F.lead("at").over(place_window),
        "next_occupancy": F.lead("occupancy").over(place_window),
    }
    start = F.expr("nvl2(previous_at, at, first)")
    stop = F.expr("coalesce(next_at - 1, last)")
    day_starts = F.sequence(
        start - F.pmod(start, MINUTES_PER_DAY), stop, F.lit(MINUTES_PER_DAY)
    )
    first_slot = F.greatest(start - F.col("midnight"), F.lit(0)).cast("int")
    last_slot = F.least(stop - F.col("midnight"), F.lit(MINUTES_PER_DAY)).cast("int")
    if opening_hours is not None:
        places = with_hours(places, opening_hours)
        first_slot = F.greatest(first_slot, F.expr("opens[dow]"))
        last_slot = F.least(last_slot, F.expr("coalesce(closes[dow], -1)"))
    return (
        points.withColumns(neighbour_exprs)
        .join(
            hint_shuffle_join(_compute_centre_spans(points, places, partition_cols)),
            ["place_id", *partition_cols],
        )
        .withColumn("midnight", F.explode(day_starts))
        .withColumn("dow", weekday_and_slot(F.col("midnight"))["dow"])
        .withColumn(
            "slot", F.explode(slots_between(first_slot, last_slot, step_minutes))
        )
        .withColumn("minute", F.col("midnight") + F.col("slot"))
        .withColumn("ts", from_epoch_minutes(F.col("minute")))
        .selectExpr(
            *places.columns,
            "ts",
            "dow",
            "slot",
            "IF(minute = at, occupancy, NULL) AS occupancy",
            "IF(minute = at, 'observed', NULL) AS fill",
            "IF(minute >= at, occupancy, NULL) AS before",
            "IF(minute >= at, next_occupancy, occupancy) AS after",
            "minute - at AS elapsed",
            "next_at - at AS gap",
        )
    )


def interpolate_linear(grid: DataFrame) -> DataFrame:
    """Linearly interpolate interior gaps and forward-fill trailing ones. Leading gaps stay null."""
    before = F.col("before").cast("long")
    after = F.col("after").cast("long")
    # Divide exact integers only once, so floating-point error cannot shift a .5 before rounding.
    interpolated = (
        before * F.col("gap") + (after - before) * F.col("elapsed")
    ) / F.col("gap")
    fill_method = F.when(after.isNull(), "forward").when(before.isNotNull(), "linear")
    return grid.withColumns(
        {
            "occupancy": F.coalesce(
                "occupancy", round_half_even(interpolated).cast("int"), "before"
            ),
            "fill": F.coalesce("fill", fill_method),
        }
    )


def backfill(grid: DataFrame) -> DataFrame:
    """Fill the remaining nulls with the next known count."""
    fill_method = F.when(F.col("after").isNotNull(), "backward")
    return grid.withColumns(
        {
            "occupancy": F.coalesce("occupancy", "after"),
            "fill": F.coalesce("fill", fill_method),
        }
    )


def fill_gaps(
    series: DataFrame, places: DataFrame, opening_hours: DataFrame, scope: str = "day"
) -> DataFrame:
    """Return a gap-free series within opening hours; `fill` records each value's fill method."""
    grid = resample_grid(series, places, scope, opening_hours=opening_hours)
    return backfill(interpolate_linear(grid)).select(
        "place_id", "ts", "occupancy", "fill"
    )


def summarize_fill(filled_series: DataFrame) -> DataFrame:
    """Return the slot count, filled slot count and total occupancy per place and date."""
    return (
        with_calendar(filled_series, "date")
        .groupBy("place_id", "date")
        .agg(
            F.count("*").alias("n_slots"),
            F.count_if(F.col("fill") != "observed").alias("n_filled"),
            F.sum("occupancy").alias("total"),
        )
    )
