"""Plans for the live page: week-to-date occupancy, optionally compared with a baseline.

The current time is always passed as `as_of`, so the page can be reproduced for any point in time.
`chosen` is a DataFrame of the places to include and defaults to all places.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.functions.timeparts import (
    lookback_start,
    slot_end,
    slot_timestamp,
    timestamp_ntz_literal,
)
from crowdgauge.operators import baseline
from crowdgauge.operators.charts import robust_ceiling
from crowdgauge.operators.filters import (
    filter_places,
    filter_time_range,
    filter_weekday,
)
from crowdgauge.operators.readings import build_slot_series, with_calendar

SLOT_FRAMES = ("first_week", "baseline")
LOOKBACK_WEEKS = 4

# Additive smoothing for occupancy ratios, so that small counts (3 people vs. 1) don't look like a spike.
PACE_SMOOTHING = 5


def get_week_to_date(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return the uncleaned series from this week's Monday through the 15-minute slot of `as_of`."""
    return build_slot_series(
        filter_time_range(readings, lookback_start(as_of), slot_end(as_of))
    )


def day_curve(
    readings: DataFrame,
    as_of: datetime,
    weekdays: Collection[int] | None = None,
    chosen: DataFrame | None = None,
    ceilings: DataFrame | None = None,
) -> DataFrame:
    """Return this week's uncleaned readings with a chart `ceiling` from each place's full history.

    Pass precomputed `ceilings` to avoid scanning that history.
    """
    readings = filter_places(readings, chosen)
    current = with_calendar(
        get_week_to_date(filter_weekday(readings, weekdays), as_of), "dow"
    )
    ceilings = (
        robust_ceiling(build_slot_series(readings)) if ceilings is None else ceilings
    )
    joined = current.join(ceilings, "place_id")
    return joined.select("place_id", "ts", "dow", "occupancy", "ceiling")


def compare_to_baseline(
    readings: DataFrame,
    places: DataFrame,
    as_of: datetime,
    weeks: int = LOOKBACK_WEEKS,
    weekdays: Collection[int] | None = None,
    frame: str = "first_week",
    chosen: DataFrame | None = None,
) -> DataFrame:
    """Compare this week with the cleaned mean of the prior `weeks`, as two series per place and slot.

    The output covers the slots that the centre had in the first lookback week or, if `frame` is
    "baseline", all slots that have a baseline. A slot without a baseline falls back to its
    first-week reading.
    """
    if weeks not in baseline.LOOKBACKS:
        raise ValueError(
            f"the lookback must be one of {baseline.LOOKBACKS} weeks, not {weeks}"
        )
    if frame not in SLOT_FRAMES:
        raise ValueError(f"frame must be one of {SLOT_FRAMES}, not {frame!r}")
    readings = filter_weekday(readings, weekdays)

    def get_first_week(df: DataFrame) -> DataFrame:
        week_bounds = lookback_start(as_of, weeks), lookback_start(as_of, weeks - 1)
        return baseline.week_values(
            build_slot_series(filter_time_range(df, *week_bounds)), "fallback"
        )

    def get_baseline(df: DataFrame) -> DataFrame:
        return baseline.baseline_profile(df, as_of, weeks)

    # Slots are defined per centre, so its unselected places are read only to determine the slots.
    centre_places = (
        None if chosen is None else places.join(chosen, "centre_id", "left_semi")
    )
    slot_source = (get_first_week if frame == "first_week" else get_baseline)(
        filter_places(readings, centre_places)
    )
    slots = filter_places(baseline.centre_frame(slot_source, places), chosen)
    selected_readings = filter_places(readings, chosen)
    slot_baselines = baseline.overlay_baseline(
        slots, get_baseline(selected_readings), get_first_week(selected_readings)
    )
    current = baseline.week_values(
        get_week_to_date(selected_readings, as_of), "current"
    )
    return baseline.comparison_long(baseline.align_current(slot_baselines, current))


def build_live_page(
    readings: DataFrame,
    places: DataFrame,
    as_of: datetime,
    weeks: int = LOOKBACK_WEEKS,
    weekdays: Collection[int] | None = None,
    chosen: DataFrame | None = None,
    ceilings: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Return the page's tables by name. If `ceilings` is given, each scans only the weeks it needs."""
    selected_readings = filter_weekday(filter_places(readings, chosen), weekdays)
    return {
        "current": get_week_to_date(selected_readings, as_of).select(
            "place_id", "ts", "occupancy"
        ),
        "baseline": baseline.baseline_profile(selected_readings, as_of, weeks),
        "comparison": compare_to_baseline(
            readings, places, as_of, weeks, weekdays, chosen=chosen
        ),
        "day_curve": day_curve(readings, as_of, weekdays, chosen, ceilings),
    }


def forecast_rest_of_day(
    readings: DataFrame, as_of: datetime, weeks: int = LOOKBACK_WEEKS
) -> DataFrame:
    """Forecast today's remaining slots as `outlook`: their `baseline` scaled by today's `pace`.

    The pace is the median smoothed ratio of today's counts so far to their baselines, or 1 if no
    ratio is available.
    """
    readings = filter_weekday(readings, [as_of.weekday()])
    today = baseline.week_values(get_week_to_date(readings, as_of), "today")
    slots = baseline.align_current(
        baseline.baseline_profile(readings, as_of, weeks), today
    )
    ratio = F.expr(f"(today + {PACE_SMOOTHING}D) / (baseline + {PACE_SMOOTHING}D)")
    pace = F.coalesce(F.median(ratio).over(Window.partitionBy("place_id")), F.lit(1.0))
    forecast_expr = f"greatest((baseline + {PACE_SMOOTHING}D) * pace - {PACE_SMOOTHING}, 0) AS outlook"
    return (
        slots.withColumns(
            {"ts": slot_timestamp(F.lit(as_of.date()), F.col("slot")), "pace": pace}
        )
        .filter(F.col("ts") > timestamp_ntz_literal(as_of))
        .selectExpr("place_id", "ts", "baseline", "pace", forecast_expr)
    )
