"""Estimate true occupancy where a counter was reset or frozen.

A reset loses the current occupancy: counts are too low by that offset until midnight, and go
negative as people leave. A frozen counter repeats the same value for hours. In both cases the
place's typical curve is used to extrapolate from the last valid readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.functions.timeparts import interval_literal
from crowdgauge.models.curves import fit_typical_curves, with_typical_occupancy
from crowdgauge.operators.readings import (
    clamp_negatives,
    get_latest_per_slot,
    with_centre_id,
)
from crowdgauge.operators.runs import MIN_FROZEN_READINGS, MIN_FROZEN_SPAN

# A day's only negative count is treated as a miscount, not a reset, if it is at least this value.
MIN_MISCOUNT = -3

_INT_MAX = 2**31 - 1
_FRAME_TO_CURRENT = (Window.unboundedPreceding, 0)
_FRAME_PRECEDING = (Window.unboundedPreceding, -1)
_FRAME_UNBOUNDED = (Window.unboundedPreceding, Window.unboundedFollowing)


def _detect_resets(slots: DataFrame) -> DataFrame:
    """Add `reset_no`, the running count of resets per day, and each reading's `shortfall`.

    The shortfall is how far a count is below the value predicted from the previous three readings.
    A reset is detected when the cumulative entry count restarts. If counts go negative without a
    restart, the reset is placed at the steepest preceding drop to about 0.
    """
    day_window = Window.partitionBy("place_id", "date").orderBy("ts")
    preceding_window, running_window, full_day_window = (
        day_window.rowsBetween(*frame)
        for frame in (_FRAME_PRECEDING, _FRAME_TO_CURRENT, _FRAME_UNBOUNDED)
    )
    residual = F.expr("occupancy - typical")
    history_cols = {
        "recent": F.array(
            *[F.lag(residual, offset, 0).over(day_window) for offset in (1, 2, 3)]
        ),
        "last_entries": F.last("entries", ignorenulls=True).over(preceding_window),
        "negatives_before": F.expr("count_if(occupancy < 0)").over(preceding_window),
    }
    reset_signal_cols = {
        "shortfall": F.sort_array("recent")[1] - residual,
        "restarts": F.expr("count_if(entries < last_entries / 2)").over(running_window),
    }
    drop_score = "IF(negatives_before + restarts = 0, shortfall - 2D * greatest(occupancy, 0), NULL)"
    inferred_reset_cols = {
        "n_negative": F.expr("count_if(occupancy < 0 AND restarts = 0)").over(
            full_day_window
        ),
        "lowest": F.expr("min(IF(restarts = 0, occupancy, NULL))").over(
            full_day_window
        ),
        "fell_at": F.expr(f"max_by(ts, {drop_score})").over(full_day_window),
    }
    is_after_inferred_reset = (
        f"(n_negative > 1 OR lowest < {MIN_MISCOUNT}) AND ts >= fell_at"
    )
    return (
        slots.withColumns(history_cols)
        .withColumns(reset_signal_cols)
        .withColumns(inferred_reset_cols)
        .withColumn(
            "reset_no", F.expr(f"restarts + IF({is_after_inferred_reset}, 1, 0)")
        )
    )


def _correct_resets(slots: DataFrame) -> DataFrame:
    """Add `restored`: the count plus a per-reset offset large enough to remove negative values."""
    reset_window = Window.partitionBy("place_id", "date", "reset_no")
    reset_offset = F.greatest(
        F.expr("min_by(greatest(shortfall, 0), ts)").over(reset_window),
        F.expr("max(-double(occupancy))").over(reset_window),
    )
    restored = F.expr("occupancy + IF(reset_no > 0, forgotten, 0)")
    return slots.withColumn("forgotten", reset_offset).withColumn("restored", restored)


def _impute_frozen_counts(slots: DataFrame) -> DataFrame:
    """Add `thawed`, the imputed value for each repeat of a frozen count.

    It is the typical curve plus a residual linearly interpolated between the two ends of the run.
    """
    day_window = Window.partitionBy("place_id", "date").orderBy("ts")
    run_window = (
        Window.partitionBy("place_id", "date", "run_no")
        .orderBy("ts")
        .rowsBetween(*_FRAME_UNBOUNDED)
    )
    change_flags = [
        F.col(name) != F.lag(name).over(day_window) for name in ("occupancy", "entries")
    ]
    adjacent_row_cols = {
        "moved": change_flags[0] | change_flags[1],
        "next_slot": F.lead("slot").over(day_window),
        "next_surplus": F.lead("surplus").over(day_window),
    }
    run_cols = {
        "run_length": F.count("*").over(run_window),
        "run_span": F.last("ts").over(run_window) - F.first("ts").over(run_window),
        "from_slot": F.first("slot").over(run_window),
        "from_surplus": F.first("surplus").over(run_window),
        "to_slot": F.last("next_slot").over(run_window),
        "to_surplus": F.last("next_surplus").over(run_window),
    }
    is_repeat = F.expr(
        f"occupancy != 0 AND slot > from_slot AND run_length >= {MIN_FROZEN_READINGS}"
    )
    is_long_run = F.col("run_span") >= interval_literal(MIN_FROZEN_SPAN)
    residual_drift = (
        "(to_surplus - from_surplus) * (slot - from_slot) / (to_slot - from_slot)"
    )
    imputed = F.expr(f"typical + from_surplus + coalesce({residual_drift}, 0)")
    return (
        slots.withColumn("surplus", F.expr("restored - typical"))
        .withColumns(adjacent_row_cols)
        .withColumn(
            "run_no",
            F.count_if("moved").over(day_window.rowsBetween(*_FRAME_TO_CURRENT)),
        )
        .withColumns(run_cols)
        .withColumn("thawed", F.when(is_repeat & is_long_run, imputed))
    )


def repair_counter_resets(readings: DataFrame, places: DataFrame) -> DataFrame:
    """Return the raw `counted` value and the corrected `estimate` per place and 15-minute slot.

    `repair` is 'reset', 'frozen', 'clamped' for a miscount just below 0, or 'none' if the count is
    unchanged. `centre_id` is null for an unregistered place.
    """
    latest_readings = get_latest_per_slot(readings).filter("occupancy IS NOT NULL")
    slots = with_typical_occupancy(
        latest_readings, fit_typical_curves(clamp_negatives(latest_readings))
    )
    repaired = (
        slots.transform(_detect_resets)
        .transform(_correct_resets)
        .transform(_impute_frozen_counts)
    )
    return with_centre_id(repaired, places, "left").selectExpr(
        "place_id",
        "centre_id",
        "ts",
        "occupancy AS counted",
        f"int(least(greatest(rint(coalesce(thawed, restored)), 0), {_INT_MAX})) AS estimate",
        """CASE WHEN thawed IS NOT NULL THEN 'frozen' WHEN reset_no > 0 THEN 'reset'
                WHEN occupancy < 0 THEN 'clamped' ELSE 'none' END AS repair""",
    )
