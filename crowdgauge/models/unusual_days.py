"""Score whole days for anomalies against a place's typical curve.

An outlier fence checks one slot at a time, so it misses a day that deviates slightly throughout or
peaks at an unusual hour. Here a day's counts are compared as one curve, after a square-root
transform that stabilizes their variance. Single-slot outliers are left to the fence, and are
clipped so that no slot dominates the day's score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.models.curves import (
    OPEN_DAY_OCCUPIED_SHARE,
    occupied_share,
    fit_typical_curves,
    with_typical_occupancy,
)

# The baseline level uses this many days on either side, so that seasonality is not flagged.
LEVEL_WINDOW_DAYS = 21
# Noise floor: the standard deviation of the square root of a Poisson count. No place is expected
# to vary less than this.
NOISE_DISTANCE = 0.5
ANOMALY_THRESHOLD = 2.5
# A slot's residual is capped at this multiple of the day's median absolute residual.
MAX_SLOT_DEVIATION = 4


def _clip_spikes(slots: DataFrame) -> DataFrame:
    """Clip `seen` to a band around the expected curve, scaled by the day's median ratio to it."""
    day_window = Window.partitionBy("place_id", "date")
    max_residual = MAX_SLOT_DEVIATION * F.greatest(
        F.median(F.abs("miss")).over(day_window), F.lit(NOISE_DISTANCE)
    )
    return (
        slots.withColumn(
            "fitted",
            F.expr("expected") * F.expr("median(seen / expected)").over(day_window),
        )
        .withColumn("miss", F.expr("seen - fitted"))
        .withColumn("reach", max_residual)
        .withColumn("seen", F.expr("fitted + least(greatest(miss, -reach), reach)"))
    )


def score_unusual_days(
    series: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return an anomaly score and classification for each place and date.

    `level_ratio` is the day's level relative to the baseline. `level_distance` is the component of
    the distance from the expected curve explained by that ratio; `shape_distance` is the remainder.
    `score` is the total distance relative to the place's median distance. `verdict` is 'usual' for
    scores below `threshold`, and otherwise 'closed', 'busier', 'quieter' or 'reshaped'.
    """
    daily_stats = (
        with_typical_occupancy(series, fit_typical_curves(series))
        .selectExpr(
            "*",
            "sqrt(occupancy + 0.375D) AS seen",
            "sqrt(typical + 0.375D) AS expected",
        )
        .transform(_clip_spikes)
        .groupBy("place_id", "date")
        .agg(
            F.count("*").alias("n_readings"),
            (occupied_share() > OPEN_DAY_OCCUPIED_SHARE).alias("is_open"),
            F.expr("sum(seen * expected) / sum(expected * expected) AS scale"),
            F.expr("avg(seen * seen) AS seen_square"),
            F.expr("avg(expected * expected) AS expected_square"),
        )
        .withColumn(
            "unexplained", F.expr("seen_square - scale * scale * expected_square")
        )
    )
    place_window = Window.partitionBy("place_id")
    baseline_window = place_window.orderBy(F.unix_date("date")).rangeBetween(
        -LEVEL_WINDOW_DAYS, LEVEL_WINDOW_DAYS
    )
    baseline_scale = F.expr("percentile(IF(is_open, scale, NULL), 0.5)").over(
        baseline_window
    )
    deviation_cols = {
        "level_ratio": F.expr("pow(scale / usual_scale, 2)"),
        "level_distance": F.expr("abs(scale - usual_scale) * sqrt(expected_square)"),
        "shape_distance": F.expr("sqrt(greatest(unexplained, 0))"),
    }
    distance = F.hypot("level_distance", "shape_distance")
    baseline_distance = F.greatest(
        F.median(distance).over(place_window), F.lit(NOISE_DISTANCE)
    )
    verdict = (
        F.when(F.col("score") < threshold, "usual")
        .when(~F.col("is_open"), "closed")
        .when(F.expr("shape_distance > level_distance"), "reshaped")
        .when(F.expr("level_ratio > 1"), "busier")
        .otherwise("quieter")
    )
    return (
        daily_stats.withColumn("usual_scale", F.coalesce(baseline_scale, F.lit(1.0)))
        .withColumns(deviation_cols)
        .withColumn("score", distance / baseline_distance)
        .select(
            "place_id",
            "date",
            "n_readings",
            *deviation_cols,
            "score",
            verdict.alias("verdict"),
        )
    )
