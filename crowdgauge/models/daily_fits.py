"""Per-place regression models on daily aggregates.

Spark aggregates the readings to one row per place and date. That leaves at most 366 rows per place
and year, so each place is fitted with NumPy in a single task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.functions.timeparts import week_start
from crowdgauge.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum gap between the robust fit's sum of absolute residuals and the optimum.
LOSS_TOLERANCE = 1e-4


def _fit_lad_line(place: pa.Table) -> pa.Table:
    """Fit a least absolute deviations line by iteratively refining a grid search over the slope.

    With the optimal intercept (the median residual), the loss is convex in the slope.
    """
    days = place["date"].cast(pa.int32()).to_numpy()
    x = (days - days.min()).astype(float)
    y = place["peak"].to_numpy().astype(float)
    slope = 0.0
    search_radius = np.ptp(y)
    grid = np.linspace(-1, 1, 17)
    while search_radius * x.sum() > LOSS_TOLERANCE:
        slopes = slope + search_radius * grid
        residuals = np.sort(y - slopes[:, None] * x, axis=1)
        losses = np.abs(residuals - residuals[:, [len(x) // 2]]).sum(axis=1)
        slope = slopes[losses.argmin()]
        search_radius = search_radius * (grid[1] - grid[0])
    intercept = np.median(y - slope * x)
    return pa.table(
        {
            "place_id": place["place_id"][:1],
            "first_date": place["date"].take([days.argmin()]),
            "n_days": [len(x)],
            "intercept": [intercept],
            "slope": [slope],
            "loss": [np.abs(y - intercept - slope * x).sum()],
        }
    )


def fit_robust_peak_trend(daily: DataFrame) -> DataFrame:
    """Fit a least absolute deviations trend line to each place's positive daily peaks.

    The line is `intercept + slope * days since first_date`, and `loss` is the sum of absolute
    residuals. Unlike with least squares, an outlier has no more influence than any other day.
    """
    schema = "place_id long, first_date date, n_days long"
    schema += ", intercept double, slope double, loss double"
    peaks = daily.filter("peak > 0").select("place_id", "date", "peak")
    return (
        peaks.groupBy("place_id")
        .applyInArrow(_fit_lad_line, schema)
        .filter("n_days > 1")
    )


def _fit_levels_and_effects(place: pa.Table) -> pa.Table:
    """Fit weekly levels and weekday effects for one place by least squares.

    Eliminating the weekly levels leaves at most seven normal equations, one per weekday effect.
    Their minimum-norm solution sums to 0, even if the weekdays form groups with no week in common.
    """
    means = place["day_mean"].to_numpy()
    week, weekday = (
        np.unique(place[name], return_inverse=True)[1] for name in ("week", "dow")
    )
    days_in_week = np.bincount(week)
    incidence = np.zeros((len(days_in_week), weekday.max() + 1))
    incidence[week, weekday] = 1

    def week_mean(values: np.ndarray) -> np.ndarray:
        return (np.bincount(week, values) / days_in_week)[week]

    normal_matrix = np.diag(incidence.sum(axis=0)) - incidence.T @ (
        incidence / days_in_week[:, None]
    )
    demeaned_sums = np.bincount(weekday, means - week_mean(means))
    effect = np.linalg.lstsq(normal_matrix, demeaned_sums, rcond=1e-10)[0][weekday]
    level = week_mean(means - effect)
    components = {
        "week_level": level,
        "weekday_effect": effect,
        "residual": means - level - effect,
    }
    return pa.table(
        {name: place[name] for name in ("place_id", "date", "day_mean")} | components
    )


def decompose_week_weekday(daily: DataFrame) -> DataFrame:
    """Decompose `day_mean` into `week_level`, `weekday_effect` and `residual` by least squares.

    Unlike a simple weekly mean, the level does not depend on which days of the week were open.
    """
    metric_cols = ("day_mean", "week_level", "weekday_effect", "residual")
    schema = "place_id long, date date, " + ", ".join(
        f"{name} double" for name in metric_cols
    )
    calendar_cols = [
        F.unix_date(week_start("date")).alias("week"),
        F.weekday("date").alias("dow"),
    ]
    days = daily.select("place_id", "date", "day_mean", *calendar_cols)
    return days.groupBy("place_id").applyInArrow(_fit_levels_and_effects, schema)
