"""Remove outliers and closed days from a series.

Quartiles are computed from the input rows, so filtering before cleaning changes the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.operators.readings import with_calendar, with_centre_id
from crowdgauge.schemas import PLACE_KEY
from crowdgauge.shuffles import repartition_by_hash

FENCE_FACTOR = 1.5
FENCE_MARGINS = {"q1": "q1", "iqr": "q3 - q1"}


def fence_bounds(margin: str = "q1", k: float = FENCE_FACTOR) -> tuple[Column, Column]:
    """Return the lower and upper outlier bounds, computed from the columns `q1` and `q3`.

    The default margin is `k` times the first quartile: it scales with the slot's typical occupancy
    and never rejects a low count. "iqr" is Tukey's margin, `k` times the interquartile range.
    """
    if margin not in FENCE_MARGINS:
        raise ValueError(
            f"margin must be one of {tuple(FENCE_MARGINS)}, not {margin!r}"
        )
    width = f"{float(k)}D * ({FENCE_MARGINS[margin]})"
    return F.expr(f"q1 - {width}"), F.expr(f"q3 + {width}")


def is_within_fence(margin: str = "q1", k: float = FENCE_FACTOR) -> Column:
    """Return whether `occupancy` is within the outlier bounds, inclusive."""
    return F.col("occupancy").between(*fence_bounds(margin, k))


def compute_slot_quartiles(
    series: DataFrame, keys: Sequence[str] = PLACE_KEY
) -> DataFrame:
    """Compute `n_readings`, exact `q1` and `q3`, and bounds `low` and `high` per weekday and slot."""
    quartiles = F.percentile("occupancy", [0.25, 0.75])
    return (
        with_calendar(series, "dow", "slot")
        .repartition(*keys, "dow", "slot")
        .groupBy(*keys, "dow", "slot")
        .agg(
            F.count("occupancy").alias("n_readings"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("q3"),
        )
        .withColumns(dict(zip(("low", "high"), fence_bounds())))
    )


def with_slot_quartiles(
    series: DataFrame, keys: Sequence[str] = PLACE_KEY
) -> DataFrame:
    """Add the exact `q1` and `q3` of each reading's weekday and slot.

    A slot has one value per week. Ranking these in a window and interpolating between the two
    around each quartile's position takes half the time of aggregating and joining back.
    """
    rank_window = Window.partitionBy(*keys, "dow", "slot").orderBy("occupancy")
    slot_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def quantile(p: float) -> Column:
        weight = f"greatest(1 - abs(_rank - 1 - (_size - 1) * {p}D), 0)"
        return F.expr(f"sum(occupancy * {weight})").over(slot_window)

    rank_cols = {
        "_rank": F.row_number().over(rank_window),
        "_size": F.count("*").over(slot_window),
    }
    return (
        with_calendar(series, "dow", "slot")
        .filter("occupancy IS NOT NULL")
        .withColumns(rank_cols)
        .withColumns({"q1": quantile(0.25), "q3": quantile(0.75)})
        .drop(*rank_cols)
    )


def drop_outliers(
    series: DataFrame,
    keys: Sequence[str] = PLACE_KEY,
    margin: str = "q1",
    k: float = FENCE_FACTOR,
) -> DataFrame:
    """Drop readings outside the outlier bounds for their weekday and slot."""
    return (
        with_slot_quartiles(series, keys)
        .filter(is_within_fence(margin, k))
        .drop("q1", "q3")
    )


def drop_closed_days(series: DataFrame, keys: Sequence[str] = PLACE_KEY) -> DataFrame:
    """Drop dates with zero occupancy all day, such as holidays."""
    return (
        with_calendar(series, "date")
        .withColumn("_peak", F.max("occupancy").over(Window.partitionBy(*keys, "date")))
        .filter("_peak > 0")
        .drop("_peak")
    )


def clean_readings(
    series: DataFrame,
    keys: Sequence[str] = PLACE_KEY,
    margin: str = "q1",
    subgroup_keys: Sequence[str] = (),
    weight: float = 1,
) -> DataFrame:
    """Drop outliers, then any days left with only zeros. Adds `dow`, `slot` and `date`.

    `subgroup_keys` splits a place's rows into groups that are cleaned independently. Rows are
    shuffled once, by place; both steps and any later grouping by place reuse that partitioning.
    Input already partitioned by place with the same `weight` is not shuffled again, even if its
    rows have since been replicated.
    """
    group_keys = (*keys, *subgroup_keys)
    partitioned = repartition_by_hash(series, *keys, weight=weight)
    return drop_closed_days(drop_outliers(partitioned, group_keys, margin), group_keys)


def find_outlier_readings(series: DataFrame) -> DataFrame:
    """Return readings rejected by the default fence (`by_default`) or Tukey's fence (`by_iqr`)."""
    return (
        with_slot_quartiles(series)
        .withColumns(
            {"by_default": ~is_within_fence("q1"), "by_iqr": ~is_within_fence("iqr")}
        )
        .filter(F.col("by_default") | F.col("by_iqr"))
        .select("place_id", "ts", "occupancy", "q1", "q3", "by_default", "by_iqr")
    )


def find_closed_days(series: DataFrame, places: DataFrame) -> DataFrame:
    """Return the days that cleaning drops as closed, flagging whether the whole centre was closed."""
    is_inlier = is_within_fence()
    daily_stats = (
        with_calendar(
            with_slot_quartiles(repartition_by_hash(series, *PLACE_KEY)), "date"
        )
        .groupBy("place_id", "date")
        .agg(
            F.max(F.when(is_inlier, F.col("occupancy"))).alias("peak"),
            F.count_if(is_inlier).alias("zero_readings"),
            F.count_if(~is_inlier).alias("outliers"),
        )
    )
    # Unregistered places all have a null centre_id, so give each its own window partition.
    is_registered = F.col("centre_id").isNotNull()
    centre_day_window = Window.partitionBy(
        "centre_id", "date", F.when(~is_registered, F.col("place_id"))
    )
    return (
        with_centre_id(daily_stats, places, "left")
        .withColumn(
            "whole_centre",
            F.when(is_registered, F.max("peak").over(centre_day_window) == 0),
        )
        .filter(F.col("peak") == 0)
        .select("place_id", "date", "zero_readings", "outliers", "whole_centre")
    )
