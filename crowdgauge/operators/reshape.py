"""Long-to-wide pivots. Pivot values are listed explicitly, so no job runs to discover them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.functions.timeparts import MINUTES_PER_DAY
from crowdgauge.operators.filters import select_places

HALF_HOUR_COLUMNS = {
    f"t{s // 60:02d}{s % 60:02d}": s for s in range(0, MINUTES_PER_DAY, 30)
}
MONTH_DAY_COLUMNS = {f"d{day:02d}": day for day in range(1, 32)}


def _pivot_matrix(
    df: DataFrame,
    group_cols: Sequence[str],
    pivot_col: str,
    value_col: str,
    columns: Mapping[str, int],
) -> DataFrame:
    """Pivot `value_col` on `pivot_col` in a single aggregation, filling empty cells with 0."""
    agg_exprs = [
        F.expr(
            f"coalesce(max(IF({pivot_col} = {key}, {value_col}, NULL)), 0) AS {name}"
        )
        for name, key in columns.items()
    ]
    return df.groupBy(*group_cols).agg(*agg_exprs)


def pivot_places(
    series: DataFrame, places: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Pivot occupancy to one row per centre and time. `columns` maps output columns to place names."""
    selected_places = select_places(places, columns.values()).select(
        "place_id", "centre_id", "place"
    )
    agg_exprs = [
        F.max(F.when(F.col("place") == place, F.col("occupancy"))).alias(name)
        for name, place in columns.items()
    ]
    joined_df = series.select("place_id", "ts", "occupancy").join(
        selected_places, "place_id"
    )
    return joined_df.groupBy("centre_id", "ts").agg(*agg_exprs)


def weekday_slot_matrix(profile: DataFrame) -> DataFrame:
    """Pivot a slot profile to weekday rows and half-hour columns. Empty cells are 0."""
    return _pivot_matrix(
        profile, ["place_id", "dow"], "slot", "people", HALF_HOUR_COLUMNS
    )


def build_calendar_matrix(
    day_means: DataFrame, value_col: str = "day_mean", by: Sequence[str] = ()
) -> DataFrame:
    """Pivot calendar day means to month rows and day columns. Empty and invalid dates are 0."""
    group_cols = ["place_id", *by, "month"]
    return _pivot_matrix(
        day_means, group_cols, "month_day", value_col, MONTH_DAY_COLUMNS
    )


def build_period_delta_matrix(day_means: DataFrame) -> DataFrame:
    """Pivot the afternoon-minus-morning delta to the same layout as `build_calendar_matrix`."""
    return build_calendar_matrix(day_means, "delta")


def build_calendar_matrices(day_means: DataFrame) -> DataFrame:
    """Build both calendar matrices in one pass; the `matrix` column is 'level' or 'delta'."""
    unpivoted_df = day_means.withColumnRenamed("day_mean", "level").unpivot(
        ["place_id", "month", "month_day"], ["level", "delta"], "matrix", "cell"
    )
    return build_calendar_matrix(unpivoted_df, "cell", by=["matrix"])
