"""Typical daily occupancy curves per place, used for forecasting, data repair and day scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.functions.timeparts import MINUTES_PER_DAY, SLOT_MINUTES
from crowdgauge.operators.readings import hint_shuffle_join, with_calendar

# A curve has one point per 15-minute slot for each of three day types: weekday, Saturday, Sunday.
POINTS_PER_DAY = MINUTES_PER_DAY // SLOT_MINUTES
POINTS_PER_CURVE = 3 * POINTS_PER_DAY
_POINT_INDEX_SQL = (
    f"int(greatest(dow - 4, 0) * {POINTS_PER_DAY} + slot / {SLOT_MINUTES})"
)

# Closed days can have spurious counts, so a day is open only above this share of non-zero counts.
OPEN_DAY_OCCUPIED_SHARE = 0.1
# Smoothing weight of a slot's neighbours, as an equivalent number of readings.
NEIGHBOUR_WEIGHT = 4


def occupied_share() -> Column:
    """Return an aggregate for the share of counts above 0 (see `OPEN_DAY_OCCUPIED_SHARE`)."""
    return F.expr("avg(int(occupancy > 0))")


def _compute_point_medians(series: DataFrame) -> DataFrame:
    """Return the `median` and count `n` of open-day readings for every place and curve `point`."""
    is_open = (
        occupied_share().over(Window.partitionBy("place_id", "date"))
        > OPEN_DAY_OCCUPIED_SHARE
    )
    return (
        with_calendar(series.repartition("place_id"), "date", "dow", "slot")
        .withColumn("occupancy", F.when(is_open, F.col("occupancy")))
        .groupBy("place_id", F.expr(_POINT_INDEX_SQL).alias("point"))
        .agg(F.median("occupancy").alias("median"), F.count("occupancy").alias("n"))
        .groupBy("place_id")
        .agg(F.expr("map_from_entries(collect_list((point, (median, n)))) AS known"))
        .selectExpr("*", f"explode(sequence(0, {POINTS_PER_CURVE - 1})) AS point")
        .selectExpr(
            "place_id", "point", "known[point].median AS median", "known[point].n AS n"
        )
    )


def fit_typical_curves(series: DataFrame) -> DataFrame:
    """Fit each place's `curve`, an array of smoothed medians over its open days.

    Slots with fewer readings are shrunk more towards the nearest observed slots on either side. A
    day type with no readings is imputed from the other day types, so a curve has no missing values.
    """
    day_window = Window.partitionBy("place_id", "day_type").rowsBetween(
        Window.unboundedPreceding, -1
    )
    neighbour_medians = {
        "before": F.last("median", ignorenulls=True).over(day_window.orderBy("point")),
        "after": F.last("median", ignorenulls=True).over(
            day_window.orderBy(F.desc("point"))
        ),
    }
    neighbour_mean_sql = "(before + after) / 2"
    smoothed_sql = f"(n * median + {NEIGHBOUR_WEIGHT} * {neighbour_mean_sql}) / (n + {NEIGHBOUR_WEIGHT})"
    slot_window = Window.partitionBy("place_id", F.col("point") % POINTS_PER_DAY)
    return (
        _compute_point_medians(series)
        .withColumn("day_type", F.expr(f"point div {POINTS_PER_DAY}"))
        .withColumns(neighbour_medians)
        .withColumn(
            "own",
            F.expr(
                f"coalesce({smoothed_sql}, median, {neighbour_mean_sql}, before, after)"
            ),
        )
        .withColumn(
            "typical", F.coalesce("own", F.avg("own").over(slot_window), F.lit(0.0))
        )
        .groupBy("place_id")
        .agg(F.expr("sort_array(collect_list((point, typical))).typical AS curve"))
    )


def with_typical_occupancy(df: DataFrame, curves: DataFrame) -> DataFrame:
    """Add `date`, `dow`, `slot` and the `typical` curve value, dropping places with no curve."""
    joined = with_calendar(
        df.join(hint_shuffle_join(curves), "place_id"), "date", "dow", "slot"
    )
    return joined.withColumn("typical", F.expr(f"curve[{_POINT_INDEX_SQL}]")).drop(
        "curve"
    )
