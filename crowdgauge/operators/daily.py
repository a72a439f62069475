"""Daily aggregates of a series, and metrics derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.functions.rounding import rounded_mean
from crowdgauge.functions.timeparts import MINUTES_PER_DAY, minute_of_day
from crowdgauge.operators.cleaning import drop_outliers
from crowdgauge.operators.readings import with_calendar
from crowdgauge.shuffles import repartition_by_hash


def peak_sort_key(value_col: str) -> Column:
    """Return a sort key whose daily maximum is the earliest row with the highest `value_col`.

    The key is a single number rather than a struct, which lets `max_by` run as a hash aggregate.
    """
    return F.col(value_col).cast("long") * MINUTES_PER_DAY - minute_of_day("ts")


def daily_aggregates(value_col: str = "occupancy") -> list[Column]:
    """Return the daily aggregate expressions: `n_readings`, `peak`, `peak_ts` and rounded `mean`."""
    return [
        F.count(value_col).alias("n_readings"),
        F.max(value_col).alias("peak"),
        F.max_by("ts", peak_sort_key(value_col)).alias("peak_ts"),
        rounded_mean(value_col).alias("mean"),
    ]


def aggregate_daily_stats(series: DataFrame) -> DataFrame:
    """Compute the `daily_aggregates` and the unrounded `day_mean` per place and `date`."""
    return (
        with_calendar(series, "date")
        .groupBy("place_id", "date")
        .agg(*daily_aggregates(), F.avg("occupancy").alias("day_mean"))
    )


def aggregate_cleaned_days(series: DataFrame) -> DataFrame:
    """Return the same result as `aggregate_daily_stats(clean_readings(series))`.

    Closed days are dropped after aggregation, which avoids sorting all readings by date.
    """
    return aggregate_daily_stats(
        drop_outliers(repartition_by_hash(series, "place_id"))
    ).filter("peak > 0")


def with_day_stats(series: DataFrame) -> DataFrame:
    """Add `day_peak` and the unrounded `day_mean` to every reading."""
    day_window = Window.partitionBy("place_id", "date")
    return with_calendar(series, "date").withColumns(
        {
            "day_peak": F.max("occupancy").over(day_window),
            "day_mean": F.avg("occupancy").over(day_window),
        }
    )


def deduplicate_days(annotated: DataFrame) -> DataFrame:
    """Deduplicate the output of `with_day_stats` to one row per place and date."""
    return annotated.select("place_id", "date", "day_peak", "day_mean").distinct()


def explode_daily_series(daily: DataFrame) -> DataFrame:
    """Explode each day into two rows, `series` 'peak' and 'mean', with the value in `people`."""
    metric_structs = [
        F.struct(F.lit(name).alias("series"), F.col(name).alias("people"))
        for name in ("peak", "mean")
    ]
    return daily.select("*", F.inline(F.array(*metric_structs)))


def unpivot_daily_stats(daily: DataFrame) -> DataFrame:
    """Unpivot daily peaks and means to long format: `(place_id, date, series, people)`."""
    return explode_daily_series(daily).select("place_id", "date", "series", "people")


def rank_busiest_days(daily: DataFrame) -> DataFrame:
    """Return each day's `day_rank` and the `ratio` of its mean to the place's overall mean."""
    rank_window = Window.partitionBy("place_id").orderBy(F.desc("day_mean"), "date")
    place_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_total = F.rint(F.col("day_mean") * F.col("n_readings"))
    place_mean = F.sum(day_total).over(place_window) / F.sum("n_readings").over(
        place_window
    )
    return daily.select(
        "place_id",
        "date",
        "day_mean",
        F.try_divide("day_mean", place_mean).alias("ratio"),
        F.row_number().over(rank_window).alias("day_rank"),
    )


def moving_daily_mean(daily: DataFrame, days: int = 28) -> DataFrame:
    """Compute the mean and peak over the trailing `days` calendar days, skipping missing dates."""
    trailing_window = (
        Window.partitionBy("place_id").orderBy("day_no").rangeBetween(1 - days, 0)
    )
    return daily.withColumn("day_no", F.unix_date("date")).select(
        "place_id",
        "date",
        "day_mean",
        F.count("*").over(trailing_window).alias("n_days"),
        F.avg("day_mean").over(trailing_window).alias("moving_mean"),
        F.max("peak").over(trailing_window).alias("moving_peak"),
    )
