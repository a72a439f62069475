"""Weekly, monthly and yearly occupancy trends per place."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.functions import timeparts
from crowdgauge.functions.rounding import WIDE_INTEGER, rounded_mean, rounded_ratio
from crowdgauge.operators.readings import with_calendar
from crowdgauge.schemas import WEEK_KEY

LEVEL_BASES = ("blend", "mean")
X_AXIS_MODES = ("ordinal", "calendar")


def fit_trend_line(points: DataFrame, x: str, y: str) -> DataFrame:
    """Fit a least-squares line to two integer columns per place, adding `trend` and `slope`.

    Both are computed from integer sums and rounded exactly to 2 decimals. They are null for a
    place with a single point.
    """

    def sum_over_place(term: Column) -> Column:
        return F.sum(term).over(Window.partitionBy("place_id")).cast(WIDE_INTEGER)

    x_col = F.col(x).cast("long")
    y_col = F.col(y).cast("long")
    terms = {
        "_n": F.lit(1),
        "_x": x_col,
        "_y": y_col,
        "_xx": x_col * x_col,
        "_xy": x_col * y_col,
    }
    n, sum_x, sum_y, sum_xx, sum_xy = map(F.col, terms)
    slope_num = n * sum_xy - sum_x * sum_y
    slope_denom = n * sum_xx - sum_x * sum_x
    trend_columns = {
        "trend": rounded_ratio(
            sum_y * slope_denom + slope_num * (n * x_col - sum_x),
            n * slope_denom,
            digits=2,
        ),
        "slope": rounded_ratio(slope_num, slope_denom, digits=2),
    }
    sums = {name: sum_over_place(term) for name, term in terms.items()}
    return points.withColumns(sums).withColumns(trend_columns).drop(*terms)


def compute_weekly_level(daily: DataFrame, basis: str = "blend") -> DataFrame:
    """Aggregate to one row per place and ISO week, with `week_level`, `week_date` and `days`.

    The level is the rounded mean of the daily peaks and means together ("blend"), or of the daily
    means alone ("mean"). `week_date` is the week's last date with data. `days` holds up to seven
    `(date, peak, mean)` structs, which avoids a join back to the daily rows.
    """
    if basis not in LEVEL_BASES:
        raise ValueError(f"basis must be one of {LEVEL_BASES}, not {basis!r}")
    level = (
        (F.col("peak").cast("long") + F.col("mean")) / 2
        if basis == "blend"
        else F.col("mean")
    )
    return (
        daily.withColumns(timeparts.iso_week_key("date"))
        .groupBy("place_id", *WEEK_KEY)
        .agg(
            F.max("date").alias("week_date"),
            rounded_mean(level).alias("week_level"),
            F.collect_list(F.struct("date", "peak", "mean")).alias("days"),
        )
    )


def with_week_index(weekly: DataFrame, x: str = "ordinal") -> DataFrame:
    """Add a zero-based `week_index`. Missing weeks are not counted unless `x` is "calendar"."""
    if x not in X_AXIS_MODES:
        raise ValueError(f"x must be one of {X_AXIS_MODES}, not {x!r}")
    week_window = Window.partitionBy("place_id").orderBy("week_date")
    if x == "ordinal":
        return weekly.withColumn("week_index", F.row_number().over(week_window) - 1)
    elapsed_days = F.datediff(
        "week_date", timeparts.week_start(F.first("week_date").over(week_window))
    )
    return weekly.withColumn("week_index", F.floor(elapsed_days / 7).cast("int"))


def fit_weekly_trend(weekly: DataFrame, x: str = "ordinal") -> DataFrame:
    """Add `week_index`, `trend` and `slope` to weekly levels."""
    return fit_trend_line(with_week_index(weekly, x), "week_index", "week_level")


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Return monthly means with `month_start` and a trend line fitted over calendar months."""
    indexed_months = monthly.withColumns(
        {
            "month_start": F.make_date("year", "month", F.lit(1)),
            "month_no": F.col("year") * 12 + F.col("month"),
        }
    )
    fitted = fit_trend_line(indexed_months, "month_no", "people")
    return fitted.select("place_id", "month_start", "people", "trend", "slope")


def year_over_year(series: DataFrame, weeks: int = 52) -> DataFrame:
    """Compare each month with the same slots `weeks` earlier, where both have a reading.

    Ordering by position within the cycle puts each reading directly after the one from the
    previous cycle, so `lag` can pair them without a self-join.
    """
    position = F.pmod(
        timeparts.to_epoch_minutes(F.col("ts")), weeks * 7 * timeparts.MINUTES_PER_DAY
    )
    cycle_window = Window.partitionBy("place_id").orderBy("position", "ts")
    has_prior = F.col("ts") - F.lag("ts").over(
        cycle_window
    ) == timeparts.interval_literal(timedelta(weeks=weeks))
    pairs = (
        series.withColumn("position", position)
        .withColumn("before", F.when(has_prior, F.lag("occupancy").over(cycle_window)))
        .filter(F.col("before").isNotNull())
    )
    return (
        with_calendar(pairs, "year", "month")
        .groupBy("place_id", "year", "month")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg("occupancy").alias("mean_now"),
            F.avg("before").alias("mean_before"),
        )
        .withColumn("ratio", F.try_divide("mean_now", "mean_before"))
    )


def level_shifts(daily: DataFrame, min_days: int = 14) -> DataFrame:
    """Find the single change point in each place's daily peaks that minimizes squared error.

    Both segments have at least `min_days` dates. Splitting `n` peaks with sum `s` after the first
    `k`, with sum `t`, reduces the error in proportion to `(n*t - k*s)**2 / (k * (n - k))`. That
    fraction is compared exactly, so that ties resolve to the earliest split.
    """
    date_window = Window.partitionBy("place_id").orderBy("date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    place_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n, s, k, t = map(F.col, "nskt")
    candidate_splits = daily.select(
        "place_id",
        "date",
        F.count("*").over(place_window).alias("n"),
        F.sum("peak").over(place_window).alias("s"),
        F.count("*").over(preceding_window).alias("k"),
        F.sum("peak").over(preceding_window).alias("t"),
    ).filter((k >= min_days) & (n - k >= min_days))

    contrast = (n * t - k * s).cast(WIDE_INTEGER)
    gain_num = contrast * contrast
    gain_denom = k * (n - k)
    remainder = gain_num % gain_denom
    rank_window = Window.partitionBy("place_id").orderBy(
        ((gain_num - remainder) / gain_denom).desc(),
        (remainder.cast("double") / gain_denom).desc(),
        "date",
    )
    return (
        candidate_splits.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") == 1)
        .select(
            "place_id",
            F.col("date").alias("shift_date"),
            n.alias("n_days"),
            (t / k).alias("mean_before"),
            ((s - t) / (n - k)).alias("mean_after"),
        )
    )
