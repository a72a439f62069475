"""Mean occupancy by calendar group, used for the bar charts and heatmaps.

Unless noted otherwise, results contain the key columns, the grouping columns, `people` (the mean,
rounded half to even) and `n_readings`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.functions.rounding import rounded_mean
from crowdgauge.operators.filters import is_off_half_hour, filter_to_half_hours
from crowdgauge.operators.readings import with_calendar
from crowdgauge.schemas import PLACE_KEY

ReportGroupings = Mapping[str, Sequence[str]]


def compute_means_by(
    series: DataFrame, *group_cols: str, keys: Sequence[str] = PLACE_KEY
) -> DataFrame:
    """Compute mean occupancy by `keys` (place by default) and the given calendar columns."""
    return (
        with_calendar(series, *group_cols)
        .groupBy(*keys, *group_cols)
        .agg(
            rounded_mean("occupancy").alias("people"),
            F.count("occupancy").alias("n_readings"),
        )
    )


def slot_profile(series: DataFrame, keys: Sequence[str] = PLACE_KEY) -> DataFrame:
    """Compute mean occupancy per weekday and half hour."""
    return compute_means_by(filter_to_half_hours(series), "dow", "slot", keys=keys)


def monthly_means(series: DataFrame) -> DataFrame:
    """Compute mean occupancy per calendar year and month."""
    return compute_means_by(series, "year", "month")


def weekday_means(series: DataFrame, by: Sequence[str] = ("year",)) -> DataFrame:
    """Compute mean occupancy per weekday, grouped by the `by` columns."""
    return compute_means_by(series, *by, "dow")


def period_means(series: DataFrame, by: Sequence[str] = ("year",)) -> DataFrame:
    """Compute mean morning and afternoon occupancy, grouped by the `by` columns."""
    return compute_means_by(series, *by, "period")


def season_year_means(series: DataFrame) -> DataFrame:
    """Compute mean occupancy per season and year.

    Winter covers the first months and late December of the same calendar year.
    """
    return compute_means_by(series, "season", "year")


def season_weekday_means(series: DataFrame) -> DataFrame:
    """Compute mean occupancy per season and weekday, across all years."""
    return weekday_means(series, by=("season",))


def season_period_means(series: DataFrame) -> DataFrame:
    """Compute mean occupancy per season and period of day, across all years."""
    return period_means(series, by=("season",))


def compute_calendar_period_means(series: DataFrame) -> DataFrame:
    """Compute mean occupancy per day of the year and period of day, across all years."""
    return period_means(series, by=("month", "month_day"))


def compute_calendar_day_means(period_means_df: DataFrame) -> DataFrame:
    """Aggregate `compute_calendar_period_means` output to one row per place and day of the year.

    `day_mean` weights `morning` and `afternoon` equally, regardless of their reading counts.
    `delta` is afternoon minus morning, or 0 if either is missing.
    """
    morning, afternoon = (
        F.max(F.when(F.col("period") == period, F.col("people")))
        for period in ("morning", "afternoon")
    )
    return period_means_df.groupBy("place_id", "month", "month_day").agg(
        morning.alias("morning"),
        afternoon.alias("afternoon"),
        rounded_mean("people").alias("day_mean"),
        F.coalesce(afternoon - morning, F.lit(0)).alias("delta"),
    )


def compute_slot_mean_median(
    series: DataFrame, keys: Sequence[str] = PLACE_KEY
) -> DataFrame:
    """Compute `n_readings` and the unrounded `mean` and `median` per weekday and slot."""
    return (
        with_calendar(series, "dow", "slot")
        .groupBy(*keys, "dow", "slot")
        .agg(
            F.count("occupancy").alias("n_readings"),
            F.avg("occupancy").alias("mean"),
            F.median("occupancy").alias("median"),
        )
    )


def compute_grouping_set_means(
    series: DataFrame, reports: ReportGroupings
) -> DataFrame:
    """Compute the rounded mean, as `people`, per grouping set; see `aggregate_grouping_sets`."""
    return aggregate_grouping_sets(
        series, reports, rounded_mean("occupancy").alias("people")
    )


def aggregate_grouping_sets(
    series: DataFrame, reports: ReportGroupings, *agg_exprs: Column
) -> DataFrame:
    """Aggregate several grouping sets in one pass.

    Returns `(place_id, report, <all grouping columns>, <agg_exprs>)`. `reports` maps each report
    name to its calendar columns; columns that a report doesn't use are null in its rows. Reports
    grouped by slot exclude minutes 15 and 45, like `slot_profile`.
    """
    group_cols = list(
        dict.fromkeys(column for columns in reports.values() for column in columns)
    )

    def get_grouping_id(columns: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(group_cols))
            if name not in columns
        )

    if len(set(map(get_grouping_id, reports.values()))) < len(reports):
        raise ValueError(f"two reports have the same columns: {reports}")
    report_labels = [
        F.when(F.grouping_id() == get_grouping_id(columns), name)
        for name, columns in reports.items()
    ]
    agg_df = (
        with_calendar(series, *group_cols)
        .groupingSets(
            [["place_id", *columns] for columns in reports.values()],
            "place_id",
            *group_cols,
        )
        .agg(F.coalesce(*report_labels).alias("report"), *agg_exprs)
    )
    if "slot" in group_cols:
        agg_df = agg_df.filter(
            F.col("slot").isNull() | ~is_off_half_hour(F.col("slot"))
        )
    return agg_df.select(
        "place_id", "report", *group_cols, *agg_df.columns[-len(agg_exprs) :]
    )


def split_reports(stacked: DataFrame, reports: ReportGroupings) -> dict[str, DataFrame]:
    """Split the output of `compute_grouping_set_means` into one DataFrame per report."""
    return {
        name: stacked.filter(F.col("report") == name).select(
            "place_id", *columns, "people"
        )
        for name, columns in reports.items()
    }
