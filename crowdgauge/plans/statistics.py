"""Plans for the statistics pages. Each takes raw or prepared readings; `years=None` means all years.

`chosen` is a DataFrame of the places to include and defaults to all places. Readings of other
places are filtered out first.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.functions.timeparts import iso_week_key
from crowdgauge.operators import charts, filters, profiles, trend
from crowdgauge.operators.cleaning import clean_readings
from crowdgauge.operators.daily import aggregate_cleaned_days
from crowdgauge.operators.merging import union_weeks
from crowdgauge.operators.readings import build_slot_series
from crowdgauge.operators.reshape import (
    build_calendar_matrix,
    build_period_delta_matrix,
    weekday_slot_matrix,
)
from crowdgauge.schemas import WEEK_KEY
from crowdgauge.sources.folders import materialize
from crowdgauge.sources.releases import publish

CROSSFILTERED_REPORTS = {
    "weekday": ("year", "dow"),
    "period": ("year", "period"),
    "slot": ("dow", "slot"),
}
MONTH_REPORT = {"month": ("year", "month")}
COMPARISON_REPORTS = MONTH_REPORT | CROSSFILTERED_REPORTS
SEASON_REPORTS = {
    "year": ("season", "year"),
    "weekday": ("season", "dow"),
    "period": ("season", "period"),
}
STATISTICS_TABLES = {
    "monthly": ("year", "month"),
    **CROSSFILTERED_REPORTS,
    "daily": ("date",),
    "season": ("year", "season"),
}


@dataclass(frozen=True)
class Page:
    """A page's metrics in one DataFrame, with a function that splits it into the page's tables."""

    combined: DataFrame
    split: Callable[[DataFrame], dict[str, DataFrame]]

    def tables(self) -> dict[str, DataFrame]:
        """Materialize the combined DataFrame once and split it into the page's tables."""
        return self.split(materialize(self.combined))

    def publish(self, folder: str) -> dict[str, DataFrame]:
        """Write the page's tables as one release and return the published tables."""
        return publish(self.tables(), folder)


def build_cleaned_series(
    readings: DataFrame,
    years: Collection[int] | None = None,
    chosen: DataFrame | None = None,
) -> DataFrame:
    """Filter by place and year, then clean the result. This is the first step of most pages."""
    filtered = filters.filter_years(filters.filter_places(readings, chosen), years)
    return clean_readings(build_slot_series(filtered))


def _build_means_page(series: DataFrame, reports: profiles.ReportGroupings) -> Page:
    split = partial(profiles.split_reports, reports=reports)
    return Page(profiles.compute_grouping_set_means(series, reports), split)


def build_selected_series(
    readings: DataFrame,
    selected_months: DataFrame,
    pairs: bool = False,
    clean: bool = False,
) -> DataFrame:
    """Return the series for the selected months, uncleaned unless `clean` is set."""
    series = build_slot_series(
        filters.crossfilter_months(readings, selected_months, pairs)
    )
    return clean_readings(series) if clean else series


def temporal_crossfilter(
    readings: DataFrame,
    selected_months: DataFrame,
    pairs: bool = False,
    clean_selection: bool = False,
    chosen: DataFrame | None = None,
) -> Page:
    """Compute means by weekday, period of day and half hour over the selected months."""
    series = build_selected_series(
        filters.filter_places(readings, chosen), selected_months, pairs, clean_selection
    )
    return _build_means_page(series, CROSSFILTERED_REPORTS)


def build_temporal_comparison(
    readings: DataFrame,
    years: Collection[int] | None = None,
    selection: DataFrame | None = None,
    pairs: bool = False,
    clean_selection: bool = False,
    chosen: DataFrame | None = None,
) -> Page:
    """Compute cleaned means by month, weekday, period of day and half hour, plus a half-hour matrix.

    A `selection` of months leaves the monthly report unchanged and recomputes the others with
    `temporal_crossfilter`.
    """
    readings = filters.filter_years(filters.filter_places(readings, chosen), years)
    cleaned = build_cleaned_series(readings)
    if selection is None:
        report_means = profiles.compute_grouping_set_means(cleaned, COMPARISON_REPORTS)
    else:
        selection_means = temporal_crossfilter(
            readings, selection, pairs, clean_selection
        ).combined
        report_means = union_weeks(
            profiles.compute_grouping_set_means(cleaned, MONTH_REPORT), selection_means
        )

    def split(combined: DataFrame) -> dict[str, DataFrame]:
        return with_slot_matrix(profiles.split_reports(combined, COMPARISON_REPORTS))

    columns = ("place_id", "report", "year", "month", "dow", "period", "slot", "people")
    return Page(report_means.select(*columns), split)


def with_slot_matrix(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Add `slot_matrix`, pivoted from the `slot` report, to the comparison page's tables."""
    return tables | {"slot_matrix": weekday_slot_matrix(tables["slot"])}


def build_season_overview(
    readings: DataFrame,
    years: Collection[int] | None = None,
    chosen: DataFrame | None = None,
) -> Page:
    """Compute cleaned means per season by year, weekday and period of day."""
    return _build_means_page(
        build_cleaned_series(readings, years, chosen), SEASON_REPORTS
    )


def build_statistics_tables(readings: DataFrame) -> Page:
    """Build the six serving tables of cleaned means for the statistics pages."""
    return _build_means_page(build_cleaned_series(readings), STATISTICS_TABLES)


def calendar_overview(
    readings: DataFrame,
    years: Collection[int] | None = None,
    chosen: DataFrame | None = None,
) -> Page:
    """Compute mean occupancy and the afternoon-minus-morning delta for each day of the year."""
    day_means = profiles.compute_calendar_day_means(
        profiles.compute_calendar_period_means(
            build_cleaned_series(readings, years, chosen)
        )
    )

    def split(combined: DataFrame) -> dict[str, DataFrame]:
        return {
            "days": combined,
            "level_matrix": build_calendar_matrix(combined),
            "delta_matrix": build_period_delta_matrix(combined),
        }

    return Page(charts.symmetric_extent(day_means), split)


def compute_annual_daily_stats(
    readings: DataFrame,
    years: Collection[int] | None = None,
    since: int | None = None,
    periods: Collection[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned daily statistics for the annual chart, and each place's `axis_top`.

    The axis limit is computed before period filtering and outlier removal, so it stays fixed when
    a user switches between mornings and afternoons.
    """
    year_readings = filters.filter_years(readings, years, since)
    daily = aggregate_cleaned_days(
        build_slot_series(filters.filter_periods(year_readings, periods))
    )
    return daily, charts.padded_peak(build_slot_series(year_readings))


def build_annual_overview(
    readings: DataFrame,
    years: Collection[int] | None = None,
    since: int | None = None,
    periods: Collection[str] | None = None,
    basis: str = "blend",
    x: str = "ordinal",
    chosen: DataFrame | None = None,
) -> Page:
    """Compute daily peak and mean, weekly level and trend line, for `years` or from `since` onward."""
    daily, axis_limits = compute_annual_daily_stats(
        filters.filter_places(readings, chosen), years, since, periods
    )
    return build_annual_page(daily, axis_limits, basis, x)


def build_annual_page(
    daily: DataFrame, axis_limits: DataFrame, basis: str = "blend", x: str = "ordinal"
) -> Page:
    """Build the annual overview page from the two outputs of `compute_annual_daily_stats`."""
    weekly = trend.fit_weekly_trend(trend.compute_weekly_level(daily, basis), x).join(
        axis_limits, "place_id"
    )
    week_columns = ("week_level", "week_date", "trend", "slope")

    def split(combined: DataFrame) -> dict[str, DataFrame]:
        last_days = combined.filter(F.col("date") == F.col("week_date"))
        weeks = last_days.withColumns(iso_week_key("date"))
        return {
            "daily": combined.drop(*week_columns),
            "weekly": weeks.select("place_id", *WEEK_KEY, *week_columns),
            "year_starts": charts.year_starts(combined),
        }

    return Page(
        weekly.select("place_id", F.inline("days"), *week_columns, "axis_top"), split
    )


def build_trends_overview(
    readings: DataFrame,
    as_of: datetime,
    months: int = 24,
    chosen: DataFrame | None = None,
) -> DataFrame:
    """Compute monthly means and their trend over the `months` full months before `as_of`'s month."""
    year, month = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    start = datetime(year, month + 1, 1)
    end = datetime(as_of.year, as_of.month, 1)
    cleaned = build_cleaned_series(
        filters.filter_time_range(readings, start, end), chosen=chosen
    )
    return trend.monthly_trend(profiles.monthly_means(cleaned))
