"""Dashboard filters. None means "no restriction"; an empty collection selects nothing.

Time filters with slot-aligned bounds keep or drop whole 15-minute slots, so they can be applied to
raw readings, before the first shuffle.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Collection, Iterable
from datetime import MAXYEAR, MINYEAR, date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.functions.timeparts import PERIODS, day_period, timestamp_ntz_literal
from crowdgauge.schemas import WEEK_KEY
from crowdgauge.sources.folders import materialize

SCAN_RANGES = 32


def select_places(rows: DataFrame, names: Collection[str] | None) -> DataFrame:
    """Keep the rows whose `place` exactly matches one of `names`."""
    return rows if names is None else rows.filter(F.col("place").isin(list(names)))


def find_places_by_name(
    places: DataFrame, names: Collection[str] | None, centre_id: int | None = None
) -> DataFrame:
    """Look up places by name, optionally within one centre.

    The result is materialized so that the optimizer knows how small it is.
    """
    candidates = (
        places if centre_id is None else places.filter(F.col("centre_id") == centre_id)
    )
    return materialize(select_places(candidates, names))


def filter_places(rows: DataFrame, chosen: DataFrame | None) -> DataFrame:
    """Keep the rows whose `place_id` is in the table `chosen`."""
    return rows if chosen is None else rows.join(chosen, "place_id", "left_semi")


def filter_weekday(rows: DataFrame, weekdays: Collection[int] | None) -> DataFrame:
    """Keep the rows on the given weekdays (Monday=0)."""
    return (
        rows if weekdays is None else rows.filter(F.weekday("ts").isin(list(weekdays)))
    )


def _time_range_predicate(
    rows: DataFrame, start: date | None, end: date | None
) -> Column:
    """Build `start <= ts < end` from plain comparisons that support Parquet predicate pushdown.

    For tables partitioned by week, the range is also applied to the partition columns to enable
    partition pruning, because the optimizer cannot infer that they are derived from `ts`.
    """
    is_week_partitioned = set(WEEK_KEY) <= set(rows.columns)
    year_week = F.col("iso_year") * 100 + F.col("iso_week")
    condition = F.lit(True)
    if start is not None:
        condition &= F.col("ts") >= timestamp_ntz_literal(start)
        if is_week_partitioned:
            condition &= year_week >= int(f"{start:%G%V}")
    if end is not None:
        condition &= F.col("ts") < timestamp_ntz_literal(end)
        if is_week_partitioned:
            condition &= year_week <= int(f"{end - timedelta.resolution:%G%V}")
    return condition


def filter_time_range(
    rows: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Keep the rows from `start` (inclusive) to `end` (exclusive)."""
    return rows.filter(_time_range_predicate(rows, start, end))


def prune_to_ranges(
    rows: DataFrame, ranges: Iterable[tuple[date, date | None]]
) -> DataFrame:
    """Prune the scan to the given time ranges, which must not overlap.

    Ranges are merged across all but the `SCAN_RANGES` widest gaps, so the result may include rows
    outside them.
    """
    sorted_ranges = sorted(ranges)
    gaps = [
        (end, start)
        for (_, end), (start, _) in itertools.pairwise(sorted_ranges)
        if end < start
    ]
    widest_gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[:SCAN_RANGES])
    bounds = (
        [sorted_ranges[0][0], *itertools.chain(*widest_gaps), sorted_ranges[-1][1]]
        if sorted_ranges
        else []
    )
    predicates = [
        _time_range_predicate(rows, start, end)
        for start, end in itertools.batched(bounds, 2)
    ]
    return rows.filter(reduce(operator.or_, predicates, F.lit(False)))


def filter_years(
    rows: DataFrame, years: Collection[int] | None = None, since: int | None = None
) -> DataFrame:
    """Keep the rows in the given calendar years, from the year `since` onward, or both."""
    if since is not None:
        rows = filter_time_range(rows, datetime(since, 1, 1))
    if years is not None:
        predicates = [
            _time_range_predicate(rows, datetime(y, 1, 1), datetime(y + 1, 1, 1))
            for y in set(years)
        ]
        rows = rows.filter(reduce(operator.or_, predicates, F.lit(False)))
    return rows


def filter_periods(rows: DataFrame, periods: Collection[str] | None) -> DataFrame:
    """Keep mornings, afternoons or both."""
    if periods is None:
        return rows
    if not set(periods) <= set(PERIODS):
        raise ValueError(f"periods must be among {PERIODS}, not {sorted(periods)}")
    period = F.col("period") if "period" in rows.columns else day_period("ts")
    return rows.filter(period.isin(list(periods)))


def crossfilter_months(
    rows: DataFrame, selections: DataFrame, pairs: bool = False
) -> DataFrame:
    """Keep the months selected in the monthly chart, given as `pick_year` and `pick_month`.

    By default years and months are matched independently, so January 2020 and February 2021 also
    match February 2020 and January 2021. With `pairs`, only the exact year-month pairs are kept.
    """
    # An out-of-range year or month becomes null and matches nothing, while the other half of the
    # selection still applies. This bounds the number of distinct rows collected to the driver.
    year = F.col("pick_year")
    month = F.col("pick_month")
    validated_cols = [
        F.when(year.between(MINYEAR, MAXYEAR), year),
        F.when(month.between(1, 12), month),
    ]
    year_months = {
        tuple(row) for row in selections.select(validated_cols).distinct().collect()
    }
    if not pairs:
        year_months = itertools.product(
            {y for y, _ in year_months}, {m for _, m in year_months}
        )
    month_indices = [y * 12 + m - 1 for y, m in year_months if y and m]

    def month_start(month_index: int) -> date | None:
        return (
            date(month_index // 12, month_index % 12 + 1, 1)
            if month_index // 12 <= MAXYEAR
            else None
        )

    pruned = prune_to_ranges(
        rows, [(month_start(n), month_start(n + 1)) for n in month_indices]
    )
    return pruned.filter((F.year("ts") * 12 + F.month("ts") - 1).isin(month_indices))


def is_off_half_hour(slot: Column) -> Column:
    """Return whether a minute of day falls on minute 15 or 45 of the hour."""
    return slot % 30 == 15


def filter_to_half_hours(rows: DataFrame) -> DataFrame:
    """Drop minutes 15 and 45, so that data polled every 15 and every 30 minutes is comparable."""
    return rows.filter(~is_off_half_hour(F.minute("ts")))
