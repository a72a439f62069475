"""Calendar and time-of-day expressions over wall-clock timestamps.

All times are `TIMESTAMP_NTZ`. Spark's `date_trunc`, `timestampdiff` and `date_format` convert such
values through the session time zone, which shifts readings that fall in a daylight saving gap.
This module avoids those functions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_MINUTES = 15
MINUTES_PER_DAY = 24 * 60
AFTERNOON_HOUR = 15
PERIODS = ("morning", "afternoon")
WEEK_RULES = ("iso", "first_monday")

# The first day of each season as (month, day), in calendar order.
SEASON_STARTS = {
    "spring": (3, 20),
    "summer": (6, 21),
    "autumn": (9, 23),
    "winter": (12, 21),
}

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a `TIMESTAMP_NTZ` literal. `F.lit` would apply the process's local time zone."""
    if isinstance(value, datetime) and value.tzinfo is not None:
        raise ValueError(f"times are wall clock and carry no zone: {value}")
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal to add to a timestamp or compare with a timestamp difference."""
    return F.lit(duration)


def minute_of_day(ts: Column | str) -> Column:
    """Return the slot of a timestamp, in minutes since midnight."""
    return F.hour(ts) * 60 + F.minute(ts)


def parse_minute_of_day(text: Column) -> Column:
    """Parse `H:MM` or `HH:MM` into minutes since midnight."""
    hour, minute = (
        F.substring_index(text, ":", index).try_cast("int") for index in (1, -1)
    )
    return F.try_add(F.try_multiply(hour, F.lit(60)), minute)


def slot_timestamp(day: Column, slot: Column) -> Column:
    """Return the wall-clock timestamp `slot` minutes after the start of `day`."""
    return F.timestamp_add("MINUTE", slot, day.cast("timestamp_ntz"))


def to_epoch_minutes(ts: Column) -> Column:
    """Convert a minute-aligned timestamp to minutes since 1970-01-01, for time grid arithmetic."""
    return F.floor((ts - timestamp_ntz_literal(EPOCH)).cast("long") / 60)


def from_epoch_minutes(epoch_minutes: Column) -> Column:
    """Convert epoch minutes to a timestamp. This is the inverse of `to_epoch_minutes`."""
    return F.timestamp_add("MINUTE", epoch_minutes, timestamp_ntz_literal(EPOCH))


def weekday_and_slot(epoch_minutes: Column) -> dict[str, Column]:
    """Derive `dow` and `slot` from epoch minutes. Much cheaper than converting to a timestamp."""
    dow = F.pmod(F.floor(epoch_minutes / MINUTES_PER_DAY) + EPOCH.weekday(), 7)
    return {
        "dow": dow.cast("int"),
        "slot": F.pmod(epoch_minutes, MINUTES_PER_DAY).cast("int"),
    }


def interval_to_microseconds(interval: Column) -> Column:
    """Return the exact length of an interval in microseconds."""
    return (interval.cast("decimal(19,6)") * 1_000_000).cast("long")


def iso_year(ts: Column | str) -> Column:
    """Return the ISO week-numbering year of `ts`."""
    return F.extract(F.lit("YEAROFWEEK"), ts)


def iso_week_key(ts: Column | str) -> dict[str, Column]:
    """Return the `iso_year` and `iso_week` columns, for use with `withColumns`."""
    return {"iso_year": iso_year(ts), "iso_week": F.weekofyear(ts)}


def week_start(ts: Column | str) -> Column:
    """Return the date of the Monday on or before `ts`."""
    return F.date_sub(F.to_date(ts), F.weekday(ts))


def weeks_in_year(year: Column) -> Column:
    """Return the number of ISO weeks in `year` (52 or 53). 28 December is always in the last."""
    return F.weekofyear(F.make_date(year, F.lit(12), F.lit(28)))


def week_date(
    year: Column, week: Column, dow: Column, week_rule: str = "iso"
) -> Column:
    """Return the date of weekday `dow` (Monday=0) in the given year and week.

    With "iso", week 1 contains 4 January. With "first_monday", it starts on the first Monday of
    January, which is a week later when the year begins on a Tuesday, Wednesday or Thursday.
    """
    if week_rule not in WEEK_RULES:
        raise ValueError(f"week_rule must be one of {WEEK_RULES}, not {week_rule!r}")
    day_in_first_week = 4 if week_rule == "iso" else 7
    first_monday = week_start(F.make_date(year, F.lit(1), F.lit(day_in_first_week)))
    return F.date_add(first_monday, (week - 1) * 7 + dow)


def day_period(ts: Column | str, split_hour: int = AFTERNOON_HOUR) -> Column:
    """Return 'afternoon' at or after `split_hour`, otherwise 'morning'."""
    return F.when(F.hour(ts) >= split_hour, "afternoon").otherwise("morning")


def season(
    ts: Column | str, starts: Mapping[str, tuple[int, int]] = SEASON_STARTS
) -> Column:
    """Return the season of a date. The last season of the year wraps around into January."""
    month_and_day = F.month(ts) * 100 + F.dayofmonth(ts)
    seasons_desc = sorted(starts, key=starts.__getitem__, reverse=True)
    season_cases = [
        F.when(month_and_day >= starts[name][0] * 100 + starts[name][1], name)
        for name in seasons_desc
    ]
    return F.coalesce(*season_cases, F.lit(seasons_desc[0]))


CALENDAR_PARTS: dict[str, Callable[[Column | str], Column]] = {
    "date": F.to_date,
    "year": F.year,
    "month": F.month,
    "month_day": F.dayofmonth,
    "iso_year": iso_year,
    "iso_week": F.weekofyear,
    "dow": F.weekday,
    "slot": minute_of_day,
    "period": day_period,
    "season": season,
}


def calendar_parts(ts: Column | str, *names: str) -> dict[str, Column]:
    """Return the named calendar columns of `ts` (all by default), for use with `withColumns`."""
    return {name: CALENDAR_PARTS[name](ts) for name in names or CALENDAR_PARTS}


def lookback_start(as_of: datetime, weeks: int = 0) -> datetime:
    """Return Monday 00:00 of the week of `as_of`, moved back by `weeks` weeks."""
    if weeks < 0:
        raise ValueError(f"a lookback cannot be negative: {weeks}")
    monday = as_of.date() - timedelta(days=as_of.weekday(), weeks=weeks)
    return datetime.combine(monday, time.min)


def slot_end(ts: datetime) -> datetime:
    """Return the exclusive end of the 15-minute slot containing `ts`."""
    slot_duration = timedelta(minutes=SLOT_MINUTES)
    return ts - (ts - EPOCH) % slot_duration + slot_duration
