"""Tests for calendar, label and rounding expressions, checked against `datetime` and `Fraction`."""

from datetime import UTC, date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from crowdgauge.functions import labels, rounding, timeparts
from crowdgauge.functions.timeparts import timestamp_ntz_literal
from crowdgauge.operators.readings import floor_time
from tests.rows import readings, values


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_week_date_supports_iso_and_first_monday_rules(spark):
    cases = [
        (y, w, dow) for y in range(2015, 2033) for w in (1, 2, 30, 52) for dow in (0, 6)
    ]
    weeks_df = spark.createDataFrame(cases, "year int, week int, dow int")
    parts = [F.col(name) for name in weeks_df.columns]
    dates_df = weeks_df.withColumns(
        {r: timeparts.week_date(*parts, r) for r in timeparts.WEEK_RULES}
    )
    for year, week, dow, iso, first_monday in dates_df.collect():
        assert iso == date.fromisocalendar(year, week, dow + 1)
        assert (
            first_monday
            == datetime.strptime(f"{year} {week} {dow + 1}", "%Y %W %u").date()
        )


def test_week_date_rejects_unknown_week_rule(spark):
    with pytest.raises(ValueError, match="week_rule"):
        timeparts.week_date(F.lit(2021), F.lit(1), F.lit(0), "sunday")


def test_calendar_parts_at_year_boundary(spark):
    parts = timeparts.calendar_parts(timestamp_ntz_literal(datetime(2021, 1, 3, 15, 0)))
    assert dict(zip(parts, evaluate(spark, *parts.values()))) == {
        "date": date(2021, 1, 3),
        "year": 2021,
        "month": 1,
        "month_day": 3,
        "iso_year": 2020,
        "iso_week": 53,
        "dow": 6,
        "slot": 900,
        "period": "afternoon",
        "season": "winter",
    }


def test_season_start_dates_are_inclusive(spark):
    expected = {
        (3, 19): "winter",
        (3, 20): "spring",
        (6, 20): "spring",
        (6, 21): "summer",
        (9, 22): "summer",
        (9, 23): "autumn",
        (12, 20): "autumn",
        (12, 21): "winter",
        (12, 31): "winter",
    }
    seasons = [
        timeparts.season(timestamp_ntz_literal(datetime(2023, *day, 12)))
        for day in expected
    ]
    assert evaluate(spark, *seasons) == list(expected.values())


def test_day_period_split_hour_is_configurable(spark):
    ts = timestamp_ntz_literal(datetime(2021, 1, 4, 14, 59, 59))
    periods = evaluate(
        spark, timeparts.day_period(ts), timeparts.day_period(ts, split_hour=12)
    )
    assert periods == ["morning", "afternoon"]


@pytest.mark.parametrize(
    "day", [date(2021, 3, 28), date(2020, 10, 25), date(1969, 12, 31)]
)
def test_time_arithmetic_handles_dst_transitions_and_pre_epoch_dates(spark, day):
    slot = datetime(day.year, day.month, day.day, 2, 30)
    ts = slot + timedelta(minutes=15, microseconds=-1)
    assert values(floor_time(readings(spark, [(1, ts)])), "ts") == [slot]
    assert evaluate(
        spark,
        timeparts.slot_timestamp(
            F.lit(day), timeparts.parse_minute_of_day(F.lit("2:30"))
        ),
        timeparts.from_epoch_minutes(
            timeparts.to_epoch_minutes(timestamp_ntz_literal(slot))
        ),
    ) == [slot, slot]
    assert (
        timeparts.slot_end(slot)
        == timeparts.slot_end(ts)
        == slot + timedelta(minutes=15)
    )


def test_ntz_literal_rejects_timezone_aware_datetimes():
    with pytest.raises(ValueError, match="wall clock"):
        timestamp_ntz_literal(datetime(2021, 1, 4, tzinfo=UTC))


def test_lookback_starts_on_monday_at_midnight():
    sunday_night = datetime(2021, 1, 3, 23, 59)
    assert timeparts.lookback_start(sunday_night) == datetime(2020, 12, 28)
    assert timeparts.lookback_start(sunday_night, 52) == datetime(2019, 12, 30)


def test_doubles_are_rounded_half_to_even(spark):
    cases = [(2.5, 0), (3.5, 0), (1.015, 2)]
    rounded = [
        rounding.round_half_even(F.lit(value), digits) for value, digits in cases
    ]
    assert evaluate(spark, *rounded) == [2, 4, 1.01]


def test_ratios_are_rounded_exactly(spark):
    numerators = [*range(-210, 210), 2**55 + 1]
    cases = [
        (numerator, denominator)
        for numerator in numerators
        for denominator in (0, 1, 7, 8, 200)
    ]
    ratios_df = spark.createDataFrame(cases, "top long, bottom long").withColumn(
        "ratio", rounding.rounded_ratio(F.col("top"), F.col("bottom"), digits=2)
    )
    for numerator, denominator, ratio in ratios_df.collect():
        assert ratio == (
            round(Fraction(numerator * 100, denominator)) / 100.0
            if denominator
            else None
        )


def test_label_lookup_reverse_lookup_and_formatting(spark):
    months = labels.SPANISH["month"]
    assert evaluate(
        spark,
        labels.map_calendar_labels(F.lit(9), months),
        labels.map_calendar_labels(F.lit("Marzo"), months, reverse=True),
        labels.map_calendar_labels(F.lit("March"), months, reverse=True),
        labels.time_label(F.lit(450)),
        labels.range_label(F.lit(date(2021, 2, 10)), F.lit(date(2021, 3, 8))),
    ) == ["Septiembre", 3, None, "07:30", "10/02/2021 - 08/03/2021"]
