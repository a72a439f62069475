"""Parse, validate and encode the text format of the collectors' weekly logs.

A log is a headerless CSV file named like `counts_2020_week_53.csv`; the year and ISO week appear
only in the file name. Each line is one poll:

    friday,07:45,"{'Gym': (12, 200, 14, 2), 'Pool': (-3, 120)}"

A tuple holds occupancy and capacity and, in newer logs, entries and exits. `None` is a missing
value. Lines may end in CR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.functions import timeparts
from crowdgauge.functions.labels import (
    WEEKDAY_NAMES,
    WEEKDAYS,
    map_calendar_labels,
    time_label,
    zero_pad,
)
from crowdgauge.schemas import COUNTERS

_FILE_NAME_PATTERN = r"\A[A-Za-z]+_(?:19|20)[0-9]{2}_[A-Za-z]+_[0-9]{2}\.csv\z"

_WEEKDAY_PATTERN = f"(?:{'|'.join(WEEKDAYS)})"
_TIME_PATTERN = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9]"
_VALUE_PATTERN = r"(?:None|-?[0-9]{1,9})"
_MAX_COUNTER_VALUE = 10**9 - 1
_ENTRY_PATTERN = rf"""'[^'"\\\r\n]++': \({_VALUE_PATTERN}, {_VALUE_PATTERN}(?:, {_VALUE_PATTERN}, {_VALUE_PATTERN})?\)"""
_LINE_END_PATTERN = r"\r?\z"
# The possessive quantifier prevents the regex engine from recursing once per entry.
_LINE_PATTERN = rf'\A{_WEEKDAY_PATTERN},{_TIME_PATTERN},"\{{{_ENTRY_PATTERN}(?:, {_ENTRY_PATTERN})*+\}}"{_LINE_END_PATTERN}'

# Matches one entry of a well-formed line: group 1 is the place name, group 2 the tuple's contents.
_NAME_AND_VALUES_PATTERN = r"'([^']+)': \(([^)]+)\)"


def file_partition_columns(file_name: Column) -> dict[str, Column]:
    """Extract `iso_year` and `iso_week` from a valid log file name, for use with `withColumns`."""
    year = F.substring(F.split_part(file_name, F.lit("_"), F.lit(2)), 1, 4)
    week = F.substring(file_name, -len("WW.csv"), 2)
    return {"iso_year": year.try_cast("int"), "iso_week": week.try_cast("int")}


def is_valid_file_name(file_name: Column) -> Column:
    """Check that a file name matches the log pattern and that its week exists in its year."""
    year, week = file_partition_columns(file_name).values()
    return file_name.rlike(_FILE_NAME_PATTERN) & week.between(
        1, timeparts.weeks_in_year(year)
    )


def log_file_name(ts: Column) -> Column:
    """Return the log file name for a poll at `ts`."""
    year, week = timeparts.iso_week_key(ts).values()
    return F.concat(
        F.lit("counts_"),
        year.cast("string"),
        F.lit("_week_"),
        zero_pad(week),
        F.lit(".csv"),
    )


def is_well_formed(line: Column) -> Column:
    """Check that a line matches the log format exactly."""
    return line.rlike(_LINE_PATTERN)


def line_rejection_reason(file_name: Column, line: Column) -> Column:
    """Return the first validation check that a line fails, or null if it can be imported."""
    return (
        F.when(~is_valid_file_name(file_name), "file_name")
        .when(is_well_formed(line), F.lit(None))
        .when(line.isin("", "\r"), "blank")
        .when(~line.rlike(rf"\A{_WEEKDAY_PATTERN}(?:,|{_LINE_END_PATTERN})"), "weekday")
        .when(
            ~line.rlike(
                rf"\A{_WEEKDAY_PATTERN},{_TIME_PATTERN}(?:,|{_LINE_END_PATTERN})"
            ),
            "time",
        )
        .otherwise("payload")
    )


def line_timestamp(
    line: Column, year: Column, week: Column, week_rule: str = "iso"
) -> Column:
    """Return the timestamp of a well-formed line, given the year and week of its file."""
    day_of_week = map_calendar_labels(
        F.substring_index(line, ",", 1), WEEKDAY_NAMES, reverse=True
    )
    minute_of_day = timeparts.parse_minute_of_day(
        F.substring_index(F.substring_index(line, ",", 2), ",", -1)
    )
    return timeparts.slot_timestamp(
        timeparts.week_date(year, week, day_of_week, week_rule), minute_of_day
    )


def line_layout(line: Column) -> Column:
    """Return each place name in a well-formed line with its tuple length: `'Gym': 4, 'Spa': 2`."""
    names, tuples = (
        F.regexp_extract_all(line, F.lit(_NAME_AND_VALUES_PATTERN), i) for i in (1, 2)
    )

    def format_entry(name: Column, values: Column) -> Column:
        return F.concat(
            F.lit("'"), name, F.lit("': "), F.size(F.split(values, ",")).cast("string")
        )

    return F.array_join(F.zip_with(names, tuples, format_entry), ", ")


def decode_payload(lines_df: DataFrame) -> DataFrame:
    """Explode each well-formed `line_text` into one row per `place`, with its four counters.

    If a place appears more than once in a line, only its last tuple is kept.
    """
    passthrough_cols = [name for name in lines_df.columns if name != "line_text"]
    names, tuples = (
        F.reverse(F.regexp_extract_all("line_text", F.lit(_NAME_AND_VALUES_PATTERN), i))
        for i in (1, 2)
    )
    # A non-outer explode would add an empty-array filter that runs the regex twice more per line.
    entries_df = (
        lines_df.select(*passthrough_cols, names.alias("names"), tuples.alias("tuples"))
        .select("*", F.posexplode_outer("names").alias("from_end", "place"))
        .filter(F.array_position("names", F.col("place")) == F.col("from_end") + 1)
        .withColumn("values", F.split(F.get("tuples", "from_end"), ","))
    )
    counters = [
        _parse_counter(F.trim(F.get("values", i))).alias(c)
        for i, c in enumerate(COUNTERS)
    ]
    return entries_df.select(*passthrough_cols, "place", *counters)


def _parse_counter(text: Column) -> Column:
    return F.when(text != "None", text.try_cast("int"))


def encode_entry(place: Column, counters: Column) -> Column:
    """Encode a place name and a struct of the four counters as one well-formed log entry.

    Invalid characters in the name become underscores, and out-of-range counters become None.
    """
    in_range = [
        F.when(
            counters[c].between(-_MAX_COUNTER_VALUE, _MAX_COUNTER_VALUE), counters[c]
        )
        for c in COUNTERS
    ]
    values = [F.coalesce(value.cast("string"), F.lit("None")) for value in in_range]
    sanitized_name = F.regexp_replace(place, r"""['"\\\r\n]|\A\z""", "_")
    return F.concat(
        F.lit("'"),
        sanitized_name,
        F.lit("': ("),
        F.concat_ws(", ", *values),
        F.lit(")"),
    )


def encode_line(ts: Column, entries: Column) -> Column:
    """Build the log line for a poll at `ts` from an array of encoded entries."""
    return F.concat_ws(
        ",",
        map_calendar_labels(F.weekday(ts), WEEKDAY_NAMES),
        time_label(timeparts.minute_of_day(ts)),
        F.concat(F.lit('"{'), F.array_join(entries, ", "), F.lit('}"')),
    )
