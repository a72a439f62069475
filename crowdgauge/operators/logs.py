"""Parse log lines, `(centre_id, file_name, line_no, line_text)`, into readings and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.functions.timeparts import to_epoch_minutes, week_date
from crowdgauge.operators.readings import clamp_negatives, with_calendar
from crowdgauge.schemas import COUNTERS, LOG_PLACE_KEY, READINGS, WEEK_KEY
from crowdgauge.shuffles import repartition_by_hash, repartition_by_range
from crowdgauge.sources import log_format


def parse_dated_lines(lines: DataFrame, week_rule: str = "iso") -> DataFrame:
    """Keep well-formed lines from validly named files, adding the file's week and the line's `ts`."""
    file_name = F.col("file_name")
    line_text = F.col("line_text")
    return (
        lines.filter(
            log_format.is_valid_file_name(file_name)
            & log_format.is_well_formed(line_text)
        )
        .withColumns(log_format.file_partition_columns(file_name))
        .withColumn(
            "ts", log_format.line_timestamp(line_text, *map(F.col, WEEK_KEY), week_rule)
        )
    )


def normalize_readings(
    lines: DataFrame,
    week_rule: str = "iso",
    skip_first_row: bool = False,
    per_file: bool = False,
    by_week: bool = False,
) -> DataFrame:
    """Return one reading per centre, logged place name and time, with negative occupancy clamped.

    Lines are deduplicated per centre and timestamp, keeping the last by file name and line number.
    Duplicates are not merged, so places that appear only in earlier lines are dropped. With
    `per_file`, each file is deduplicated separately.

    `skip_first_row` and the week rule "first_monday" reproduce legacy imports, which treated line 1
    as a header and counted weeks from the first Monday of January. With `by_week`, lines are
    range-partitioned by week and centre before decoding, to match the layout of a weekly table.
    """
    if skip_first_row:
        lines = lines.filter(F.col("line_no") != 1)
    dedup_keys = ["centre_id", "ts", *(["file_name"] if per_file else [])]
    dedup_window = Window.partitionBy(*dedup_keys).orderBy(
        F.desc("file_name"), F.desc("line_no")
    )
    deduped_df = (
        repartition_by_hash(parse_dated_lines(lines, week_rule), *dedup_keys)
        .withColumn("rank", F.row_number().over(dedup_window))
        .filter(F.col("rank") == 1)
    )
    if by_week:
        deduped_df = repartition_by_range(deduped_df, *WEEK_KEY, "centre_id")
    columns = ("centre_id", "file_name", "place", "ts", *COUNTERS, *WEEK_KEY)
    readings = clamp_negatives(log_format.decode_payload(deduped_df)).select(*columns)
    return with_calendar(readings, "year", "period")


def to_registered_readings(imported_df: DataFrame, places: DataFrame) -> DataFrame:
    """Join imported logs to the registered places, in the readings schema that all reports accept.

    Logs have no arrival order, so `seq` is derived from `ts` to order rows within a quarter hour.
    """
    matched_df = imported_df.join(places, list(LOG_PLACE_KEY))
    sequenced_df = matched_df.withColumn("seq", to_epoch_minutes(F.col("ts")))
    return sequenced_df.select(*READINGS.fieldNames(), *WEEK_KEY)


def merge_imports(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge two `normalize_readings` results, keeping the last file name per centre and timestamp.

    If the file names tie, `fresh` takes precedence.
    """
    dedup_window = Window.partitionBy("centre_id", "ts").orderBy(
        F.desc("file_name"), F.desc("fresh")
    )
    return (
        stored.withColumn("fresh", F.lit(False))
        .unionByName(fresh.withColumn("fresh", F.lit(True)))
        .withColumn("rank", F.rank().over(dedup_window))
        .filter("rank = 1")
        .drop("rank", "fresh")
    )


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be imported, unchanged, with their rejection `reason`."""
    reason = log_format.line_rejection_reason(F.col("file_name"), F.col("line_text"))
    flagged_df = lines.select(
        "centre_id", "file_name", "line_no", reason.alias("reason"), "line_text"
    )
    return flagged_df.filter(F.col("reason").isNotNull())


def build_file_catalog(lines: DataFrame) -> DataFrame:
    """List each file's line counts, its Monday under both week rules, and weeks missing before it."""
    has_valid_name = log_format.is_valid_file_name(F.col("file_name"))
    partition_exprs = log_format.file_partition_columns(F.col("file_name"))
    year, week = map(F.col, WEEK_KEY)
    epoch_day = F.unix_date("monday")
    prior_weeks_window = (
        Window.partitionBy("centre_id")
        .orderBy(epoch_day)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    weeks_since_previous = (epoch_day - F.max(epoch_day).over(prior_weeks_window)) / 7
    return (
        lines.groupBy("centre_id", "file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("line_text").endswith("\r")).alias("cr_lines"),
        )
        .withColumns(
            {
                name: F.when(has_valid_name, expr)
                for name, expr in partition_exprs.items()
            }
        )
        .withColumn("monday", week_date(year, week, F.lit(0)))
        .withColumn("legacy_monday", week_date(year, week, F.lit(0), "first_monday"))
        .withColumn("weeks_missing_before", (weeks_since_previous - 1).cast("int"))
    )


def build_layout_history(lines: DataFrame) -> DataFrame:
    """Return when each centre used each line layout (places, their order and number of counters)."""
    return (
        parse_dated_lines(lines)
        .groupBy(
            "centre_id", log_format.line_layout(F.col("line_text")).alias("layout")
        )
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n_lines"),
        )
    )
