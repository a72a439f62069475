"""Jobs that read a directory of weekly log files."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.functions.labels import time_label
from crowdgauge.jobs.levels import LOGGED_KEY, HistoryTable, history_table
from crowdgauge.operators import charts, filters, logs, profiles
from crowdgauge.operators.cleaning import clean_readings
from crowdgauge.operators.readings import filter_usable_counts
from crowdgauge.schemas import (
    BIGINT,
    COUNTER_COLUMNS,
    INT,
    LOG_PLACE_KEY,
    STRING,
    TIMESTAMP_NTZ,
    WEEK_KEY,
    columns,
)
from crowdgauge.session import run_concurrently
from crowdgauge.sources.commits import Store
from crowdgauge.sources.log_files import (
    filter_files_by_weeks,
    list_log_files,
    add_line_numbers,
    scan_weekly_logs,
    get_distinct_weeks,
)
from crowdgauge.sources.log_format import line_rejection_reason
from crowdgauge.sources.releases import (
    get_latest_release,
    publish_table,
    read_published,
)
from crowdgauge.sources.store import RangePartitionedRows
from crowdgauge.sources.week_range import ALL_WEEKS, Week, WeekRange

IMPORTED = columns(
    columns(centre_id=BIGINT, file_name=STRING, place=STRING, ts=TIMESTAMP_NTZ),
    COUNTER_COLUMNS,
    year=INT,
    period=STRING,
)


def open_imported_table(spark: SparkSession, output_dir: str) -> HistoryTable:
    """Open the weekly table maintained by `import_logs` and `reload_logs`."""
    return history_table(Store(spark, output_dir), IMPORTED, LOGGED_KEY)


def quarantine_rejects(lines: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine the lines that cannot be imported and return the published table."""
    return publish_table(
        logs.find_rejected_lines(lines), f"{output_dir}/quarantine", "lines"
    )


def import_logs(spark: SparkSession, log_dir: str, output_dir: str) -> DataFrame:
    """Merge an entire log directory into a weekly table and quarantine invalid lines.

    Existing readings for other centres and times are kept, so directories can be imported in turn.
    """
    files = list_log_files(spark, log_dir, strays=True)
    lines = scan_weekly_logs(spark, log_dir, files)
    is_rejected = line_rejection_reason(
        F.col("file_name"), F.col("line_text")
    ).isNotNull()
    table = open_imported_table(spark, output_dir)
    readings = logs.normalize_readings(lines)
    # The writes are independent, and the small quarantine write alone would leave most cores idle.
    run_concurrently(
        spark,
        lambda: quarantine_rejects(add_line_numbers(lines, is_rejected), output_dir),
        lambda: table.merge(readings, logs.merge_imports),
    )
    return table.read().select(*readings.columns).drop("file_name")


def reload_logs(spark: SparkSession, log_dir: str, output_dir: str) -> list[Week]:
    """Incrementally load new and appended log files into the imported table.

    Reads only the files for each centre's changed weeks, and returns those weeks. The file manifest
    is captured before reading and saved after writing, so the next run picks up files that grow
    mid-load and retries a failed load. Rows from files removed from the directory are retained. A
    week is dropped if no centre has a parseable line left in it. Per-place levels are committed
    with the week partitions, so the live page can get its ceilings without scanning the history.
    """
    manifest_dir = f"{output_dir}/loaded"
    current_files = changed_files = list_log_files(spark, log_dir)
    if get_latest_release(spark, manifest_dir):
        changed_files = current_files.join(
            read_published(spark, manifest_dir)["files"],
            current_files.columns,
            "left_anti",
        )
    changed_weeks = get_distinct_weeks(changed_files)
    if not changed_weeks:
        return []

    centre_week_key = ["centre_id", *WEEK_KEY]
    affected_files = current_files.join(changed_files, centre_week_key, "left_semi")
    fresh_readings = logs.normalize_readings(
        scan_weekly_logs(spark, log_dir, affected_files), by_week=True
    )
    table = open_imported_table(spark, output_dir)

    def replace_changed_weeks(existing: DataFrame) -> RangePartitionedRows:
        unchanged = table.dealt(
            existing.join(changed_files, centre_week_key, "left_anti")
        )
        return RangePartitionedRows(fresh_readings.unionByName(unchanged))

    with table.store.change():
        table.rewrite(changed_weeks, replace_changed_weeks)
        table.keep_levels()
    publish_table(current_files, manifest_dir, "files")
    return changed_weeks


def summarize_weeks(readings: DataFrame) -> DataFrame:
    """Return the usable reading count, total occupancy and latest timestamp per place and week."""
    return (
        filter_usable_counts(readings)
        .groupBy(*LOG_PLACE_KEY, *WEEK_KEY)
        .agg(
            F.count("*").alias("n_readings"),
            F.sum("occupancy").alias("total"),
            F.max("ts").alias("last_ts"),
        )
    )


def _read_occupancy_series(
    spark: SparkSession, log_dir: str, week_range: WeekRange
) -> DataFrame:
    files = list_log_files(spark, log_dir)
    if week_range != ALL_WEEKS:
        files = filter_files_by_weeks(
            files, week_range.choose(get_distinct_weeks(files))
        )
    readings = logs.normalize_readings(scan_weekly_logs(spark, log_dir, files))
    return filter_usable_counts(readings).select(*LOG_PLACE_KEY, "ts", "occupancy")


def slot_statistics(
    spark: SparkSession,
    log_dir: str,
    output_dir: str,
    week_range: WeekRange = ALL_WEEKS,
    weekdays: Collection[int] | None = None,
    places: Collection[str] | None = None,
) -> DataFrame:
    """Publish the mean and median of uncleaned readings per weekday and slot, with a chart scale.

    Only files in `week_range` are read. The scale is computed before the `weekdays` filter, so
    charts for different days are comparable.
    """
    series = filters.select_places(
        _read_occupancy_series(spark, log_dir, week_range), places
    )
    statistics = charts.profile_scale(
        profiles.compute_slot_mean_median(series, LOG_PLACE_KEY), LOG_PLACE_KEY
    )
    if weekdays is not None:
        statistics = statistics.filter(F.col("dow").isin(list(weekdays)))
    return publish_table(statistics.drop("ticks"), output_dir, "slot_statistics")


def weekday_heatmap(
    spark: SparkSession,
    log_dir: str,
    output_dir: str,
    week_range: WeekRange = ALL_WEEKS,
) -> DataFrame:
    """Publish a heatmap of cleaned occupancy per logged place, weekday and half hour."""
    cleaned = clean_readings(
        _read_occupancy_series(spark, log_dir, week_range), LOG_PLACE_KEY
    )
    heatmap = profiles.slot_profile(cleaned, LOG_PLACE_KEY).select(
        *LOG_PLACE_KEY,
        "dow",
        time_label(F.col("slot")).alias("time_label"),
        "people",
        "n_readings",
    )
    return publish_table(heatmap, output_dir, "heatmap")
