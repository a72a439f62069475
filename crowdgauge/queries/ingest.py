"""Ingestion queries for raw snapshots and weekly logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.jobs import collector as collector_jobs
from crowdgauge.jobs import logs as log_jobs
from crowdgauge.operators import collector, hours, logs
from crowdgauge.queries.settings import AS_OF, NUM_BATCHES
from crowdgauge.sources.arrivals import arrival_batches
from crowdgauge.sources.folders import create_scratch_folder
from crowdgauge.sources.log_files import (
    list_log_files,
    add_line_numbers,
    scan_weekly_logs,
)
from crowdgauge.sources.log_writer import write_log_files
from crowdgauge.sources.tables import read_table, read_tables


def _restore_log_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the archived `weekly_logs` lines back to files for the log jobs to read."""
    log_dir = create_scratch_folder(spark, "logs")
    write_log_files(read_table(spark, data_dir, "weekly_logs"), log_dir)
    return log_dir


def _read_numbered_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read all files in a log folder as numbered lines, with line endings stripped."""
    files = list_log_files(spark, log_dir, strays=True)
    lines = add_line_numbers(scan_weekly_logs(spark, log_dir, files))
    return lines.withColumn("line_text", F.regexp_replace("line_text", r"\r\z", ""))


def slot_calendar(
    spark: SparkSession, data_dir: str, year: int = AS_OF.year
) -> DataFrame:
    """Generate each centre's expected polling slots for a year."""
    opening_hours = read_table(spark, data_dir, "opening_hours")
    return hours.slot_calendar(opening_hours, date(year, 1, 1), date(year, 12, 31))


def decode_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw snapshots to one row per record, including unknown and duplicate areas."""
    return collector.decode_snapshots(read_table(spark, data_dir, "snapshots"))


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's validation status and its missing place and unknown code counts."""
    return collector_jobs.audit_snapshots(
        spark, data_dir, create_scratch_folder(spark, "audit")
    )


def collect_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the readings from accepted snapshots to a weekly table and return them."""
    return collector_jobs.collect_snapshots(
        spark, data_dir, create_scratch_folder(spark, "collected")
    )


def write_weekly_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted snapshots to weekly CSV logs and return the log lines."""
    log_dir = create_scratch_folder(spark, "logs")
    collector_jobs.write_weekly_logs(spark, data_dir, log_dir)
    return _read_numbered_lines(spark, log_dir)


def append_weekly_logs(
    spark: SparkSession, data_dir: str, runs: int = NUM_BATCHES
) -> DataFrame:
    """Append snapshots to the existing logs in `runs` batches and return all log lines."""
    log_dir = _restore_log_folder(spark, data_dir)
    snapshots, places, opening_hours = read_tables(
        spark, data_dir, *collector_jobs.INPUTS
    )
    for batch in arrival_batches(snapshots, runs):
        collector_jobs.append_to_logs(log_dir, batch, places, opening_hours)
    return _read_numbered_lines(spark, log_dir)


def import_weekly_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import logs of all payload versions into one timestamped, deduplicated readings table."""
    log_dir = _restore_log_folder(spark, data_dir)
    return log_jobs.import_logs(
        spark, log_dir, create_scratch_folder(spark, "imported")
    )


def slot_statistics_command(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median occupancy per weekday and slot from the logs, with an axis limit."""
    log_dir = _restore_log_folder(spark, data_dir)
    return log_jobs.slot_statistics(
        spark, log_dir, create_scratch_folder(spark, "slot-statistics")
    )


def logs_to_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean occupancy per place, weekday and half hour directly from the log files."""
    log_dir = _restore_log_folder(spark, data_dir)
    return log_jobs.weekday_heatmap(
        spark, log_dir, create_scratch_folder(spark, "heatmap")
    )


def legacy_log_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import logs with legacy rules: skip each file's first line and use first-Monday weeks."""
    lines = read_table(spark, data_dir, "weekly_logs")
    readings = logs.normalize_readings(
        lines, "first_monday", skip_first_row=True, per_file=True
    )
    week = F.col("iso_week").alias("week")
    return readings.select(
        "centre_id", "file_name", "place", "ts", "occupancy", "year", week
    )


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine log lines that cannot be imported and return them with the rejection reason."""
    lines = read_table(spark, data_dir, "weekly_logs")
    return log_jobs.quarantine_rejects(lines, create_scratch_folder(spark, "rejects"))


def log_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the log files with their weeks, gaps and dates under first-Monday week numbering."""
    return logs.build_file_catalog(read_table(spark, data_dir, "weekly_logs"))


def log_layout_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the logs: when each centre logged which places and counters."""
    return logs.build_layout_history(read_table(spark, data_dir, "weekly_logs"))
