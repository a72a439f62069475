"""Collector jobs that turn landed snapshots into weekly readings, weekly logs or an audit.

The input directory contains the `snapshots`, `places` and `opening_hours` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.operators import collector
from crowdgauge.schemas import BIGINT, COUNTER_COLUMNS, TIMESTAMP_NTZ, columns
from crowdgauge.sources.commits import Store
from crowdgauge.sources.folders import materialize
from crowdgauge.sources.log_writer import append_log_lines
from crowdgauge.sources.releases import publish_table
from crowdgauge.sources.store import HISTORY_TABLE, PartitionedTable, weekly_table
from crowdgauge.sources.tables import read_tables

INPUTS = ("snapshots", "places", "opening_hours")
COLLECTED_SCHEMA = columns(
    columns(seq=BIGINT, centre_id=BIGINT, place_id=BIGINT, ts=TIMESTAMP_NTZ),
    COUNTER_COLUMNS,
)


def open_collected_table(store: Store) -> PartitionedTable:
    """Open the weekly table of accepted readings, shared by the batch and streaming jobs."""
    return weekly_table(store, HISTORY_TABLE, COLLECTED_SCHEMA, key=("place_id", "seq"))


def append_accepted_readings(
    table: PartitionedTable,
    snapshots: DataFrame,
    places: DataFrame,
    opening_hours: DataFrame,
) -> None:
    """Append readings from accepted snapshots, skipping any that are already stored.

    New polls scan no existing files. A redelivered poll scans only the files around its `seq`.
    """
    accepted = collector.accepted_readings(snapshots, places, opening_hours)
    table.append(table.unseen(accepted, snapshots))


def collect_snapshots(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Idempotently append readings from landed snapshots to a weekly table."""
    table = open_collected_table(Store(spark, output_dir))
    append_accepted_readings(table, *read_tables(spark, input_dir, *INPUTS))
    return table.read()


def append_to_logs(
    log_dir: str, snapshots: DataFrame, places: DataFrame, opening_hours: DataFrame
) -> None:
    """Idempotently append one line per accepted snapshot to the log for its centre and week."""
    append_log_lines(collector.log_lines(snapshots, places, opening_hours), log_dir)


def write_weekly_logs(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Append landed snapshots to one CSV log per centre and week, preserving existing lines."""
    append_to_logs(output_dir, *read_tables(spark, input_dir, *INPUTS))


def audit_snapshots(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Validate landed snapshots and quarantine the rejected ones with their response bodies."""
    snapshots, places, opening_hours = read_tables(spark, input_dir, *INPUTS)
    audit = materialize(collector.audit_snapshots(snapshots, places, opening_hours))
    rejected = audit.filter(F.col("status") != "accepted").select("seq", "status")
    rejected_snapshots = snapshots.dropDuplicates(["seq"]).join(rejected, "seq")
    publish_table(rejected_snapshots, f"{output_dir}/quarantine", "snapshots")
    return audit
