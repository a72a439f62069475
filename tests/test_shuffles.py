"""Tests for full-history shuffle counts and for keeping task size bounded as input grows."""

import math
import random
from pathlib import Path

import pytest

from crowdgauge import shuffles
from crowdgauge.jobs import history, logs
from crowdgauge.queries.catalog import QUERIES
from crowdgauge.sources.log_files import scan_weekly_logs
from tests.plans import get_explain_output, shuffle_partition_counts
from tests.rows import at, frame, with_seq, values, write_tables

LOG_LINE = """monday,10:00,"{'Gym': (3, 9), 'Pool': (4, 9)}"\n"""


@pytest.fixture
def fifty_tasks(tmp_path, monkeypatch):
    """Return a data directory, with TASK_BYTES patched so that its readings need 50 tasks."""
    rows = with_seq((n % 7, at(days=n // 7), n) for n in range(700))
    folder = write_tables(tmp_path / "data", readings=rows, places=[(1, 1, "Gym", 1)])
    size_bytes = Path(folder, "readings.parquet").stat().st_size
    monkeypatch.setattr(shuffles, "TASK_BYTES", math.ceil(size_bytes / 50))
    return folder


def create_log_folder(folder, n_files):
    folder.mkdir()
    for index in range(n_files):
        year, week = divmod(index, 50)
        (folder / f"counts_{1900 + year}_week_{week + 1:02d}.csv").write_text(LOG_LINE)
    return str(folder)


def test_lookback_cleaning_partitions_scale_with_input_size(spark, fifty_tasks):
    reduce_partitions, cleaning_partitions = shuffle_partition_counts(
        get_explain_output(QUERIES["baseline_profiles"](spark, fifty_tasks))
    )
    assert reduce_partitions == 50 and cleaning_partitions == 200


def test_backtest_partitions_scale_with_input_size(spark, fifty_tasks):
    *readings_partition_counts, _ = shuffle_partition_counts(
        get_explain_output(QUERIES["baseline_backtest"](spark, fifty_tasks))
    )
    assert sorted(readings_partition_counts) == [50, 50, 50, 50, 200]


def test_compaction_shuffles_once(spark, out, writes):
    table = history.open_raw_table(spark, out)
    table.append(frame(spark, "readings", [(1, 1, at(), 4), (2, 1, at(), 5)]))
    history.compact(table)
    assert [len(shuffle_partition_counts(plan)) for plan in writes("/readings/")] == [
        1,
        1,
    ]
    assert values(table.read(), "occupancy") == [5]


def test_prepare_shuffles_once_before_adding_calendar_columns(
    spark, fifty_tasks, out, writes
):
    assert history.prepare(spark, fifty_tasks, out).count() == 700
    (plan,) = writes("/readings/")
    assert (
        shuffle_partition_counts(plan) == [50]
        and "season" not in plan.split("Exchange")[1]
    )


def test_reading_quality_aggregates_only_after_size_based_repartition(
    spark, fifty_tasks
):
    plan = get_explain_output(QUERIES["reading_quality"](spark, fifty_tasks))
    assert 50 in shuffle_partition_counts(plan)
    assert "Aggregate" not in plan.partition("REPARTITION_BY_NUM")[2]


def test_reload_logs_explodes_lines_after_last_shuffle(spark, tmp_path, out, writes):
    logs.reload_logs(spark, create_log_folder(tmp_path / "logs", 2), out)
    (plan,) = writes("/readings/")
    assert "Generate" not in plan.partition("Exchange")[2]
    assert values(logs.open_imported_table(spark, out).read(), "occupancy") == [
        3,
        3,
        4,
        4,
    ]


def test_lateness_loss_partitions_scale_with_input_size(spark, fifty_tasks, writes):
    plan = get_explain_output(QUERIES["lateness_limit_losses"](spark, fifty_tasks))
    assert [
        shuffle_partition_counts(write_plan) for write_plan in writes("/intermediate-")
    ] == [[50]]
    assert (
        sum(n_partitions >= 50 for n_partitions in shuffle_partition_counts(plan)) == 2
    )


def test_small_log_files_are_packed_into_fewer_partitions(spark, tmp_path):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    lines = scan_weekly_logs(session, create_log_folder(tmp_path / "logs", 5 * cores))
    assert lines.count() == 5 * cores and lines.rdd.getNumPartitions() == 2 * cores


def test_log_cleaning_partitions_scale_with_input_size(
    spark, tmp_path, out, writes, monkeypatch
):
    monkeypatch.setattr(shuffles, "TASK_BYTES", len(LOG_LINE))
    heatmap = logs.weekday_heatmap(spark, create_log_folder(tmp_path / "logs", 12), out)
    (plan,) = writes(out)
    assert [n_partitions >= 12 for n_partitions in shuffle_partition_counts(plan)] == [
        True,
        True,
    ]
    assert values(heatmap, "people", "n_readings") == [(3, 12), (4, 12)]
