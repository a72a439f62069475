"""Tests for commit visibility and isolation between readers and writers of a store."""

from pathlib import Path

import pytest

from crowdgauge.jobs import history
from crowdgauge.jobs.pages import PageRequest
from crowdgauge.schemas import READINGS
from crowdgauge.sources.folders import HadoopPath
from tests.rows import at, with_seq, values, write_tables


def read_occupancy(table):
    return values(table.read(), "occupancy")


def test_marker_is_not_overwritten_on_storage_without_hard_links(spark, hadoop_only):
    marker = HadoopPath(spark, f"{hadoop_only}/marker")
    marker.write_marker("first")
    with pytest.raises(FileExistsError):
        marker.write_marker("second")
    assert marker.read_marker() == "first"


def test_refresh_weeks_supports_hadoop_only_path(spark, tmp_path, hadoop_only):
    existing_rows = with_seq([(1, at(), 1), (1, at(weeks=1), 2)])
    fresh_rows = [(1, 1, at(weeks=1), 3)]
    data_dir = write_tables(
        tmp_path / "in", readings=existing_rows, fresh_readings=fresh_rows
    )
    refreshed_df = history.refresh_weeks(spark, data_dir, f"{hadoop_only}/out")
    assert values(refreshed_df, "occupancy") == [1, 3]
