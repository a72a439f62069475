"""Tests for stored and published tables: idempotency, partition isolation and failure recovery."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from crowdgauge.jobs import history, statistics
from crowdgauge.schemas import SchemaError, columns
from crowdgauge.sources import folders
from crowdgauge.sources.releases import publish, read_published
from crowdgauge.sources.store import read_stored_table
from crowdgauge.sources.week_range import WeekRange
from tests.rows import at, monday_readings, with_seq, readings, values, write_tables


class SimulatedFailure(Exception):
    pass


def write_stored_and_fresh_readings(folder, *fresh_rows):
    stored_rows = [(1, at(weeks=0), 1), (1, at(weeks=2), 3)]
    stored_rows += [(1, at("11:00", weeks=2), 4), (2, at(weeks=2), 5)]
    return write_tables(
        folder, readings=with_seq(stored_rows), fresh_readings=with_seq(fresh_rows)
    )


FRESH_ROWS = [(1, at(weeks=2), 30), (1, at(weeks=5), -6)]
MERGE_CASES = [
    (
        history.refresh_weeks,
        "origin",
        [(0, "fresh"), (1, "stored"), (5, "stored"), (30, "fresh")],
    ),
    (
        history.upsert_readings,
        "action",
        [(-6, "inserted"), (1, "kept"), (4, "kept"), (5, "kept"), (30, "updated")],
    ),
]


def test_rewrite_drops_empty_partitions(spark, out):
    table = history.open_raw_table(spark, out)
    table.append(monday_readings(spark, [1, 2]))
    table.rewrite(table.partitions(), lambda df: df.filter("occupancy = 2"))
    assert history.open_raw_table(spark, out).partitions() == [(2021, 2)]
    table.rewrite(table.partitions(), lambda df: df.filter("false"))
    assert read_stored_table(spark, out).isEmpty()


def test_week_range_reads_only_matching_partitions(spark, out):
    table = history.open_raw_table(spark, out)
    table.append(monday_readings(spark, range(12)))
    latest_df = history.read_week_range(table, WeekRange(latest=2))
    partitions_read = {Path(file).parent.name for file in latest_df.inputFiles()}
    assert partitions_read == {"iso_week=11", "iso_week=12"}


def test_failed_publish_keeps_previous_release(spark, out):
    def build_release(version):
        return {name: spark.range(version, version + 1) for name in ("a", "b")}

    def read_current_release():
        return {
            name: values(table, "id")
            for name, table in read_published(spark, out).items()
        }

    with pytest.raises(FileNotFoundError):
        read_current_release()
    publish(build_release(1), out)
    with pytest.raises(PySparkException):
        publish(
            build_release(2)
            | {"b": spark.range(1).filter(F.raise_error("disk full").isNull())},
            out,
        )
    assert read_current_release() == {"a": [1], "b": [1]}
    publish(build_release(3), out)
    assert read_current_release() == {"a": [3], "b": [3]}


def test_rebuild_statistics_replaces_all_six_tables(spark, tmp_path, out):
    statistics.rebuild_statistics(
        spark, write_stored_and_fresh_readings(tmp_path / "before"), out
    )
    statistics.rebuild_statistics(
        spark, write_stored_and_fresh_readings(tmp_path / "after", *FRESH_ROWS), out
    )
    tables = read_published(spark, out)
    assert sorted(tables) == ["daily", "monthly", "period", "season", "slot", "weekday"]
    assert values(tables["daily"], "place_id", "people") == [(1, 1), (2, 5)]


def test_prepare_rejects_invalid_schema(spark, tmp_path, out):
    invalid_df = (
        monday_readings(spark, [1])
        .drop("exits")
        .withColumn("ts", F.col("ts").cast("timestamp"))
    )
    invalid_df.write.parquet(str(tmp_path / "readings.parquet"))
    expected_error = "ts is timestamp, not timestamp_ntz; column exits is missing"
    with pytest.raises(SchemaError, match=expected_error):
        history.prepare(spark, str(tmp_path), out)


@pytest.mark.parametrize(
    "job", [history.prepare, history.merge_feeds, statistics.update_ceilings]
)
def test_incremental_load_matches_full_load_and_is_idempotent(spark, tmp_path, job):
    def run_job(input_name, reading_rows, log_rows, output_name):
        data_dir = write_tables(
            tmp_path / input_name,
            readings=reading_rows,
            snapshots=[],
            weekly_logs=log_rows,
            places=[(1, 1, "Gym", 1), (2, 2, "Gym", 1)],
        )
        return values(job(spark, data_dir, str(tmp_path / output_name)))

    first_batch = [(5, 1, at(), 50), (2, 1, at("11:00"), 20), (3, 1, at("12:00"), 30)]
    second_batch = [(1, 1, at(), 10), (4, 1, at("11:00"), 40), (6, 2, at(), 60)]
    log_batch = [
        (1, "counts_2021_week_01.csv", 1, '''monday,12:00,"{'Gym': (7, 9)}"''')
    ]
    full_load_result = run_job(
        "both", first_batch + second_batch, log_batch, "together"
    )
    run_job("a", first_batch, [], "in turn")
    for _ in range(2):
        assert run_job("b", second_batch, log_batch, "in turn") == full_load_result


def test_finished_step_deletes_only_its_own_intermediate_tables(spark):
    def get_first_input_file(df):
        return Path.from_uri(df.inputFiles()[0])

    outer_file = get_first_input_file(folders.materialize(spark.range(1)))
    with folders.finished_step():
        inner_file = get_first_input_file(folders.materialize(spark.range(1)))
    assert outer_file.exists() and not inner_file.exists()


def test_scratch_root_uses_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        folders.get_scratch_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///tmp/"})
        )
        == "hdfs:///tmp"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_scratch_root(make_cluster_session({}))
