"""Tests for log directories and ingestion jobs. Files are synthetic, some malformed on purpose."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from crowdgauge.jobs import logs
from crowdgauge.operators.logs import normalize_readings
from crowdgauge.sources import log_files
from crowdgauge.sources.log_files import (
    list_log_files,
    add_line_numbers,
    scan_weekly_logs,
)
from crowdgauge.sources.log_writer import write_log_files
from crowdgauge.sources.releases import read_published
from crowdgauge.sources.week_range import WeekRange
from tests.rows import at, frame, values


def line(count, time="10:00", day="monday", name="Gym"):
    return f'''{day},{time},"{{'{name}': ({count}, 200)}}"'''


def append(path: Path, *lines: str, end="\r\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("ab") as file:
        file.write("".join(text + end for text in lines).encode())


@contextmanager
def blocks_of(spark, size):
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def log_dir(tmp_path):
    return tmp_path / "logs"


def test_imports_flat_single_collector_directory(spark, log_dir, out):
    new_format_line = (
        '''friday,7:45,"{'Gym': (12, 200, 14, 2), 'Hall': (-20, 0, 21, 41)}"'''
    )
    append(
        log_dir / "visitas_2021_semana_01.csv",
        line(40),
        "day,time,counts",
        new_format_line,
    )
    append(log_dir / "visitas_2021_semana_02.csv", line(41), end="\n")
    append(log_dir / "notes.txt", line(1))
    append(log_dir / "old/visitas_2021_semana_02.csv", line(99))
    append(log_dir / "backup.gz", "not compressed at all")
    for _ in range(2):
        imported_df = logs.import_logs(spark, str(log_dir), out)
        assert values(
            imported_df, "centre_id", "place", "ts", "occupancy", "exits"
        ) == [
            (0, "Gym", at(), 40, None),
            (0, "Gym", at("07:45", days=4), 12, 2),
            (0, "Gym", at(weeks=1), 41, None),
            (0, "Hall", at("07:45", days=4), 0, 41),
        ]
    quarantined_df = read_published(spark, f"{out}/quarantine")["lines"]
    assert values(quarantined_df, "file_name", "line_no", "reason") == [
        ("backup.gz", 1, "file_name"),
        ("notes.txt", 1, "file_name"),
        ("old/visitas_2021_semana_02.csv", 1, "file_name"),
        ("visitas_2021_semana_01.csv", 2, "weekday"),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, log_dir):
    rows = [
        (c, "a_2021_b_01.csv", n, f"text {c} {n}\r")
        for c in (1, 2)
        for n in range(1, 25_000)
    ]
    write_log_files(frame(spark, "weekly_logs", reversed(rows)), str(log_dir))
    with blocks_of(spark, 1000):
        lines_df = scan_weekly_logs(spark, str(log_dir))
        assert values(add_line_numbers(lines_df)) == rows
        filtered_df = add_line_numbers(lines_df, F.col("line_text").endswith("777\r"))
    assert values(filtered_df) == [row for row in rows if row[2] % 1000 == 777]


def test_blank_lines_and_lines_spanning_splits_are_read_exactly_once(spark, log_dir):
    texts = ["", "a" * 30, "", "", "bcd", "efghijk", "é" * 9]
    append(log_dir / "a_2021_b_01.csv", "\n".join(texts), end="")
    with blocks_of(spark, 4):
        numbered_df = add_line_numbers(scan_weekly_logs(spark, str(log_dir)))
    assert values(numbered_df, "line_no", "line_text") == list(
        enumerate(texts, start=1)
    )


def test_writer_prevents_path_traversal_via_file_names(spark, log_dir, tmp_path):
    names = ["../../escape.csv", "/etc/x", "..", "", ".hidden"]
    write_log_files(
        frame(spark, "weekly_logs", [(1, n, 1, "x") for n in names]), str(log_dir)
    )
    written_files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert [path.parent for path in written_files] == [log_dir / "centre_1"] * len(
        names
    )
    assert values(
        list_log_files(spark, str(log_dir), strays=True), "file_name"
    ) == sorted(names)


def test_malformed_lines_remain_invalid_after_round_trip(spark, log_dir):
    texts = ["\ufeff" + line(1), line(2) + "\n" + line(3), line(4, name="G\nym")]
    rows = [
        (1, "a_2021_b_01.csv", line_no, text)
        for line_no, text in enumerate(texts, start=1)
    ]
    write_log_files(frame(spark, "weekly_logs", rows), str(log_dir))
    lines_df = scan_weekly_logs(spark, str(log_dir))
    assert lines_df.count() == 3 and normalize_readings(lines_df).isEmpty()


def test_parses_line_with_thousands_of_places(spark):
    entries = ", ".join(f"'Room {n}': ({n}, 9)" for n in range(5000))
    lines_df = frame(
        spark,
        "weekly_logs",
        [(1, "a_2021_b_01.csv", 1, f'monday,9:00,"{{{entries}}}"')],
    )
    assert values(normalize_readings(lines_df), "occupancy") == list(range(5000))


def test_legacy_options_skip_first_row_and_use_first_monday_weeks(spark, log_dir):
    append(log_dir / "a_2025_b_01.csv", line(1, "09:00"), line(2))
    lines_df = add_line_numbers(scan_weekly_logs(spark, str(log_dir)))
    assert values(normalize_readings(lines_df), "ts")[0] == datetime(2024, 12, 30, 9)
    legacy_df = normalize_readings(lines_df, "first_monday", skip_first_row=True)
    assert values(legacy_df, "ts", "occupancy") == [(datetime(2025, 1, 6, 10), 2)]


def test_slot_statistics_for_selected_weeks_share_scale_across_weekdays(
    spark, log_dir, out
):
    for week, count in ((1, 1000), (2, 10), (5, 15), (9, 1000)):
        lines = [
            line(count),
            line(count + 30, day="friday"),
            line(7, "11:00", name="Pool"),
        ]
        append(log_dir / f"counts_2021_week_{week:02d}.csv", *lines)
    stats_df = logs.slot_statistics(
        spark, str(log_dir), out, WeekRange(1, 3), [0], ["Gym"]
    )
    assert values(stats_df) == [(0, "Gym", 0, 600, 2, 12.5, 12.5, 60)]


def test_reload_skips_files_of_unchanged_centres(spark, log_dir, out, monkeypatch):
    changed_file, unchanged_file = (
        log_dir / f"centre_{n}/counts_2021_week_01.csv" for n in (1, 2)
    )
    append(changed_file, line(1))
    append(unchanged_file, line(2))
    logs.reload_logs(spark, str(log_dir), out)
    append(changed_file, line(3, "11:00"))

    def delete_unchanged_file_and_scan(*args):
        unchanged_file.unlink()
        return scan_weekly_logs(*args)

    monkeypatch.setattr(logs, "scan_weekly_logs", delete_unchanged_file_and_scan)
    assert logs.reload_logs(spark, str(log_dir), out) == [(2021, 1)]
    assert values(logs.open_imported_table(spark, out).read(), "occupancy") == [1, 2, 3]


def test_unreadable_non_log_file_yields_null_line_and_unreadable_log_raises(
    spark, log_dir
):
    non_log_file = log_dir / "notes.txt"
    log_file = log_dir / "counts_2021_week_01.csv"
    for path in (non_log_file, log_file):
        append(path, "text", end="\n")
    files = list_log_files(spark, str(log_dir), strays=True)
    lines_df = scan_weekly_logs(spark, str(log_dir), files)
    non_log_file.unlink()
    assert values(lines_df, "file_name", "line_text") == [
        (log_file.name, "text"),
        (non_log_file.name, None),
    ]
    log_file.unlink()
    with pytest.raises(Py4JJavaError, match=log_file.name):
        lines_df.collect()


@pytest.mark.parametrize("content", ["", "no line of a log\n"])
def test_reload_drops_week_partition_with_no_valid_lines(spark, log_dir, out, content):
    for week in (1, 2):
        append(log_dir / f"counts_2021_week_0{week}.csv", line(week))
    logs.reload_logs(spark, str(log_dir), out)
    (log_dir / "counts_2021_week_01.csv").write_text(content)
    logs.reload_logs(spark, str(log_dir), out)
    assert logs.open_imported_table(spark, out).partitions() == [(2021, 2)]


def test_imports_logs_in_batches_from_hadoop_only_path(
    spark, log_dir, hadoop_only, monkeypatch
):
    for centre in (1, 2, 3):
        append(
            log_dir / f"centre_{centre}/counts_2021_week_01.csv", "header", line(centre)
        )
    append(log_dir / "notes [a+b] 100%.txt", "text")
    monkeypatch.setattr(log_files, "FILES_PER_SCAN", 3)
    monkeypatch.setattr(log_files, "FOLDERS_PER_LISTING", 3)
    imported_df = logs.import_logs(spark, f"{hadoop_only}/logs", f"{hadoop_only}/out")
    assert values(imported_df, "centre_id", "occupancy") == [(1, 1), (2, 2), (3, 3)]
    quarantined_df = read_published(spark, f"{hadoop_only}/out/quarantine")["lines"]
    assert values(quarantined_df, "file_name", "line_no", "line_text") == [
        *[("counts_2021_week_01.csv", 1, "header\r")] * 3,
        ("notes [a+b] 100%.txt", 1, "text\r"),
    ]


def test_log_parsing_plan_has_no_python_udfs(spark, log_dir, capsys):
    append(log_dir / "counts_2021_week_01.csv", line(1))
    normalize_readings(scan_weekly_logs(spark, str(log_dir))).explain()
    plan = capsys.readouterr().out
    assert "FileScan text" in plan and "Arrow" not in plan and "Python" not in plan


def test_incremental_import_matches_full_import(spark, tmp_path, out):
    files = {
        "a": {"centre_1/b_2021_b_01.csv": [line(1), line(2, "11:00")]},
        "b": {
            "centre_2/b_2021_b_01.csv": [line(3)],
            "centre_1/a_2021_b_01.csv": [line(4), line(5, "12:00")],
            "centre_1/c_2021_b_01.csv": [line(6, "11:00", name="Pool")],
        },
    }
    for folder, contents in files.items():
        for name, lines in contents.items():
            append(tmp_path / folder / name, *lines)
            append(tmp_path / "both" / name, *lines)
    expected = values(
        logs.import_logs(spark, str(tmp_path / "both"), f"{out}/together")
    )
    logs.import_logs(spark, str(tmp_path / "a"), out)
    for _ in range(2):
        assert values(logs.import_logs(spark, str(tmp_path / "b"), out)) == expected
    assert sorted(row[3] for row in expected) == [1, 3, 5, 6]


@pytest.mark.parametrize(
    "week_range, expected",
    [
        (WeekRange(), [1, 2, 5, 9]),
        (WeekRange(1, 3), [2, 5]),
        (WeekRange(2, 99), [5, 9]),
        (WeekRange(0, 1, reverse=True), [9]),
        (WeekRange(0, 3, latest=2), [2, 5]),
        (WeekRange(latest=0), []),
        (WeekRange(latest=-1), [1, 2, 5, 9]),
    ],
)
def test_week_range_slices_available_weeks_by_position(week_range, expected):
    selected_weeks = week_range.choose([(2021, week) for week in (9, 1, 5, 2, 5)])
    assert selected_weeks == [(2021, week) for week in expected]
