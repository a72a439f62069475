"""Tests for in-place log appends and recovery from interrupted appends.

All lines are synthetic, and some files are deliberately truncated to simulate partial writes.
"""

from pathlib import Path

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from crowdgauge.schemas import BIGINT, STRING, TIMESTAMP_NTZ, columns
from crowdgauge.sources import log_writer
from crowdgauge.sources.log_writer import append_log_lines, extend_file
from tests.rows import to_arrow_table, at

LINES_SCHEMA = columns(
    centre_id=BIGINT, file_name=STRING, seq=BIGINT, ts=TIMESTAMP_NTZ, line_text=STRING
)
OLD = b"first\r\nopen end"
CHUNKS = [b"one\ntwo\n", b"three\n"]
EXPECTED_CONTENT = OLD + b"\n" + b"".join(CHUNKS)


class NoAppendFileSystem(SubTreeFileSystem):
    """A filesystem without append support, simulating an object store."""

    def open_append_stream(self, path, compression):
        raise NotImplementedError


@pytest.fixture(params=[None, SubTreeFileSystem, NoAppendFileSystem])
def extend(request, tmp_path):
    """Return a function that seeds a file, extends it and reads it back, per filesystem type."""
    file, filesystem = tmp_path / "log.csv", LocalFileSystem()
    path = str(file) if request.param is None else file.name
    filesystem = (
        request.param(str(tmp_path), filesystem) if request.param else filesystem
    )

    def run(content):
        file.write_bytes(content)
        original_inode = file.stat().st_ino
        extend_file(filesystem, path, len(OLD), iter(CHUNKS))
        assert (file.stat().st_ino == original_inode) == (
            request.param is not NoAppendFileSystem
        )
        return file.read_bytes()

    return run


def test_interrupted_append_resumes_from_any_byte_offset(extend):
    assert {
        extend(EXPECTED_CONTENT[:length])
        for length in range(len(OLD), len(EXPECTED_CONTENT) + 1)
    } == {EXPECTED_CONTENT}


@pytest.mark.parametrize(
    "content", [OLD[:-1], OLD + b"\nother\n", EXPECTED_CONTENT + b"more\n"]
)
def test_write_conflict_raises_and_leaves_file_unchanged(extend, tmp_path, content):
    with pytest.raises(OSError, match="another writer"):
        extend(content)
    assert (tmp_path / "log.csv").read_bytes() == content


@pytest.fixture
def append(spark, tmp_path):
    """Return a function that appends one line per `seq` to a log file and returns its path."""

    def run(*seqs):
        rows = [(1, "a_2021_b_01.csv", seq, at(), f"line {seq}") for seq in seqs]
        append_log_lines(
            spark.createDataFrame(to_arrow_table(rows, LINES_SCHEMA), LINES_SCHEMA),
            str(tmp_path),
        )
        return Path(tmp_path, "centre_1/a_2021_b_01.csv")

    return run


def test_next_run_recovers_from_mid_line_failure(append, monkeypatch):
    file = append(1)

    def fail_mid_line(parts, folder):
        with file.open("ab") as stream:
            stream.write(b"line 2\nli")
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(log_writer, "_write_parts", fail_mid_line)
        append(2, 3)
    assert append(3, 4).read_text() == "line 1\nline 2\nline 3\nline 4\n"
