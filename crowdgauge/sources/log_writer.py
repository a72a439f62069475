"""Write and append to weekly log files.

Spark's built-in writers cannot set file names or append to a file, so tasks write the files
directly. Lines are first sorted and concatenated into parts in parallel, so the task that writes a
file only streams bytes. Writes are idempotent: a retried task produces the same file.
"""

from __future__ import annotations

import codecs
import itertools
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.schemas import BIGINT, TIMESTAMP_NTZ, columns
from crowdgauge.session import register_pickle_by_value
from crowdgauge.shuffles import repartition_by_hash
from crowdgauge.sources.commits import Store
from crowdgauge.sources.folders import (
    ManagedFolder,
    HadoopPath,
    finished_step,
    materialize,
)
from crowdgauge.sources.log_files import (
    FILE_KEY,
    Batches,
    repartition_work_items,
    escape_file_name,
)
from crowdgauge.sources.store import weekly_table

register_pickle_by_value(__name__)

PART_LINES = 4096
COPIED_BYTES = 16 << 20

_LEDGER = "_appended"
_PENDING = "pending_run"
_APPENDED = columns(seq=BIGINT, ts=TIMESTAMP_NTZ)


def write_log_files(lines_df: DataFrame, folder: str) -> None:
    """Write `(centre_id, file_name, line_no, line_text)` rows as UTF-8 files, each atomically."""
    _write_parts(
        _build_file_parts(lines_df, "line_no").withColumn(
            "kept", F.lit(None).cast("long")
        ),
        folder,
    )


def append_log_lines(lines_df: DataFrame, folder: str) -> None:
    """Append `(centre_id, file_name, seq, ts, line_text)` rows exactly once, in `seq` order.

    Only the new bytes are written, unless the file system does not support appends, in which case
    the file is copied. A hidden ledger in the folder tracks the `seq` values already appended;
    checking new values does not open any of its data files.

    New lines are staged with the current lengths of their target files and committed to the ledger
    before any log is modified. If a run is interrupted, even mid-line, the next run recovers by
    writing the missing bytes after those offsets. Concurrent writers to a folder are not supported.
    """
    spark = lines_df.sparkSession
    ledger = Store(spark, f"{folder}/{_LEDGER}")
    appended_table = weekly_table(ledger, "polls", _APPENDED, key=("seq",))

    def finish_pending_run() -> None:
        if pending_run := ledger.notes.get(_PENDING):
            _write_parts(
                spark.read.parquet(f"{ledger.root}/{pending_run}/parts"), folder
            )
            with ledger.change():
                del ledger.notes[_PENDING]

    finish_pending_run()
    staging_dir = ManagedFolder(spark, str(ledger.root), "run")
    get_file_length = _make_length_reader(HadoopPath(spark, folder).task_uri())
    with finished_step(), ledger.change():
        new_df = materialize(lines_df)
        if appended_table.partitions():
            new_df = materialize(appended_table.unseen(new_df))
        _build_file_parts(new_df, "seq").withColumn(
            "kept", get_file_length("path")
        ).write.parquet(f"{staging_dir}/parts")
        appended_table.append(new_df)
        ledger.notes[_PENDING] = staging_dir.name
    finish_pending_run()
    staging_dir.remove()


def _build_file_parts(lines_df: DataFrame, order: str) -> DataFrame:
    """Group each file's lines into `(path, part, text)` chunks of up to `PART_LINES` lines."""
    path = F.format_string(
        "centre_%d/%s", "centre_id", escape_file_name(F.col("file_name"))
    )
    # Readers split on line feeds, so replace embedded ones with a backslash. This keeps the record
    # on a single line that is still malformed.
    text = F.concat(
        F.replace("line_text", F.lit("\n"), F.lit("\\")), F.lit("\n")
    ).alias("text")
    sorted_lines = F.sort_array(F.collect_list(F.struct(order, text)))["text"]
    return (
        repartition_by_hash(
            lines_df.withColumn("part", F.expr(f"{order} div {PART_LINES}")),
            *FILE_KEY,
            "part",
        )
        .groupBy(*FILE_KEY, "part")
        .agg(F.array_join(sorted_lines, "").cast("binary").alias("text"))
        .select(path.alias("path"), "part", "text")
    )


def _write_parts(parts_df: DataFrame, folder: str) -> None:
    """Write each file's parts after its first `kept` bytes, or overwrite it if `kept` is null."""
    root = HadoopPath(parts_df.sparkSession, folder)
    root.make_folder()
    sorted_df = repartition_work_items(parts_df, "path").sortWithinPartitions(
        "path", "part"
    )
    written_df = sorted_df.mapInArrow(_make_file_writer(root.task_uri()), "path string")
    written_df.write.format("noop").mode("append").save()


def _make_length_reader(uri: str) -> Callable:
    @F.arrow_udf("long")
    def get_file_length(paths: pa.Array) -> pa.Array:
        file_system, base = FileSystem.from_uri(uri)
        file_infos = file_system.get_file_info(
            [f"{base}/{path}" for path in paths.to_pylist()]
        )
        return pa.array([info.size or 0 for info in file_infos], pa.int64())

    return get_file_length


def _make_file_writer(uri: str) -> Callable[[Batches], Batches]:
    def write_files(batches: Batches) -> Batches:
        file_system, base = FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        written_paths = []
        for (path, offset), parts in itertools.groupby(
            rows, itemgetter("path", "kept")
        ):
            target_path = f"{base}/{path}"
            chunks = map(itemgetter("text"), parts)
            file_system.create_dir(posixpath.dirname(target_path))
            if offset is None:
                _replace_file(file_system, target_path, _escape_leading_bom(chunks))
            else:
                extend_file(file_system, target_path, offset, chunks)
            written_paths.append(path)
        yield pa.record_batch({"path": pa.array(written_paths, pa.string())})

    return write_files


def extend_file(
    file_system: FileSystem, path: str, kept: int, chunks: Iterable[bytes]
) -> None:
    """Append `chunks` after a file's first `kept` bytes, terminating their last line if needed.

    Bytes written by an earlier attempt are verified and skipped. Existing bytes are never modified.
    """
    file_size = file_system.get_file_info(path).size or 0
    if not file_size and not kept:
        _replace_file(file_system, path, chunks)
        return
    if file_size < kept:
        raise OSError(f"another writer has changed {path}")
    with file_system.open_input_file(path) as file:
        if kept and file.read_at(1, kept - 1) != b"\n":
            chunks = itertools.chain([b"\n"], chunks)
        remaining_chunks = _skip_written_bytes(chunks, file, kept, file_size, path)
        try:
            stream = _open_at_offset(file_system, path, file_size)
        except NotImplementedError:
            offsets = range(0, file_size, COPIED_BYTES)
            existing_chunks = (
                file.read_at(min(COPIED_BYTES, file_size - offset), offset)
                for offset in offsets
            )
            _replace_file(
                file_system, path, itertools.chain(existing_chunks, remaining_chunks)
            )
            return
        with stream:
            stream.writelines(remaining_chunks)


def _skip_written_bytes(
    chunks: Iterable[bytes], file: pa.NativeFile, offset: int, file_size: int, path: str
) -> Iterator[bytes]:
    """Yield the bytes of `chunks` that lie beyond `file_size` when written from `offset`."""
    for chunk in chunks:
        num_written = min(max(file_size - offset, 0), len(chunk))
        if num_written and file.read_at(num_written, offset) != chunk[:num_written]:
            break
        offset += len(chunk)
        yield chunk[num_written:]
    if offset < file_size:
        raise OSError(f"another writer has changed {path}")


def _open_at_offset(file_system: FileSystem, path: str, length: int) -> BinaryIO:
    """Open a stream that writes from offset `length`, even if another task attempt is running.

    On a mounted file system, both attempts write the same bytes at the same offsets. Other file
    systems allow only one appender per file.
    """
    if isinstance(file_system, LocalFileSystem):
        stream = open(path, "r+b")
        stream.seek(length)
        return stream
    stream = file_system.open_append_stream(path, compression=None)
    if file_system.get_file_info(path).size != length:
        stream.close()
        raise OSError(f"another writer has changed {path}")
    return stream


def _replace_file(file_system: FileSystem, path: str, chunks: Iterable[bytes]) -> None:
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path) as stream:
        stream.writelines(chunks)
    file_system.move(temp_path, path)


def _escape_leading_bom(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Prepend a byte order mark if the first line starts with one, since readers strip one."""
    first_chunk = next(chunks)
    yield (
        codecs.BOM_UTF8 + first_chunk
        if first_chunk.startswith(codecs.BOM_UTF8)
        else first_chunk
    )
    yield from chunks
