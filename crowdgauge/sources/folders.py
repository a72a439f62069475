"""Paths on the cluster's shared storage, and scratch space for intermediate tables."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession


class HadoopPath:
    """A file or folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    def qualified(self) -> str:
        """Return the fully qualified path, in the form Spark reports for the files under it."""
        return self._fs.makeQualified(self._path).toString()

    def task_uri(self) -> str:
        """Return a URI for this path that `pyarrow.fs` can resolve from any node."""
        scheme, _, location = self.qualified().partition(":")
        return f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this folder that match `pattern`."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus((self / pattern)._path) or []
        paths = (status.getPath().toString() for status in statuses)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def children(self) -> Iterator[str]:
        """Yield the names of this folder's entries using a paginated listing."""
        entries = self._fs.listStatusIterator(self._path)
        while entries.hasNext():
            yield entries.next().getPath().getName()

    def walk(self) -> Iterator[str]:
        """Recursively yield the relative paths of all files under this folder."""
        prefix = f"{self.qualified()}/"
        files = self._fs.listFiles(self._path, True)
        while files.hasNext():
            yield files.next().getPath().toString().removeprefix(prefix)

    def write_marker(self, text: str = "") -> None:
        """Atomically create a small marker file. Raise `FileExistsError` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if not self._link(temp_path) and (
                self.exists() or not self._fs.rename(temp_path, self._path)
            ):
                raise (FileExistsError if self.exists() else OSError)(
                    f"could not create {self}"
                )
        finally:
            self._fs.delete(temp_path, False)

    def read_marker(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _link(self, temp_path) -> bool:
        """Try a hard link on `file:` paths, where a rename could overwrite a concurrent write."""
        if not self.qualified().startswith("file:"):
            return False
        try:
            os.link(
                *(
                    self._fs.makeQualified(p).toUri().getPath()
                    for p in (temp_path, self._path)
                )
            )
        except FileExistsError:
            raise
        except OSError:
            return False
        return True


class ManagedFolder(HadoopPath):
    """A new, uniquely named folder. These are the only folders that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_when_application_ends(self) -> None:
        self._fs.deleteOnExit(self._path)


_step_folders: ContextVar[list[ManagedFolder]] = ContextVar("step_folders")


def get_scratch_root(spark: SparkSession) -> str:
    """`spark.checkpoint.dir`. Only a local session without one falls back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(f"file://{tempfile.mkdtemp(prefix='crowdgauge-')}")
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder below `spark.checkpoint.dir`, for a job that was given no output folder."""
    return str(ManagedFolder(spark, get_scratch_root(spark), prefix))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, into a table below `spark.checkpoint.dir`, and read that table.

    The copy outlives any executor, cuts the lineage, and gives the optimizer a true size for its
    choice of joins. It is removed when the application ends, or the enclosing `finished_step`.
    """
    return materialize_union([rows])


def materialize_union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Materialize the union of one or more DataFrames, holding only one at a time."""
    folder = None
    for df in dfs:
        if folder is None:
            folder = ManagedFolder(
                df.sparkSession, get_scratch_root(df.sparkSession), "intermediate"
            )
            folder.remove_when_application_ends()
            _step_folders.get([]).append(folder)
        df.write.parquet(f"{folder}/rows", mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


@contextmanager
def finished_step() -> Iterator[None]:
    """Delete the tables that `materialize` wrote inside this context when it exits.

    Streaming jobs need this because they run indefinitely and never reach shutdown cleanup.
    """
    token = _step_folders.set(folders := [])
    try:
        yield
    finally:
        _step_folders.reset(token)
        for folder in folders:
            folder.remove()
