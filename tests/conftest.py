"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.awkward import write_empty_tables
from tests.plans import get_explain_output


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose any dependence on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/Madrid")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def hadoop_only(spark, tmp_path) -> str:
    """Return a ViewFS URI for `tmp_path` that only the session's Hadoop config can resolve."""
    mount_table = f"t{uuid.uuid4().hex}"
    config_key = f"fs.viewfs.mounttable.{mount_table}.link./mounted"
    spark.sparkContext._jsc.hadoopConfiguration().set(config_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/mounted"


@pytest.fixture
def writes(monkeypatch):
    """Record Parquet writes and return a function that looks up their plans by path substring."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, *args, **options):
        recorded_writes.append((path, get_explain_output(writer._df)))
        original_write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return lambda substring: [
        plan for path, plan in recorded_writes if substring in path
    ]


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
