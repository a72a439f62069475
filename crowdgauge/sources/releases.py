"""Publish report tables atomically, so readers never see partial or mixed versions.

Each run writes a new `release-NNNNNN` folder and adds a success marker last. Readers use the latest
release that has a marker. Older releases are kept for active readers until a retention policy
removes them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.sources.folders import HadoopPath

_RELEASE_PREFIX = "release-"
_PUBLISHED = "_PUBLISHED"


def _numbers(root: HadoopPath) -> list[int]:
    suffixes = (
        name.removeprefix(_RELEASE_PREFIX) for name in root.glob(f"{_RELEASE_PREFIX}*")
    )
    return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())


def _release_path(root: HadoopPath, version: int) -> HadoopPath:
    return root / f"{_RELEASE_PREFIX}{version:06d}"


def publish(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write `tables` as the next release in `folder` and return them read back from storage."""
    spark = next(iter(tables.values())).sparkSession
    root = HadoopPath(spark, folder)
    release_path = _release_path(root, max(_numbers(root), default=0) + 1)
    for name, df in tables.items():
        df.write.parquet(f"{release_path}/{name}")
    (release_path / _PUBLISHED).write_marker()
    return {
        name: spark.read.schema(df.schema).parquet(f"{release_path}/{name}")
        for name, df in tables.items()
    }


def publish_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Publish a single-table release and return the table read back from storage."""
    return publish({name: df}, folder)[name]


def get_latest_release(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete release, or None if there is none."""
    root = HadoopPath(spark, folder)
    for version in reversed(_numbers(root)):
        if (_release_path(root, version) / _PUBLISHED).exists():
            return str(_release_path(root, version))
    return None


def read_published(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the tables of the latest complete release, keyed by name."""
    release_path = get_latest_release(spark, folder)
    if release_path is None:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    table_names = HadoopPath(spark, release_path).glob("[^_.]*")
    return {name: spark.read.parquet(f"{release_path}/{name}") for name in table_names}
