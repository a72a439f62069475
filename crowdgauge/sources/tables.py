"""Read the input tables of a data folder, each stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdgauge import schemas

INPUT_TABLES = {
    "readings": schemas.READINGS,
    "fresh_readings": schemas.READINGS,
    "snapshots": schemas.SNAPSHOTS,
    "weekly_logs": schemas.LOG_LINES,
    "places": schemas.PLACES,
    "opening_hours": schemas.OPENING_HOURS,
    "month_picks": schemas.MONTH_PICKS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and conform it to its schema. Raises `SchemaError` on a mismatch."""
    raw_df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return schemas.conform_to_schema(raw_df, INPUT_TABLES[name], name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order of `names`."""
    return [read_table(spark, data_dir, name) for name in names]
