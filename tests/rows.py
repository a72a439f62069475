"""Helpers for building small test tables and collecting results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crowdgauge import schemas
from crowdgauge.sources.tables import INPUT_TABLES

MONDAY = datetime(2021, 1, 4)
ALWAYS_OPEN = [(1, dow, 0, 1439) for dow in range(7)]


def at(time: str = "10:00", days: int = 0, weeks: int = 0) -> datetime:
    """Return the timestamp at `time`, offset from `MONDAY` by the given days and weeks."""
    day = MONDAY + timedelta(days=days, weeks=weeks)
    return datetime.fromisoformat(f"{day.date()} {time}")


def to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table with `schema`, padding short rows with nulls."""
    records = [dict(zip(schema.fieldNames(), row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, table_name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the schema of the input table `table_name`."""
    return spark.createDataFrame(
        to_arrow_table(rows, INPUT_TABLES[table_name]), INPUT_TABLES[table_name]
    )


def with_seq(rows: Iterable[Sequence]) -> list[tuple]:
    """Prepend an increasing `seq` to each row, starting at 1."""
    return [(seq, *row) for seq, row in enumerate(rows, start=1)]


def readings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a readings DataFrame from `(place_id, ts, occupancy, ...)` rows in arrival order."""
    return frame(spark, "readings", with_seq(rows))


def monday_readings(spark: SparkSession, counts: Iterable[int | None]) -> DataFrame:
    """Create readings for place 1 at 10:00 on consecutive Mondays."""
    return readings(
        spark, [(1, at(weeks=week), count) for week, count in enumerate(counts)]
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write input tables to `data_dir` as Parquet files and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rows, INPUT_TABLES[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` (default: all) as sorted tuples, or as scalars if only one is named."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def values_in_time_order(df: DataFrame, column: str) -> list:
    """Collect one column of a readings DataFrame, ordered by place and timestamp."""
    return [row[-1] for row in values(df, *schemas.READING_KEY, column)]


def corrupt_files(files: Iterable[Path]) -> int:
    """Corrupt the files so that any job reading them fails, and return the file count."""
    return len([path.write_text("not Parquet") for path in files])


def spans(file: Path, column: str, value: object) -> bool:
    """Return whether `value` is within the min/max range of a Parquet file's column."""
    column_values = pq.ParquetFile(file).read([column])[column].to_pylist()
    return min(column_values) <= value <= max(column_values)
