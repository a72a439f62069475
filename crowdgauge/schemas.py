"""Input table schemas and the column groups shared across the library."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

# A series is keyed by its registered place ID or, in the logs, by centre and place name.
PLACE_KEY = ("place_id",)
LOG_PLACE_KEY = ("centre_id", "place")

READING_KEY = ("place_id", "ts")
WEEK_KEY = ("iso_year", "iso_week")
COUNTERS = ("occupancy", "capacity", "entries", "exits")


def columns(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by those in `field_types`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in field_types.items()]
    )


COUNTER_COLUMNS = columns(**dict.fromkeys(COUNTERS, INT))
READINGS = columns(
    columns(seq=BIGINT, place_id=BIGINT, ts=TIMESTAMP_NTZ), COUNTER_COLUMNS
)
SNAPSHOTS = columns(seq=BIGINT, centre_id=BIGINT, ts=TIMESTAMP_NTZ, body=STRING)
LOG_LINES = columns(
    centre_id=BIGINT, file_name=STRING, line_no=BIGINT, line_text=STRING
)
PLACES = columns(place_id=BIGINT, centre_id=BIGINT, place=STRING, area_code=INT)
OPENING_HOURS = columns(centre_id=BIGINT, dow=INT, open_slot=INT, close_slot=INT)
MONTH_PICKS = columns(pick_year=INT, pick_month=INT)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate the column names and types of `df` against `schema` and select those columns.

    INT is widened to BIGINT where needed. Nothing else is cast: a timezone-aware timestamp, for
    example, would silently shift with the session time zone.
    """
    actual_types = dict(df.dtypes)
    errors, select_exprs = [], []
    for field in schema:
        actual = actual_types.get(field.name)
        expected = field.dataType.simpleString()
        if actual == expected:
            select_exprs.append(f"`{field.name}`")
        elif (actual, expected) == ("int", "bigint"):
            select_exprs.append(f"bigint(`{field.name}`) AS `{field.name}`")
        elif actual is None:
            errors.append(f"column {field.name} is missing")
        else:
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.selectExpr(*select_exprs)
