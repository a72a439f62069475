"""Helpers for comparing a Spark result with a DuckDB query over the same data directory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from crowdgauge.sources.tables import INPUT_TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-10, atol=1e-10
            )
            matches |= (
                actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatches = np.flatnonzero(~matches)[:3]
        assert not len(mismatches), [
            table.take(mismatches).to_pylist() for table in (actual, expected)
        ]


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(result.toArrow(), run_sql(data_dir, sql))


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str, str], None]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit `check(data_dir, name)` for each selected test that uses the calling fixture.

    Use this as a fixture body. Checks run in a thread pool because a single small query leaves
    most cores idle. Each test then waits on the future for its own `(data, name)`.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in test_items
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(check, request.getfixturevalue(case[0]), case[1])
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
