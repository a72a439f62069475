"""Compare each non-approximate query with its DuckDB reference SQL."""

import importlib
import importlib.util

import pyarrow as pa
import pytest

from crowdgauge.queries.catalog import QUERIES
from tests.comparing import (
    assert_matches_sql,
    assert_same_table,
    run_checks_concurrently,
)


def _get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := _get_reference_sql(name))}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    def compare(data_dir, name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, REFERENCE_SQL[name]
        )

    yield from run_checks_concurrently(request, compare)


@pytest.mark.parametrize(
    "other",
    [
        {"id": [1, 3], "mean": [0.5, None]},
        {"id": [1, 2], "mean": [0.5001, None]},
        {"id": [1, 2], "mean": [0.5, float("nan")]},
        {"id": [1], "mean": [0.5]},
        {"id": [1.0, 2.0], "mean": [0.5, None]},
    ],
)
def test_assert_same_table_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_table(
            pa.table({"id": [1, 2], "mean": [0.5, None]}), pa.table(other)
        )
