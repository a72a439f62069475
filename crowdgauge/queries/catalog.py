"""Registry of the predefined queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.queries import (
    charts,
    cleaning,
    history,
    ingest,
    models,
    pages,
    quality,
    streams,
    trends,
    usage,
)

QUERY_MODULES = (
    ingest,
    history,
    cleaning,
    pages,
    charts,
    trends,
    quality,
    usage,
    models,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
