"""Partitioned Parquet tables in a `Store`, with append and merge support.

Every write is atomic, and `Store.change` groups several writes into one commit. Rows are
range-partitioned into files by key, and per-file min/max statistics let lookups skip files that
cannot match. A store supports only one writer at a time.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from crowdgauge.functions.timeparts import iso_week_key
from crowdgauge.schemas import (
    INT,
    READING_KEY,
    WEEK_KEY,
    SchemaError,
    columns,
    conform_to_schema,
)
from crowdgauge.session import listing_per_core
from crowdgauge.shuffles import repartition_by_range
from crowdgauge.sources.commits import DataFile, Partition, Store
from crowdgauge.sources.folders import materialize

HISTORY_TABLE = "readings"
MAX_ROWS_PER_FILE = 32_000_000

# Limits on lookup granularity: the number of key buckets, and of ranges pushed down to Parquet.
PLACE_CELLS = 4096
CELLS_PER_DOUBLING = 8
MAX_PUSHDOWN_RANGES = 16

Ranges = Mapping[str, Sequence[int]]


@dataclass(frozen=True, eq=False)
class RangePartitionedRows:
    """Rows already range-partitioned by partition columns and key, so writes can skip the shuffle.

    If they are not, the table is still correct, but has more files and less effective data skipping.
    """

    rows: DataFrame


WritableRows = DataFrame | RangePartitionedRows


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A table partitioned by integer columns derived from each row.

    `schema` excludes the partition columns. `key` identifies a row and sets the sort order of the
    files, which hold at most `file_rows` rows each. Partitions are listed on the driver, so their
    cardinality must stay low (e.g. one per week).
    """

    store: Store
    name: str
    schema: StructType
    key: Sequence[str]
    partitioning: Mapping[str, Column]
    file_rows: int | None = None

    def exists(self) -> bool:
        return self.name in self.store.layouts

    def partitions(self) -> list[Partition]:
        """Return the stored partitions in ascending order, without listing or opening files."""
        return self.store.partitions(self.name)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the partitions that the rows of `df` belong to."""
        partition_rows = df.select(*self.partitioning.values()).distinct().collect()
        return sorted(tuple(row) for row in partition_rows)

    def files(self, partitions: Iterable[Partition] | None = None) -> list[DataFile]:
        return self.store.files(self.name, partitions)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all), unaffected by later writes."""
        return self.scan(self.files(partitions))

    def scan(self, files: Sequence[DataFile]) -> DataFrame:
        """Read the given data files of this table."""
        spark = self.store.spark
        schema = self._full_schema
        base_path = self.store.layers_of(self.name)
        if not files:
            return spark.range(0).to(schema).limit(0)
        paths = [f"{base_path}/{file.path}" for file in files]
        with listing_per_core(spark):
            return (
                spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*paths)
                .drop("layer")
            )

    def near(self, keys_df: DataFrame, bucket: Column) -> DataFrame:
        """Return a superset of the rows matching `keys_df`, pruned using min/max file statistics.

        `keys_df` must have some of the key columns, and all or none of the partition columns. It is
        aggregated to min/max ranges per partition and `bucket`, which must have low cardinality.
        """
        if not self.partitions():
            return self.scan([])
        stats_cols = [name for name in self._ranged if name in keys_df.columns]
        partition_cols = [name for name in self.partitioning if name in keys_df.columns]
        buckets_df = (
            keys_df.withColumn("cell", bucket)
            .groupBy(*partition_cols, "cell")
            .agg(self._ranges(stats_cols))
        )
        lookup_ranges = defaultdict(list)
        for *partition, _, ranges in buckets_df.dropna(subset=partition_cols).collect():
            lookup_ranges[tuple(partition)].append(ranges)
        df = self.scan(
            [
                file
                for file in self.files(list(lookup_ranges) if partition_cols else None)
                if any(
                    _ranges_overlap(file.ranges, bounds)
                    for bounds in lookup_ranges[
                        file.partition if partition_cols else ()
                    ]
                )
            ]
        )
        for name in stats_cols:
            intervals = [
                bounds[name]
                for bounds in itertools.chain(*lookup_ranges.values())
                if name in bounds
            ]
            df = df.filter(self._covering(name, intervals))
        return df

    def of_places(self, places_df: DataFrame | None) -> DataFrame:
        """Return a superset of the rows for the places in `places_df`, or all rows if None.

        A lookup of only a few places reads only a few files.
        """
        if places_df is None:
            return self.read()
        return self.near(places_df, F.pmod(F.hash("place_id"), F.lit(PLACE_CELLS)))

    def unseen(
        self, df: DataFrame, incoming_keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows of `df` whose key is not stored yet. The key must include `seq`.

        Only files whose `seq` range overlaps the incoming rows are opened, so entirely new values
        open none. Older `seq` values are grouped into exponentially wider buckets.
        `incoming_keys_df` can replace `df` for file pruning if it has the same `seq` values and
        timestamps and is cheaper to compute.
        """
        if not self.partitions():
            return df
        keys_df = (df if incoming_keys_df is None else incoming_keys_df).withColumns(
            dict(self.partitioning)
        )
        max_seq = keys_df.select(F.max("seq")).first()[0] or 0
        bucket = F.floor(F.log2(float(max_seq) - F.col("seq") + 1) * CELLS_PER_DOUBLING)
        return df.join(self.near(keys_df, bucket), list(self.key), "left_anti")

    def dealt(self, df: DataFrame, *key: str) -> DataFrame:
        """Add the partition columns and range-partition by them and `key` (default: table key)."""
        with_partitions_df = df.withColumns(dict(self.partitioning))
        return repartition_by_range(
            with_partitions_df, *self.partitioning, *(key or self.key)
        )

    def append(self, rows: WritableRows) -> list[Partition]:
        """Append `rows` as a layer of new files and return the partitions written to."""
        return self.replace([], rows)

    def merge(
        self, rows: WritableRows, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions that `rows` belong to with `combine(existing, rows)`.

        If the table is empty, `rows` are appended unchanged.
        """
        if not self.partitions():
            self.append(rows)
            return
        new_df = materialize(
            rows.rows if isinstance(rows, RangePartitionedRows) else rows
        )
        self.rewrite(
            self.partitions_of(new_df),
            lambda existing_df: combine(existing_df.select(*new_df.columns), new_df),
        )

    def rewrite(
        self,
        partitions: Sequence[Partition],
        transform: Callable[[DataFrame], WritableRows],
        change_id: str | None = None,
    ) -> None:
        """Overwrite `partitions` with `transform` applied to their rows. No others are read.

        Partitions left empty are dropped. For a non-idempotent transform, such as incrementing a
        count, pass a `change_id` so that it is applied at most once per id.
        """
        if partitions and not self.store.has_change(change_id):
            with self.store.change(change_id):
                self.replace(self.files(partitions), transform(self.read(partitions)))

    def replace(self, files: Sequence[DataFile], rows: WritableRows) -> list[Partition]:
        """Replace `files` with `rows` and return the changed partitions."""
        stored_layout = self.store.layouts.get(self.name, {})
        layout = {
            "schema": self.schema.jsonValue(),
            "key": list(self.key),
            "partitioning": list(self.partitioning),
            "file_rows": self.file_rows
            or stored_layout.get("file_rows", MAX_ROWS_PER_FILE),
        }
        if (
            stored_layout
            and open_table(self.store, self.name).schema.names != self.schema.names
        ):
            raise SchemaError(
                f"{self.store.root}/{self.name} was written with other columns"
            )
        new_files = self._write(rows, layout["file_rows"])
        removed_paths = {file.path for file in files}
        files_by_partition = {file.partition: [] for file in (*files, *new_files)}
        for file in (*self.files(files_by_partition), *new_files):
            if file.path not in removed_paths:
                files_by_partition[file.partition].append(file)
        self.store.record(self.name, layout, files_by_partition)
        return sorted(files_by_partition)

    @property
    def _full_schema(self) -> StructType:
        return columns(
            self.schema, **dict.fromkeys(self.partitioning, INT)
        ).toNullable()

    @property
    def _ranged(self) -> list[str]:
        """The key columns with min/max statistics: integers, and dates stored as epoch days."""
        return [
            n
            for n in self.key
            if isinstance(self.schema[n].dataType, IntegralType | DateType)
        ]

    def _ranges(self, col_names: Sequence[str]) -> Column:
        """Build an aggregate that maps each column to its min and max, omitting all-null ones."""
        numeric_exprs = [
            f"unix_date({n})" if self._is_date(n) else n for n in col_names
        ]
        entries = [
            f"'{n}', array(bigint(min({x})), max({x}))"
            for n, x in zip(col_names, numeric_exprs)
        ]
        ranges = f"CAST(map({', '.join(entries)}) AS map<string, array<bigint>>)"
        return F.expr(f"map_filter({ranges}, (name, ends) -> ends[0] IS NOT NULL)")

    def _is_date(self, name: str) -> bool:
        return self.schema[name].dataType == DateType()

    def _covering(self, name: str, intervals: Iterable[Sequence[int]]) -> str:
        """Build a SQL predicate covering `intervals` with at most `MAX_PUSHDOWN_RANGES` ranges."""
        template = "date_from_unix_date({})" if self._is_date(name) else "{}"
        sorted_intervals = sorted(set(map(tuple, intervals)))
        predicates = [
            f"{name} >= {template.format(group[0][0])} AND {name} <= {template.format(max(map(max, group)))}"
            for group in itertools.batched(
                sorted_intervals,
                math.ceil(len(sorted_intervals) / MAX_PUSHDOWN_RANGES) or 1,
            )
        ]
        return " OR ".join(predicates) or "false"

    def _write(self, rows: WritableRows, max_rows_per_file: int) -> list[DataFile]:
        if not self.exists() and self.store.root.glob(f"{self.name}/*=*"):
            raise FileExistsError(
                f"{self.store.root}/{self.name} holds a table without commits"
            )
        layer = self.store.new_layer(self.name)
        sort_cols = [*self.partitioning, *self.key]
        is_range_partitioned = isinstance(rows, RangePartitionedRows)
        with_partitions_df = (rows.rows if is_range_partitioned else rows).withColumns(
            dict(self.partitioning)
        )
        conformed_df = conform_to_schema(
            with_partitions_df, self._full_schema, self.name
        )
        (
            (
                conformed_df
                if is_range_partitioned
                else repartition_by_range(conformed_df, *sort_cols)
            )
            .sortWithinPartitions(*sort_cols)
            .write.option("maxRecordsPerFile", max_rows_per_file)
            .parquet(str(layer), mode="append", partitionBy=list(self.partitioning))
        )
        with listing_per_core(self.store.spark):
            written_df = self.store.spark.read.schema(self._full_schema).parquet(
                str(layer)
            )
        grouped_by_file = written_df.groupBy(
            *self.partitioning, "_metadata.file_name", "_metadata.file_size"
        )
        data_files = []
        for *partition, name, size, ranges in grouped_by_file.agg(
            self._ranges(self._ranged)
        ).collect():
            if None in partition:
                raise ValueError(
                    f"{self.name}: a row has no {', '.join(self.partitioning)}"
                )
            partition_dirs = (
                f"{column}={value}"
                for column, value in zip(self.partitioning, partition)
            )
            path = "/".join([layer.name, *partition_dirs, name])
            data_files.append(DataFile(tuple(partition), path, size, ranges))
        return sorted(data_files)


def weekly_table(
    store: Store,
    name: str,
    schema: StructType,
    key: Sequence[str] = READING_KEY,
    time_column: str = "ts",
    file_rows: int | None = None,
) -> PartitionedTable:
    """Define a table partitioned by the ISO year and week of `time_column`."""
    return PartitionedTable(
        store, name, schema, key, iso_week_key(time_column), file_rows
    )


def open_table(store: Store, name: str = HISTORY_TABLE) -> PartitionedTable:
    """Open an existing table for reading, using its stored schema, key and partitioning."""
    if name not in store.layouts:
        raise FileNotFoundError(f"{store.root} holds no table {name}")
    layout = store.layouts[name]
    partitioning = {column: F.col(column) for column in layout["partitioning"]}
    schema = StructType.fromJson(layout["schema"])
    return PartitionedTable(store, name, schema, layout["key"], partitioning)


def read_stored_table(
    spark: SparkSession, folder: str, name: str = HISTORY_TABLE
) -> DataFrame:
    """Read the current snapshot of a table in a job's output folder."""
    return open_table(Store(spark, folder), name).read()


def write_weekly_partitions(
    df: DataFrame, folder: str, key: Sequence[str] = READING_KEY
) -> PartitionedTable:
    """Append `df` to the history table in `folder`, partitioned by ISO week."""
    store = Store(df.sparkSession, folder)
    table = weekly_table(store, HISTORY_TABLE, df.drop(*WEEK_KEY).schema, key)
    table.append(df)
    return table


def _ranges_overlap(file_ranges: Ranges, lookup_ranges: Ranges) -> bool:
    """Check whether two sets of min/max ranges overlap in every column they share."""
    common_cols = file_ranges.keys() & lookup_ranges.keys()
    return all(
        file_ranges[n][0] <= lookup_ranges[n][1]
        and lookup_ranges[n][0] <= file_ranges[n][1]
        for n in common_cols
    )
