"""List and read folders of weekly log files.

A log folder has one subfolder per centre, named `centre_<id>`. Top-level files belong to centre 0,
so a single collector's flat folder can be read as is. Files in any other subfolder are
unrecognized ("strays"), and names starting with a dot or an underscore are hidden.

With one file per centre and week, there are too many for the file index that Spark keeps on the
driver. Folders are therefore listed in tasks, producing a DataFrame that can be filtered and joined
before any file is opened. The selected files are then passed to Spark's text source in batches.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from crowdgauge.schemas import WEEK_KEY
from crowdgauge.session import listing_per_core, register_pickle_by_value
from crowdgauge.shuffles import estimate_partition_count
from crowdgauge.sources.folders import HadoopPath, materialize, materialize_union
from crowdgauge.sources.log_format import file_partition_columns, is_valid_file_name
from crowdgauge.sources.week_range import Week

register_pickle_by_value(__name__)

SINGLE_CENTRE = 0
FILES_PER_SCAN = 50_000
FILES_PER_TASK = 1000
TEXT_BYTES_PER_TASK = 64 << 20
FOLDERS_PER_LISTING = 500
FILE_KEY = ["centre_id", "file_name"]

_ENTRIES = "path string, is_folder boolean, length long, changed long"
_NAMES = pa.schema(
    dict(
        centre_id=pa.int64(),
        file_name=pa.string(),
        location=pa.string(),
        is_stray=pa.bool_(),
    )
)
_CENTRE_AND_NAME = r"(?s)\A(?:centre_(-?[0-9]+)/)?(.*)"
_ESCAPED = "%25"
# File extensions that make Spark treat a text file as compressed.
_COMPRESSED = ("bz2", "deflate", "gz", "gzip", "lz4", "snappy", "zst", "zstd")

Batches = Iterator[pa.RecordBatch]


def escape_file_name(file_name: Column) -> Column:
    """Return the on-disk file name.

    Names that could allow path traversal, be hidden or be treated as compressed are escaped.
    """
    is_plain = file_name.rlike(r"\A[A-Za-z0-9][A-Za-z0-9._-]*\z")
    is_safe = is_plain & ~F.lower(F.substring_index(file_name, ".", -1)).isin(
        *_COMPRESSED
    )
    escaped = F.replace(F.url_encode(file_name), F.lit("."), F.lit("%2E"))
    return F.when(is_safe, file_name).otherwise(F.concat(F.lit(_ESCAPED), escaped))


def list_log_files(spark: SparkSession, folder: str, strays: bool = False) -> DataFrame:
    """List validly named log files with their `path`, `length`, mtime (`changed`) and week.

    The listing is eager and opens no files. Set `strays` to also include unrecognized files, which
    have a null week.
    """
    root = HadoopPath(spark, folder)
    if not root.exists():
        raise FileNotFoundError(f"there is no log folder {folder}")
    is_mounted = root.qualified().startswith("file:")
    entries_df = (
        _list_files_on_executors(spark, root)
        if is_mounted
        else _list_files_with_hadoop(spark, root)
    )

    centre_id, raw_name = (
        F.regexp_extract("path", _CENTRE_AND_NAME, group) for group in (1, 2)
    )
    unescaped = F.try_url_decode(F.substr(raw_name, F.lit(len(_ESCAPED) + 1)))
    file_name = F.col("file_name")
    week_cols = file_partition_columns(file_name)
    files = entries_df.select(
        F.coalesce(centre_id.try_cast("long"), F.lit(SINGLE_CENTRE)).alias("centre_id"),
        F.when(escape_file_name(unescaped) == raw_name, unescaped)
        .otherwise(raw_name)
        .alias("file_name"),
        "path",
        "length",
        "changed",
    ).withColumns(
        {
            name: F.when(is_valid_file_name(file_name), week_cols[name])
            for name in WEEK_KEY
        }
    )
    return files if strays else files.dropna(subset=list(WEEK_KEY))


def get_distinct_weeks(files: DataFrame) -> list[Week]:
    """Return the distinct weeks in a file listing, in chronological order."""
    return sorted(tuple(row) for row in files.select(*WEEK_KEY).distinct().collect())


def filter_files_by_weeks(files: DataFrame, weeks: Iterable[Week]) -> DataFrame:
    """Filter a file listing to the given `weeks`."""
    year_week = F.col("iso_year") * 100 + F.col("iso_week")
    return files.filter(year_week.isin([year * 100 + week for year, week in weeks]))


def scan_weekly_logs(
    spark: SparkSession, folder: str, files: DataFrame | None = None
) -> DataFrame:
    """Read the lines of the listed `files`, or of all validly named log files by default.

    Returns `(centre_id, file_name, line_no, line_text)` rows. To avoid a shuffle, `line_no` is only
    a sort key that preserves file order; `add_line_numbers` converts it to a line number.

    Up to `FILES_PER_SCAN` files are read in one lazy scan. Larger listings are materialized in
    batches. An unreadable file yields one row with null text if it is unrecognized, and raises an
    error if it is a log.
    """
    files = list_log_files(spark, folder) if files is None else files
    location = F.concat(F.lit(f"{HadoopPath(spark, folder).qualified()}/"), "path")
    is_unrecognized = F.col("iso_year").isNull().alias("is_stray")
    non_empty_df = files.filter("length > 0").select(
        *FILE_KEY, location.alias("location"), is_unrecognized, "length"
    )
    if (
        len(file_rows := non_empty_df.limit(FILES_PER_SCAN + 1).collect())
        <= FILES_PER_SCAN
    ):
        return _scan_files(spark, file_rows)
    batches = itertools.batched(non_empty_df.toLocalIterator(), FILES_PER_SCAN)
    return materialize_union(_scan_files(spark, batch) for batch in batches)


def add_line_numbers(lines_df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Number lines from 1 within each file and return those matching `predicate` (default: all).

    `lines_df` must be the unfiltered output of `scan_weekly_logs`. Non-matching lines are
    materialized without their text, since their positions are needed to count each block's lines.
    """
    flagged_df = materialize(
        lines_df.withColumn(
            "wanted", F.lit(True) if predicate is None else predicate
        ).selectExpr(
            *FILE_KEY, "line_no.*", "wanted", "IF(wanted, line_text, NULL) AS line_text"
        )
    )
    running_total = F.sum("size").over(Window.partitionBy(FILE_KEY).orderBy("block"))
    block_offsets_df = (
        flagged_df.groupBy(*FILE_KEY, "block")
        .agg(F.count("*").alias("size"), F.max("position").alias("last"))
        .select(*FILE_KEY, "block", (running_total - F.col("last")).alias("shift"))
    )
    joined_df = flagged_df.filter("wanted").join(block_offsets_df, [*FILE_KEY, "block"])
    return joined_df.selectExpr(*FILE_KEY, "position + shift AS line_no", "line_text")


def repartition_work_items(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` with an explicit partition count.

    The rows are small but expensive to process, so they must not be coalesced into a few tasks.
    """
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(min_partitions, estimate_partition_count(df)), *keys)


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _source_file_path() -> Column:
    """Return each row's source file path, decoded from the URI that Spark reports."""
    encoded = F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded).alias("location")


def _scan_files(spark: SparkSession, files: Sequence[Row]) -> DataFrame:
    """Read the lines of at most `FILES_PER_SCAN` files, few enough to broadcast their names."""
    # Spark's 4 MB file open cost would otherwise create a task for every 32 small logs.
    estimated_tasks = (
        len(files) / FILES_PER_TASK
        + sum(file.length for file in files) / TEXT_BYTES_PER_TASK
    )
    num_tasks = max(
        math.ceil(estimated_tasks), 2 * spark.sparkContext.defaultParallelism
    )

    def read_lines(is_unrecognized: bool) -> DataFrame:
        reader = spark.read.options(
            ignoreCorruptFiles=is_unrecognized, ignoreMissingFiles=is_unrecognized
        )
        paths = [
            _escape_glob(file.location)
            for file in files
            if file.is_stray == is_unrecognized
        ]
        position = F.struct(
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
        )
        with listing_per_core(spark):
            text_df = reader.text(paths, lineSep="\n").withColumnRenamed(
                "value", "line_text"
            )
        return text_df.select(
            _source_file_path(), position.alias("line_no"), "line_text"
        ).coalesce(num_tasks)

    file_names_df = spark.createDataFrame(
        pa.Table.from_pylist([file.asDict() for file in files], _NAMES)
    )
    unlisted_error = F.raise_error(
        F.concat(F.lit("read under another name than listed: "), "location")
    )
    logs_df = read_lines(False).join(F.broadcast(file_names_df), "location", "left")
    logs_df = logs_df.withColumn("file_name", F.coalesce("file_name", unlisted_error))
    if any(file.is_stray for file in files):
        first_position = F.expr("named_struct('block', 0L, 'position', 0L)")
        unrecognized_df = file_names_df.filter("is_stray").join(
            read_lines(True).hint("merge"), "location", "left"
        )
        logs_df = logs_df.unionByName(
            unrecognized_df.withColumn("line_no", F.coalesce("line_no", first_position))
        )
    return logs_df.select(*FILE_KEY, "line_no", "line_text")


def _list_files_with_hadoop(spark: SparkSession, root: HadoopPath) -> DataFrame:
    """List the non-empty files on any Hadoop file system, in batches of centre folders."""
    base = root.qualified()
    reader = spark.read.format("binaryFile")
    visible_paths = (
        f"{base}/{name}" for name in root.children() if not name.startswith((".", "_"))
    )
    batches = itertools.batched(map(_escape_glob, visible_paths), FOLDERS_PER_LISTING)
    return materialize_union(
        reader.load(list(batch), recursiveFileLookup=True).select(
            F.substr(_source_file_path(), F.lit(len(base) + 2)).alias("path"),
            "length",
            (F.unix_micros("modificationTime") * 1000).alias("changed"),
        )
        for batch in itertools.chain([next(batches, ())], batches)
    )


def _list_files_on_executors(spark: SparkSession, root: HadoopPath) -> DataFrame:
    """List the files on a file system mounted on every executor, scanning folders in parallel."""
    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "true AS is_folder"
    )
    top_level_df = root_df.mapInArrow(
        _make_folder_lister(root.task_uri(), recursive=False), _ENTRIES
    )
    entries_df = repartition_work_items(top_level_df, "path").mapInArrow(
        _make_folder_lister(root.task_uri(), True), _ENTRIES
    )
    return materialize(entries_df.filter("NOT is_folder"))


def _make_folder_lister(uri: str, recursive: bool) -> Callable[[Batches], Batches]:
    """Build a `mapInArrow` function that expands each folder entry into its non-hidden contents."""

    def expand_folders(batches: Batches) -> Batches:
        file_system, base = FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            output_rows = [entry]
            if entry["is_folder"]:
                selector = FileSelector(
                    f"{base}/{entry['path']}".rstrip("/"), recursive=recursive
                )
                output_rows = [
                    {
                        "path": info.path[len(base) + 1 :],
                        "is_folder": info.type == FileType.Directory,
                        "length": info.size or 0,
                        "changed": info.mtime_ns or 0,
                    }
                    for info in file_system.get_file_info(selector)
                    if not re.search("/[._]", info.path[len(base) :])
                ]
            if output_rows:
                yield pa.RecordBatch.from_pylist(output_rows)

    return expand_folders
