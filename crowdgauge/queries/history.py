"""Queries that prepare, refresh, merge, compact and read the stored history."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.functions.timeparts import lookback_start, slot_timestamp
from crowdgauge.jobs import history, statistics
from crowdgauge.jobs.pages import PageReader, PageRequest, serve_page
from crowdgauge.operators import merging
from crowdgauge.queries.settings import NUM_BATCHES
from crowdgauge.schemas import WEEK_KEY
from crowdgauge.sources.arrivals import arrival_batches
from crowdgauge.sources.commits import Store
from crowdgauge.sources.folders import materialize, create_scratch_folder
from crowdgauge.sources.store import write_weekly_partitions
from crowdgauge.sources.tables import read_table, read_tables
from crowdgauge.sources.week_range import WeekRange

SELECTIONS = {
    "forward": WeekRange(start=1, end=9),
    "reverse": WeekRange(start=1, end=9, reverse=True),
    "latest": WeekRange(latest=4),
}


def prepare_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the canonical table: one row per place and slot, with all calendar columns."""
    return history.prepare(spark, data_dir, create_scratch_folder(spark, "prepared"))


def refresh_recent_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the re-read weeks with fresh readings and return the stored history."""
    return history.refresh_weeks(
        spark, data_dir, create_scratch_folder(spark, "history")
    )


def serve_pages_from_store(
    spark: SparkSession,
    data_dir: str,
    names: Collection[str] = ("Gym",),
    as_of: datetime = datetime(2021, 3, 16, 18, 0),
    weeks: int = 4,
) -> DataFrame:
    """Refresh the store and return the named places' live, annual and comparison chart series."""
    store_dir = create_scratch_folder(spark, "history")
    history.refresh_weeks(spark, data_dir, store_dir)

    def load_page(name: str, **options) -> dict[str, DataFrame]:
        return serve_page(
            spark, store_dir, data_dir, PageRequest(name, names, **options)
        )

    def to_series(name: str, df: DataFrame, ts: Column, value_col: str) -> DataFrame:
        points = df.select("place_id", F.lit(name), ts.cast("timestamp_ntz"), value_col)
        return points.toDF("place_id", "series", "ts", "people")

    live_page = load_page("live", as_of=as_of, lookback=weeks)
    weekday_date = F.date_add(F.lit(lookback_start(as_of).date()), "dow")
    first_of_month = F.make_date("year", "month", F.lit(1))
    return merging.union_weeks(
        to_series("current", live_page["current"], F.col("ts"), "occupancy"),
        to_series(
            "baseline",
            live_page["baseline"],
            slot_timestamp(weekday_date, F.col("slot")),
            "baseline",
        ),
        to_series("daily", load_page("annual")["daily"], F.col("date"), "mean"),
        to_series(
            "monthly", load_page("comparison")["month"], first_of_month, "people"
        ),
    )


def serve_place_during_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's daily stats from readers opened before, during and after a refresh.

    The first refresh attempt writes all its files but aborts before committing.
    """
    readings, fresh_readings, places = read_tables(
        spark, data_dir, "readings", "fresh_readings", "places"
    )
    store_dir = create_scratch_folder(spark, "history")
    writer = Store(spark, store_dir)
    history.initialize_history(
        writer, readings, history.estimate_rows_per_file(readings)
    )

    def read_daily_stats(label: str, reader: PageReader) -> DataFrame:
        return reader.page(PageRequest("annual"))["daily"].withColumn(
            "reader", F.lit(label)
        )

    pre_refresh_reader = PageReader(spark, store_dir, data_dir)
    with writer.change():
        history.overwrite_place_weeks(writer, fresh_readings)
        during_df = read_daily_stats("during", PageReader(spark, store_dir, data_dir))
        writer.abandon()
    history.overwrite_place_weeks(Store(spark, store_dir), fresh_readings)
    after_df = read_daily_stats("after", PageReader(spark, store_dir, data_dir))
    combined_df = merging.union_weeks(
        read_daily_stats("before", pre_refresh_reader), during_df, after_df
    ).join(places, "place_id")
    return combined_df.select(
        "reader", "place_id", "date", "centre_id", "place", "peak", "mean"
    )


def refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a refresh would add, change or remove."""
    return merging.refresh_changes(
        *read_tables(spark, data_dir, "readings", "fresh_readings")
    )


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late and corrected readings by key and return the stored history."""
    return history.upsert_readings(
        spark, data_dir, create_scratch_folder(spark, "history")
    )


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored readings, raw snapshots and legacy logs into one series per place."""
    return history.merge_feeds(spark, data_dir, create_scratch_folder(spark, "merged"))


def compact_weekly_store(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Append readings in batches, compact them and return weekly before and after stats."""
    table = history.open_raw_table(spark, create_scratch_folder(spark, "history"))
    for batch in arrival_batches(read_table(spark, data_dir, "readings"), batches):
        table.append(batch)
    counts_before = materialize(
        table.read().groupBy(*WEEK_KEY).agg(F.count("*").alias("rows_before"))
    )
    history.compact(table)
    stats_after = history.compute_weekly_stats(table.read()).withColumnRenamed(
        "n_rows", "rows_after"
    )
    return counts_before.join(stats_after, list(WEEK_KEY))


def select_week_range(
    spark: SparkSession, data_dir: str, selections: Mapping[str, WeekRange] = SELECTIONS
) -> DataFrame:
    """Return the raw rows in each positional range of stored weeks, tagged by `selection`."""
    readings = read_table(spark, data_dir, "readings")
    table = write_weekly_partitions(readings, create_scratch_folder(spark, "history"))
    range_dfs = [
        history.read_week_range(table, week_range).withColumn("selection", F.lit(name))
        for name, week_range in selections.items()
    ]
    selected_df = merging.union_weeks(*range_dfs)
    return selected_df.select(
        "selection", "seq", "place_id", "ts", "occupancy", *WEEK_KEY
    )


def rebuild_statistics_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six statistics tables and return the row count and total of each."""
    return statistics.rebuild_statistics(
        spark, data_dir, create_scratch_folder(spark, "statistics")
    )
