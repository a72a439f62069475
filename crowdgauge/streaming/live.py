"""Streaming jobs that maintain the live page's tables from a stream of readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DateType

from crowdgauge.operators.baseline import SLOT_KEY
from crowdgauge.operators.daily import daily_aggregates
from crowdgauge.operators.readings import (
    clamp_negatives,
    dedup_keep_last,
    get_latest_per_slot,
    filter_usable_counts,
    with_calendar,
)
from crowdgauge.schemas import BIGINT, INT, PLACE_KEY, TIMESTAMP_NTZ, WEEK_KEY, columns
from crowdgauge.sources.commits import Store
from crowdgauge.sources.folders import materialize
from crowdgauge.sources.layers import LayeredTable
from crowdgauge.sources.store import PartitionedTable, weekly_table
from crowdgauge.streaming.runner import fold_batches

_OBSERVATION_COLUMNS = columns(ts=TIMESTAMP_NTZ, seq=BIGINT, occupancy=INT)
_PLACE_OBSERVATION_COLUMNS = columns(columns(place_id=BIGINT), _OBSERVATION_COLUMNS)
LIVE_BOARD = columns(_PLACE_OBSERVATION_COLUMNS, capacity=INT)
DEVIATIONS = columns(_PLACE_OBSERVATION_COLUMNS, baseline=INT, deviation=INT)
DAILY_STATS = columns(
    place_id=BIGINT,
    date=DateType(),
    n_readings=BIGINT,
    peak=INT,
    peak_ts=TIMESTAMP_NTZ,
    mean=INT,
    slots=ArrayType(_OBSERVATION_COLUMNS),
)


def _get_latest_per_place(rows: DataFrame) -> DataFrame:
    """Return the latest row per place, comparing the other columns in order (`ts`, `seq`, ...)."""
    latest = F.max(F.struct(*rows.drop("place_id").columns))
    return (
        rows.groupBy("place_id")
        .agg(latest.alias("newest"))
        .select("place_id", "newest.*")
    )


def live_board_table(store: Store) -> LayeredTable:
    """Return the table of latest counts per place. Each layer holds one batch's changed places."""
    return LayeredTable(
        PartitionedTable(store, "board", LIVE_BOARD, PLACE_KEY, {}),
        _get_latest_per_place,
    )


def stream_live_board(
    readings: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest count per place for `read_live_board`, ignoring older late arrivals.

    Spark's state store holds one row per place, tagged with its batch timestamp. The timestamp is
    negated so that the first arrival wins among duplicates.
    """
    batch_marker = -F.unix_micros(F.current_timestamp())
    tagged_df = filter_usable_counts(readings).select(
        *LIVE_BOARD.fieldNames(), batch_marker.alias("batch")
    )
    changed_df = _get_latest_per_place(tagged_df).filter(F.col("batch") == batch_marker)
    return fold_batches(
        changed_df,
        lambda batch_df, store: live_board_table(store).add(materialize(batch_df)),
        folder,
        every,
    )


def read_live_board(spark: SparkSession, folder: str, places: DataFrame) -> DataFrame:
    """Return current occupancy per place. Names are joined at read time, so are never stale."""
    utilisation = F.when(F.col("capacity") > 0, F.col("occupancy") / F.col("capacity"))
    enriched_df = (
        live_board_table(Store(spark, folder)).read().join(places, "place_id", "left")
    )
    return enriched_df.withColumn("utilisation", utilisation).select(
        "place_id", "centre_id", "place", "ts", "occupancy", "capacity", "utilisation"
    )


def _aggregate_daily_stats(readings: DataFrame) -> DataFrame:
    """Aggregate the last arrivals per slot by place and date, keeping up to 96 in `slots`."""
    slots_df = with_calendar(
        get_latest_per_slot(readings.select(*_PLACE_OBSERVATION_COLUMNS.fieldNames())),
        "date",
    )
    slots_array = F.collect_list(F.struct(*_OBSERVATION_COLUMNS.fieldNames())).alias(
        "slots"
    )
    return slots_df.groupBy("place_id", "date").agg(*daily_aggregates(), slots_array)


def _merge_daily_stats(days: DataFrame) -> DataFrame:
    """Merge to one row per place and date, re-aggregating only days with multiple rows."""
    counted_df = days.withColumn(
        "n_rows", F.count("*").over(Window.partitionBy("place_id", "date"))
    )
    merged_df = _aggregate_daily_stats(
        counted_df.filter("n_rows > 1").select("place_id", F.inline("slots"))
    )
    return (
        counted_df.filter("n_rows = 1")
        .select(*DAILY_STATS.fieldNames())
        .unionByName(merged_df)
    )


def _daily_stats_table(store: Store) -> LayeredTable:
    table = weekly_table(store, "days", DAILY_STATS, ("place_id", "date"), "date")
    return LayeredTable(table, _merge_daily_stats)


def stream_daily_peak_mean(
    readings: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain daily statistics per place for `read_daily_peak_mean`.

    A correction can lower a peak, so each daily row retains its slot readings for re-aggregation.
    Each batch appends its own daily rows.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        _daily_stats_table(store).add(_aggregate_daily_stats(clamp_negatives(batch_df)))

    return fold_batches(readings, process_batch, folder, every)


def read_daily_peak_mean(
    spark: SparkSession,
    folder: str,
    start_date: date = date.min,
    end_date: date = date.max,
) -> DataFrame:
    """Return `n_readings`, `peak`, `peak_ts` and `mean` for each place and day that has a count.

    The date range is inclusive. Weekly partitions outside it are pruned, and partitions with a
    single layer need no shuffle.
    """
    table = _daily_stats_table(Store(spark, folder)).table
    start_week = start_date.isocalendar()[:2]
    end_week = end_date.isocalendar()[:2]
    weeks = [week for week in table.partitions() if start_week <= week <= end_week]
    multi_layer_weeks = {
        week for week in weeks if len({file.layer for file in table.files([week])}) > 1
    }
    single_layer_df, multi_layer_df = (
        table.read(partitions)
        .filter(f"date BETWEEN DATE '{start_date}' AND DATE '{end_date}'")
        .drop(*WEEK_KEY)
        for partitions in (set(weeks) - multi_layer_weeks, multi_layer_weeks)
    )
    return (
        single_layer_df.union(_merge_daily_stats(multi_layer_df))
        .filter(F.col("n_readings") > 0)
        .drop("slots")
    )


def _deviations_table(store: Store) -> LayeredTable:
    return LayeredTable(weekly_table(store, "deviations", DEVIATIONS), dedup_keep_last)


def stream_baseline_deviation(
    readings: DataFrame, baseline: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Compute deviations of incoming readings from a `baseline_profile` for `read_deviations`.

    The baseline is evaluated for every batch, so pass a materialized table rather than a lazy plan.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        slots_df = get_latest_per_slot(
            clamp_negatives(batch_df).select(*_PLACE_OBSERVATION_COLUMNS.fieldNames())
        )
        joined_df = with_calendar(slots_df, "dow", "slot").join(
            baseline, SLOT_KEY, "left"
        )
        deviations_df = joined_df.withColumn(
            "deviation", F.col("occupancy") - F.col("baseline")
        )
        _deviations_table(store).add(deviations_df)

    return fold_batches(readings, process_batch, folder, every)


def read_deviations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each slot's count, `baseline` and `deviation` (both null if no baseline exists)."""
    deviations_df = _deviations_table(Store(spark, folder)).read()
    return deviations_df.dropna(subset="occupancy").drop("seq", *WEEK_KEY)
