"""Jobs that publish tables derived from the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.operators import gaps, sketches, stable_cleaning
from crowdgauge.operators.merging import refresh_tail, union_weeks
from crowdgauge.operators.readings import get_latest_per_slot, build_slot_series
from crowdgauge.plans.statistics import build_statistics_tables
from crowdgauge.schemas import BIGINT, PLACE_KEY, WEEK_KEY, columns
from crowdgauge.sources.commits import Store
from crowdgauge.sources.folders import materialize
from crowdgauge.sources.releases import publish_table
from crowdgauge.sources.store import PartitionedTable
from crowdgauge.sources.tables import read_table, read_tables


def rebuild_statistics(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Merge re-ingested weeks into the history, clean it, and publish the statistics tables.

    All tables are computed in one pass and published atomically; if the run fails, the previous
    release stays current. Returns each written table's row count and the sum of its means.
    """
    feeds = read_tables(spark, input_dir, "readings", "fresh_readings")
    history = refresh_tail(*[get_latest_per_slot(feed).drop("seq") for feed in feeds])
    table_metrics = [
        table.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.zeroifnull(F.sum("people")).alias("people_total"),
        )
        for name, table in build_statistics_tables(history).publish(output_dir).items()
    ]
    return union_weeks(*table_metrics)


def fill_series(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Publish a gap-filled series per place, and return how much of each day was filled."""
    readings, places, hours = read_tables(
        spark, input_dir, "readings", "places", "opening_hours"
    )
    filled = gaps.fill_gaps(build_slot_series(readings), places, hours, scope="series")
    return gaps.summarize_fill(publish_table(filled, output_dir, "filled_series"))


def clean_until_stable(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish the readings retained by iterative cleaning, and return a summary per place."""
    series = build_slot_series(read_table(spark, input_dir, "readings"))
    flagged = materialize(stable_cleaning.clean_until_stable(series))
    retained = flagged.filter(F.col("removed_in").isNull()).drop("removed_in")
    publish_table(retained, output_dir, "stable_readings")
    return stable_cleaning.summarize_passes(flagged)


def update_ceilings(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Add new readings to a quantile sketch per place and week, and return all ceilings.

    Each `seq` is added exactly once, even if inputs overlap or arrive out of order. If the input
    has only been appended to, only rows above the `seq` high-water mark are read.
    """
    readings = read_table(spark, input_dir, "readings")
    store = Store(spark, output_dir)
    processed_seqs = PartitionedTable(store, "added", columns(seq=BIGINT), ("seq",), {})
    new_rows = processed_seqs.unseen(
        _filter_above_high_water_mark(readings, store.notes.get("mark"))
    )
    summaries = materialize(sketches.weekly_summaries(new_rows))
    schema = summaries.drop(*WEEK_KEY).schema
    partition_cols = {name: F.col(name) for name in WEEK_KEY}
    table = PartitionedTable(
        store, "weekly_summaries", schema, PLACE_KEY, partition_cols
    )

    def merge_new_summaries(existing: DataFrame) -> DataFrame:
        return sketches.merge_summaries(existing.unionByName(summaries))

    n_rows, max_seq = new_rows.select(F.count("*"), F.max("seq")).first()
    if n_rows:
        with store.change():
            table.rewrite(table.partitions_of(summaries), merge_new_summaries)
            processed_seqs.append(new_rows)
            mark = store.notes.setdefault("mark", {"seq": max_seq, "n_rows": 0})
            mark.update(seq=max(mark["seq"], max_seq), n_rows=mark["n_rows"] + n_rows)
    return sketches.estimate_ceiling_from_summaries(table.read())


def _filter_above_high_water_mark(readings: DataFrame, mark: dict | None) -> DataFrame:
    """Return rows above the high-water mark if the rest are already processed, else all rows.

    The rest are assumed to be processed if they include the mark's `seq` and match its row count,
    which can be checked from the Parquet footers.
    """
    if mark is None or readings.filter(F.col("seq") == mark["seq"]).isEmpty():
        return readings
    above_mark = readings.filter(F.col("seq") > mark["seq"])
    return (
        above_mark
        if readings.count() - above_mark.count() == mark["n_rows"]
        else readings
    )
