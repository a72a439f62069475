"""Approximate quantiles and distinct counts from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.functions.labels import zero_pad
from crowdgauge.operators.charts import CEILING_QUANTILE
from crowdgauge.operators.readings import (
    floor_time,
    filter_usable_counts,
    with_calendar,
)
from crowdgauge.schemas import WEEK_KEY

# A KLL sketch of this size has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096
# A theta sketch of 2**15 entries is exact up to that cardinality, with about 0.6% error above it.
DISTINCT_SKETCH_BITS = 15


def approx_slot_quartiles(series: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate `q1` and `q3` per place, weekday and slot, within a relative `rank_error`."""
    quartiles = F.percentile_approx("occupancy", [0.25, 0.75], round(1 / rank_error))
    return (
        with_calendar(series, "dow", "slot")
        .repartition("place_id", "dow", "slot")
        .groupBy("place_id", "dow", "slot")
        .agg(
            F.count("*").alias("n_readings"),
            quartiles[0].cast("double").alias("q1"),
            quartiles[1].cast("double").alias("q3"),
        )
    )


def weekly_summaries(readings: DataFrame) -> DataFrame:
    """Compute `n_rows` and a mergeable quantile `sketch` of raw counts per place and ISO week."""
    sketch = F.kll_sketch_agg_bigint(
        F.col("occupancy").cast("long"), QUANTILE_SKETCH_SIZE
    )
    return (
        with_calendar(filter_usable_counts(readings), *WEEK_KEY)
        .groupBy("place_id", *WEEK_KEY)
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the `weekly_summaries` of disjoint inputs into one summary per place and week."""
    return summaries.groupBy("place_id", *WEEK_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )


def estimate_ceiling_from_summaries(
    summaries: DataFrame, quantile: float = CEILING_QUANTILE
) -> DataFrame:
    """Estimate each place's `median` and `ceiling` using only its `weekly_summaries`."""
    quantile_exprs = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        .cast("double")
        .alias(name)
        for name, rank in (("median", 0.5), ("ceiling", quantile))
    ]
    return (
        summaries.groupBy("place_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_weeks"),
            F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select("place_id", "n_rows", "n_weeks", *quantile_exprs)
    )


def approx_active_places(readings: DataFrame) -> DataFrame:
    """Count rows with non-null occupancy and estimate their distinct places and slots.

    `span` is a month, a year or 'all'. Sketches are built once per month and then rolled up.
    """
    distinct_keys = {
        "n_places": F.col("place_id"),
        "n_slots": F.xxhash64("place_id", "ts"),
    }
    monthly_sketches = (
        with_calendar(floor_time(readings.dropna(subset="occupancy")), "year", "month")
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.theta_sketch_agg(key, DISTINCT_SKETCH_BITS).alias(name)
                for name, key in distinct_keys.items()
            ],
        )
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, DISTINCT_SKETCH_BITS)).alias(
            name
        )
        for name in distinct_keys
    ]
    year_label = F.lpad(F.col("year").cast("string"), 4, "0")
    month_label = F.concat(year_label, F.lit("-"), zero_pad(F.col("month")))
    return (
        monthly_sketches.rollup("year", "month")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
        .select(
            F.coalesce(month_label, year_label, F.lit("all")).alias("span"),
            "n_rows",
            *distinct_keys,
        )
    )
