"""Compare sketch-based estimates with exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdgauge.functions.timeparts import from_epoch_minutes
from crowdgauge.jobs.statistics import update_ceilings
from crowdgauge.operators import sketches
from crowdgauge.queries.shared_sql import usable_counts_sql
from tests.rows import at, with_seq, values, write_tables

DATA_FIXTURES = ["medium_data", "awkward_data"]


def assert_near_quantile(estimate, samples, p, rank_error):
    samples = np.asarray(samples)
    assert samples.min() <= estimate <= samples.max()
    assert (samples < estimate).sum() <= (p + rank_error) * len(samples) + 1
    assert (samples > estimate).sum() <= (1 - p + rank_error) * len(samples) + 1


@pytest.fixture
def many_readings(spark):
    """Return readings whose count and slot cardinality far exceeds the capacity of any sketch."""
    return spark.range(400_000).select(
        (F.col("id") % 100).alias("place_id"),
        from_epoch_minutes(F.floor(F.col("id") / 100) * 15).alias("ts"),
        F.col("id").cast("int").alias("occupancy"),
    )


def test_saturated_quantile_sketches_stay_small_and_accurate(many_readings):
    summaries = sketches.weekly_summaries(
        many_readings.withColumn("place_id", F.lit(1))
    )
    assert summaries.select(F.max(F.length("sketch"))).first()[0] < 100_000
    estimates = sketches.estimate_ceiling_from_summaries(summaries).first()
    assert_near_quantile(estimates.median, np.arange(400_000), 0.5, 0.002)
    assert_near_quantile(estimates.ceiling, np.arange(400_000), 0.992, 0.002)


def test_distinct_counts_ignore_duplicates_and_row_order(many_readings):
    duplicated_df = many_readings.union(
        many_readings.filter("occupancy % 3 = 0")
    ).repartition(5)
    original_counts, counts_with_duplicates = (
        values(sketches.approx_active_places(df), "span", "n_places", "n_slots")
        for df in (many_readings, duplicated_df)
    )
    assert original_counts == counts_with_duplicates
    assert original_counts[-1] == ("all", 100, pytest.approx(400_000, rel=0.05))


def test_late_reading_updates_ceilings_incrementally(spark, tmp_path, out):
    rows = with_seq([(1, at(), 90), (1, at(weeks=1), 1), (2, at(), 5), (1, at(), 2)])
    update_ceilings(spark, write_tables(tmp_path / "earlier", readings=rows[:-1]), out)
    ceilings = update_ceilings(
        spark, write_tables(tmp_path / "late", readings=rows[-1:]), out
    )
    assert values(ceilings) == [(1, 3, 2, 2, 90), (2, 1, 1, 5, 5)]


def test_overlapping_batches_are_deduplicated(spark, tmp_path, out):
    for batch_id, seqs in enumerate([(2, 4, 6), (1, 3, 5), (5, 6, 7), (0, 2, 7)]):
        rows = [(seq, 1, at(), 9) for seq in seqs]
        ceilings = update_ceilings(
            spark, write_tables(tmp_path / str(batch_id), readings=rows), out
        )
    assert values(ceilings, "n_rows") == [8]
