"""Tests for the models, using brute-force references, holdout data and injected faults."""

import itertools
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crowdgauge.functions.timeparts import timestamp_ntz_literal
from crowdgauge.models import (
    daily_fits,
    forecast,
    full_days,
    neighbours,
    repair,
    rhythms,
)
from crowdgauge.models.unusual_days import score_unusual_days
from crowdgauge.queries import models
from crowdgauge.queries.inputs import read_series
from crowdgauge.queries.shared_sql import SLOT_SERIES
from tests.comparing import assert_matches_sql, run_sql
from tests.rows import at, frame, readings, values

DATA_FIXTURES = ["medium_data", "awkward_data"]


def perturb_from(series, cutoff):
    is_perturbed = F.col("ts") >= timestamp_ntz_literal(cutoff)
    return series.withColumn(
        "occupancy", F.when(is_perturbed, 5000).otherwise(F.col("occupancy"))
    )


def test_holdout_data_does_not_leak_into_forecast(spark, small_data, out):
    series = read_series(spark, small_data)
    cutoff = datetime(2021, 3, 1)
    baseline, perturbed = (
        [row[-1] for row in values(forecast.run_holdout_forecast(df, cutoff, out))]
        for df in (series, perturb_from(series, cutoff))
    )
    assert baseline and perturbed == pytest.approx(baseline)


def test_forecast_covers_slots_unseen_in_training(spark, out):
    rows = [
        (1, at(), 8),
        (2, at(), 0),
        *[(place, at("03:00", days=6), 1) for place in (1, 2, 3)],
    ]
    result = forecast.run_holdout_forecast(readings(spark, rows), at(days=1), out)
    assert values(result, "place_id", "predicted") == [(1, 8), (2, 0)]


def test_full_day_classifier_exceeds_auc_threshold(spark, medium_data):
    result = models.predict_full_days(spark, medium_data)
    sql = f"""SELECT place_id, date, bool_or(occupancy >= capacity) AS is_full
              FROM {SLOT_SERIES} WHERE capacity > 0 GROUP BY 1, 2
              QUALIFY date >= '2021-02-15'
                  AND min(date) OVER (PARTITION BY place_id) < '2021-02-15'"""
    assert_matches_sql(result.drop("probability"), medium_data, sql)
    pdf = result.toArrow().to_pandas()
    positives, negatives = (
        pdf.probability[pdf.is_full == label].to_numpy() for label in (True, False)
    )
    assert pdf.probability.between(0, 1).all()
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 > 0.75


def test_features_do_not_leak_same_day_or_future_data(spark, small_data):
    series = read_series(spark, small_data)
    day = date(2021, 2, 17)
    baseline, perturbed = (
        values(
            full_days.build_day_features(df).where(F.col("date") <= day).drop("is_full")
        )
        for df in (series, perturb_from(series, day))
    )
    assert baseline[-1][1] == day and perturbed == baseline


def test_full_day_classifier_handles_no_positive_training_examples(spark):
    df = readings(spark, [(1, at(days=n), 3, 50) for n in range(5)])
    assert values(
        full_days.predict_full_days(df, at(days=4).date()), "probability"
    ) == [0]


def reference_profiles(data_dir):
    sql = f"SELECT place_id, hour(ts) AS hour, occupancy FROM {SLOT_SERIES}"
    pdf = run_sql(data_dir, sql).to_pandas()
    means = (
        pdf.pivot_table("occupancy", "place_id", "hour")
        .reindex(columns=range(24))
        .fillna(0)
    )
    return means.div(means.sum(axis=1), axis=0).dropna()


def to_profiles_df(spark, profiles):
    rows = [
        (int(place_id), list(map(float, shares)))
        for place_id, shares in profiles.iterrows()
    ]
    return spark.createDataFrame(rows, "place_id long, profile array<double>")


def distances(points, targets):
    return np.stack(
        [np.linalg.norm(points - target, axis=1) for target in targets], axis=1
    )


def assert_valid_clusters(result, profiles, k):
    assignments = result.toArrow().to_pandas().set_index("place_id").sort_index()
    assert list(assignments.index) == list(profiles.index)
    assert list(assignments.cluster_no.drop_duplicates()) == list(range(k))
    centroids = profiles.groupby(assignments.cluster_no).mean()
    centroid_distances = distances(profiles.to_numpy(), centroids.to_numpy())
    for expected in (
        centroid_distances.min(axis=1),
        np.choose(assignments.cluster_no, centroid_distances.T),
    ):
        np.testing.assert_allclose(assignments.distance, expected, atol=1e-9)


def test_cluster_count_is_capped_at_distinct_profile_count(spark):
    profiles = pd.DataFrame(np.eye(24)[[7, 7, 3, 7, 9, 3]])
    assignments_df = rhythms.cluster_profiles(to_profiles_df(spark, profiles))
    assert_valid_clusters(assignments_df, profiles, 3)
    clusters_df = rhythms.summarize_clusters(assignments_df)
    assert values(clusters_df, "cluster_no", "size") == [(0, 3), (1, 2), (2, 1)]


def test_empty_clusters_are_reseeded(spark):
    profiles = pd.DataFrame(np.eye(24)[:4])
    refined_df = rhythms.refine_clusters(
        to_profiles_df(spark, profiles), [profiles.to_numpy()[0]] * 3
    )
    assert_valid_clusters(refined_df, profiles, 3)


def recall(result, profiles, k=5):
    pdf = result.toArrow().to_pandas().sort_values(["place_id", "neighbour_rank"])
    k = min(k, len(profiles) - 1)
    assert list(pdf.neighbour_rank) == list(range(1, k + 1)) * len(profiles)
    assert pdf.equals(pdf.sort_values(["place_id", "distance", "neighbour_id"]))
    assert not pdf.duplicated(["place_id", "neighbour_id"]).any()
    distance_matrix = distances(profiles.to_numpy(), profiles.to_numpy())
    np.fill_diagonal(distance_matrix, np.inf)
    place_idx, neighbour_idx = (
        profiles.index.get_indexer(pdf[name]) for name in ("place_id", "neighbour_id")
    )
    np.testing.assert_allclose(
        pdf.distance, distance_matrix[place_idx, neighbour_idx], atol=1e-12
    )
    return (
        pdf.distance <= np.sort(distance_matrix, axis=1)[place_idx, k - 1] + 1e-12
    ).mean()


def test_neighbour_search_has_full_recall_with_many_cells_and_duplicates(spark):
    rng = np.random.default_rng(0)
    shares = rng.dirichlet(np.ones(24), 4)[rng.integers(4, size=2400)]
    shares += rng.normal(0, 0.01, (2400, 24))
    shares[::3] = shares[0]
    profiles = pd.DataFrame(shares)
    neighbours_df = neighbours.find_similar_places(
        to_profiles_df(spark, profiles), block_size=60
    )
    assert recall(neighbours_df, profiles) == 1


@pytest.mark.parametrize("n_places", [1, 2, 7])
def test_neighbour_search_spans_cells_for_small_inputs(spark, n_places):
    profiles = pd.DataFrame(np.eye(24)[:n_places])
    neighbours_df = neighbours.find_similar_places(to_profiles_df(spark, profiles))
    expected = [[j for j in range(n_places) if j != i][:5] for i in range(n_places)]
    assert [row[2] for row in values(neighbours_df)] == list(itertools.chain(*expected))


def brute_force_min_loss(x, y):
    """Return the minimum L1 loss of a linear fit by checking the line through each pair of points.

    This is sufficient because at least one optimal line passes through two of the points.
    """
    i, j = np.array(list(itertools.combinations(range(len(x)), 2))).T
    slopes = (y[j] - y[i]) / (x[j] - x[i])
    return np.abs(y[i, None] + slopes[:, None] * (x - x[i, None]) - y).sum(axis=1).min()


def assert_least_squares(result):
    fit = result.toArrow().to_pandas(date_as_object=False)
    reconstructed = fit.week_level + fit.weekday_effect + fit.residual
    np.testing.assert_allclose(reconstructed, fit.day_mean, atol=1e-6)
    by_week = fit.groupby(["place_id", fit.date.dt.to_period("W")])
    by_weekday = fit.groupby(["place_id", fit.date.dt.weekday])
    assert (by_week.week_level.nunique() == 1).all()
    assert (by_weekday.weekday_effect.nunique() == 1).all()
    effect_sums = by_weekday.weekday_effect.first().groupby("place_id").sum()
    for deviations in (
        by_week.residual.mean(),
        by_weekday.residual.mean(),
        effect_sums,
    ):
        assert deviations.abs().max() < 1e-5


def test_decomposition_handles_weekdays_with_no_week_in_common(spark):
    days = [
        (1, 0, 5.0),
        (1, 1, 9.0),
        (1, 9, 30.0),
        (1, 10, 20.0),
        (1, 20, 1.0),
        (2, 0, 4.0),
    ]
    rows = [(place_id, at(days=day).date(), mean) for place_id, day, mean in days]
    daily_df = spark.createDataFrame(rows, "place_id long, date date, day_mean double")
    assert_least_squares(daily_fits.decompose_week_weekday(daily_df))


@pytest.fixture
def true_counts():
    """Simulate ten weeks of 60 15-minute slots a day, with small midday and large evening peaks."""
    slots = np.arange(60)
    curve = (
        6
        + 50 * np.exp(-(((slots - 16) / 8) ** 2))
        + 110 * np.exp(-(((slots - 44) / 7) ** 2))
    )
    return np.random.default_rng(0).poisson(curve, (70, 60))


def to_readings_df(spark, counts, entries=None):
    rows = [
        (1, at("07:30", days=day) + timedelta(minutes=15 * slot), int(count), 0)
        + (() if entries is None else (int(entries[day, slot]),))
        for (day, slot), count in np.ndenumerate(counts)
    ]
    return readings(spark, rows)


def test_flags_only_injected_anomalous_days(spark, true_counts):
    true_counts[10] = 0
    true_counts[22] = np.roll(true_counts[22], -9)
    true_counts[37] = true_counts[37] * 1.7
    true_counts[51] = true_counts[51] * 0.5
    # Isolated spikes and a single dropout must not change the verdict for their days.
    true_counts[[5, 51, 60], [30, 2, 44]] = 9999, 9999, 0
    scored_df = score_unusual_days(to_readings_df(spark, true_counts))
    verdicts = [verdict for _, verdict in values(scored_df, "date", "verdict")]
    unusual_days = {
        day: verdict for day, verdict in enumerate(verdicts) if verdict != "usual"
    }
    assert len(verdicts) == 70
    assert unusual_days == {10: "closed", 22: "reshaped", 37: "busier", 51: "quieter"}


@pytest.mark.parametrize("with_entries", [True, False])
def test_repair_has_much_lower_error_than_clamping(spark, true_counts, with_entries):
    counts = true_counts.copy()
    entries = true_counts.cumsum(axis=1)
    fault_labels = np.full(counts.shape, "none", dtype=object)
    for day, slot in ((3, 15), (16, 42), (30, 47), (44, 20)):
        counts[day, slot:] -= counts[day, slot]
        entries[day, slot:] -= entries[day, slot]
        fault_labels[day, slot:] = "reset"
    for day, slot in ((8, 30), (23, 5), (50, 44)):
        counts[day, slot : slot + 16] = counts[day, slot]
        entries[day, slot : slot + 16] = entries[day, slot]
        fault_labels[day, slot + 1 : slot + 16] = "frozen"

    df = to_readings_df(spark, counts, entries if with_entries else None)
    result = repair.repair_counter_resets(df, frame(spark, "places", []))
    repaired = result.toArrow().to_pandas().sort_values("ts")
    assert list(repaired.repair) == list(fault_labels.ravel())
    error = np.abs(repaired.estimate.to_numpy().reshape(counts.shape) - true_counts)
    clamping_error = np.abs(counts.clip(0) - true_counts)
    assert not error[fault_labels == "none"].any()
    for fault in ("reset", "frozen"):
        assert (
            error[fault_labels == fault].mean()
            < 0.35 * clamping_error[fault_labels == fault].mean()
        )


def test_isolated_small_negative_count_is_clamped_not_treated_as_reset(
    spark, true_counts
):
    true_counts[5, 58] = -1
    df = to_readings_df(spark, true_counts)
    result = repair.repair_counter_resets(df, frame(spark, "places", []))
    changed_df = result.where("repair != 'none' OR estimate != counted")
    assert values(changed_df, "counted", "estimate", "repair") == [(-1, 0, "clamped")]
