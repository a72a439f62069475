"""Per-slot occupancy forecasts, modelled as typical curve x weekday factor x current level.

A simple mean per weekday and slot is skewed by closed days and spikes, is noisy for short
histories, and lags behind level shifts. Each factor addresses one of these problems.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdgauge.models.curves import (
    OPEN_DAY_OCCUPIED_SHARE,
    occupied_share,
    fit_typical_curves,
    with_typical_occupancy,
)
from crowdgauge.operators.filters import filter_time_range
from crowdgauge.operators.readings import with_calendar
from crowdgauge.sources.folders import materialize
from crowdgauge.sources.releases import publish, read_published

# Half-life of the exponential decay that weights each day in the current level.
HALF_LIFE_DAYS = 14
# Each factor is shrunk towards 1 by a prior with the weight of this many average days.
WEEKDAY_PRIOR_DAYS = 3
LEVEL_PRIOR_DAYS = 1


def _fit_scale_factors(series: DataFrame, curves: DataFrame) -> DataFrame:
    """Fit each place's current `level` and seven `weekday_factors`, relative to its curves."""
    clipped_occupancy = F.expr("least(occupancy, 3 * typical + 10)")
    daily_totals = (
        with_typical_occupancy(series, curves)
        .groupBy("place_id", "date", "dow")
        .agg(
            F.sum(clipped_occupancy).alias("seen"),
            F.sum("typical").alias("expected"),
            occupied_share().alias("occupied"),
        )
        .filter((F.col("occupied") > OPEN_DAY_OCCUPIED_SHARE) & (F.col("expected") > 0))
    )
    place_window = Window.partitionBy("place_id")
    weekday_window = Window.partitionBy("place_id", "dow")
    age_days = F.datediff(F.max("date").over(place_window), "date")
    prior = WEEKDAY_PRIOR_DAYS * F.col("ordinary")
    factor = (F.sum("seen").over(weekday_window) + prior) / (
        F.sum("expected").over(weekday_window) + prior
    )
    level = F.expr(f"""(sum(weight * seen) + {LEVEL_PRIOR_DAYS} * max(ordinary))
            / (sum(weight * expected * factor) + {LEVEL_PRIOR_DAYS} * max(ordinary))""")
    factors = [
        F.expr(f"coalesce(max(IF(dow = {dow}, factor, NULL)), 1)") for dow in range(7)
    ]
    return (
        daily_totals.withColumns(
            {
                "ordinary": F.avg("expected").over(place_window),
                "weight": F.pow(0.5, age_days / HALF_LIFE_DAYS),
            }
        )
        .withColumn("factor", factor)
        .groupBy("place_id")
        .agg(level.alias("level"), F.array(*factors).alias("weekday_factors"))
    )


@dataclass(frozen=True)
class OccupancyForecast:
    """A fitted forecast model. Both tables grow with the number of places and stay distributed."""

    curves: DataFrame
    scales: DataFrame

    @classmethod
    def fit(cls, series: DataFrame) -> OccupancyForecast:
        curves = materialize(fit_typical_curves(series))
        return cls(curves, _fit_scale_factors(series, curves))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> OccupancyForecast:
        return cls(**read_published(spark, folder))

    def save(self, folder: str) -> None:
        publish({"curves": self.curves, "scales": self.scales}, folder)

    def predict(self, slots: DataFrame) -> DataFrame:
        """Add `predicted` to rows of `place_id` and floored `ts`, dropping unknown places."""
        predicted = F.expr("typical * coalesce(level * weekday_factors[dow], 1)")
        joined = with_typical_occupancy(slots, self.curves).join(
            self.scales, "place_id", "left"
        )
        return joined.select(*slots.columns, predicted.alias("predicted"))


def with_naive_forecast(slots: DataFrame, training: DataFrame) -> DataFrame:
    """Add `naive`, the training mean per weekday and slot, falling back to the place mean."""
    join_keys = ["place_id", "dow", "slot"]
    slot_means = (
        with_calendar(training, *join_keys)
        .groupBy(*join_keys)
        .agg(F.avg("occupancy").alias("slot_mean"))
    )
    place_means = training.groupBy("place_id").agg(
        F.avg("occupancy").alias("place_mean")
    )
    return (
        with_calendar(slots, *join_keys)
        .join(slot_means, join_keys, "left")
        .join(place_means, "place_id")
        .select(*slots.columns, F.coalesce("slot_mean", "place_mean").alias("naive"))
    )


def run_holdout_forecast(
    series: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Fit on readings before `cutoff`, save and reload the model, and forecast the holdout set.

    Returns `(place_id, ts, actual, naive, predicted)` for the places that have training data.
    """
    series = materialize(series.select("place_id", "ts", "occupancy"))
    training = filter_time_range(series, end=cutoff)
    holdout = filter_time_range(series, start=cutoff).withColumnRenamed(
        "occupancy", "actual"
    )
    OccupancyForecast.fit(training).save(model_dir)
    model = OccupancyForecast.load(series.sparkSession, model_dir)
    return model.predict(with_naive_forecast(holdout, training))
