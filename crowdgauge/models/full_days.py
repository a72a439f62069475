"""Logistic regression for the probability that a place reaches capacity on a given day."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.operators.readings import with_calendar
from crowdgauge.sources.folders import materialize

# Loads are clipped here: higher values are spikes, not real crowds, and add no predictive signal.
MAX_LOAD = 1.2
# Priors for the rolling means, each weighted as one day. They also cover days with no history.
FEATURE_PRIORS = {"full": 0.2, "load": 0.6}
# Rolling window sizes in preceding dates, per place ("day") or per place and weekday ("weekday").
LOOKBACK_WINDOWS = {"day": (1, 7, 56), "weekday": (2, 12)}

_KEY_AND_LABEL_COLUMNS = ("place_id", "date", "is_full")


def build_day_features(series: DataFrame) -> DataFrame:
    """Return the `is_full` label and features for each place and date with a capacity.

    Rolling features use earlier dates only.
    """
    days = (
        with_calendar(series.filter("capacity > 0"), "date", "dow")
        .groupBy("place_id", "date", "dow")
        .agg(F.expr(f"least(max(occupancy / capacity), {MAX_LOAD})").alias("load"))
        .withColumns({"is_full": F.expr("load >= 1"), "full": F.expr("int(load >= 1)")})
    )
    windows = {
        "day": Window.partitionBy("place_id").orderBy("date"),
        "weekday": Window.partitionBy("place_id", "dow").orderBy("date"),
    }
    features = [F.expr("int(dow = 5) AS saturday"), F.expr("int(dow = 6) AS sunday")]
    for window_name, window_sizes in LOOKBACK_WINDOWS.items():
        for window_size in window_sizes:
            lookback = windows[window_name].rowsBetween(-window_size, -1)
            n_preceding = F.count("*").over(lookback)
            for name, prior in FEATURE_PRIORS.items():
                mean = (F.zeroifnull(F.sum(name).over(lookback)) + prior) / (
                    n_preceding + 1
                )
                features.append(mean.alias(f"{name}_{window_name}_{window_size}"))
    return days.select(*_KEY_AND_LABEL_COLUMNS, *features)


def predict_full_days(series: DataFrame, cutoff: date) -> DataFrame:
    """Train on dates before `cutoff` and predict the `probability` of being full for the rest.

    Only places with training data are scored.
    """
    days = materialize(build_day_features(series))
    is_training = F.col("date") < F.lit(cutoff)
    training = days.filter(is_training).withColumn(
        "label", F.col("is_full").cast("double")
    )
    holdout = days.filter(~is_training).join(training, "place_id", "left_semi")
    if training.isEmpty():
        return holdout.select(
            *_KEY_AND_LABEL_COLUMNS, F.lit(FEATURE_PRIORS["full"]).alias("probability")
        )

    feature_cols = [name for name in days.columns if name not in _KEY_AND_LABEL_COLUMNS]
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(regParam=0.01, tol=1e-4),
    ]
    scored = Pipeline(stages=stages).fit(training).transform(holdout)
    return scored.select(
        *_KEY_AND_LABEL_COLUMNS,
        vector_to_array(F.col("probability"))[1].alias("probability"),
    )
