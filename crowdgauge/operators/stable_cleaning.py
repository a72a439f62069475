"""Iterative cleaning that runs until convergence, when a pass removes no more readings.

Quartiles change after every pass, and a place can need dozens of passes. Places are independent
and a series has at most 96 rows per place and day, so each place is iterated within a single task.
This takes one shuffle in total, instead of a shuffle and a checkpoint of the full history per pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.operators.cleaning import FENCE_FACTOR
from crowdgauge.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MICROS_PER_DAY = 86_400_000_000


def _grouped_quantile(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, p: float
) -> np.ndarray:
    """Return the interpolated quantile of each sorted group `values[start : start + size]`."""
    position = starts + (sizes - 1) * p
    lower = values[np.floor(position).astype(int)]
    upper = values[np.ceil(position).astype(int)]
    return lower + (upper - lower) * (position % 1)


def _compute_removal_passes(micros: np.ndarray, occupancy: np.ndarray) -> np.ndarray:
    """Return the number of the pass that removes each reading of one place, or 0 if it is kept."""
    weekly_slot = micros % (7 * _MICROS_PER_DAY)
    day_idx = np.unique(micros // _MICROS_PER_DAY, return_inverse=True)[1]
    removed_in = np.zeros(len(occupancy), dtype=np.int32)
    remaining_idx = np.lexsort((occupancy, weekly_slot))
    pass_number = 0
    while len(remaining_idx):
        values = occupancy[remaining_idx]
        starts = np.flatnonzero(np.diff(weekly_slot[remaining_idx], prepend=-1))
        sizes = np.diff(starts, append=len(remaining_idx))
        q1, q3 = (_grouped_quantile(values, starts, sizes, p) for p in (0.25, 0.75))
        keep_mask = values <= np.repeat(q3 + FENCE_FACTOR * q1, sizes)
        keep_mask &= (
            np.bincount(day_idx[remaining_idx], weights=values * keep_mask) > 0
        )[day_idx[remaining_idx]]
        if keep_mask.all():
            break
        pass_number += 1
        removed_in[remaining_idx[~keep_mask]] = pass_number
        remaining_idx = remaining_idx[keep_mask]
    return removed_in


def _mark_removed_readings(place: pa.Table) -> pa.Table:
    micros = place["ts"].cast(pa.int64()).to_numpy()
    removed_in = _compute_removal_passes(
        micros, place["occupancy"].to_numpy().astype(np.float64)
    )
    return place.append_column("removed_in", pa.array(removed_in, mask=removed_in == 0))


def clean_until_stable(series: DataFrame) -> DataFrame:
    """Return every reading with `removed_in`: the 1-based pass that removes it, or null if kept."""
    return (
        series.select("place_id", "ts", "occupancy")
        .groupBy("place_id")
        .applyInArrow(
            _mark_removed_readings,
            "place_id long, ts timestamp_ntz, occupancy int, removed_in int",
        )
    )


def summarize_passes(marked_readings: DataFrame) -> DataFrame:
    """Summarize `clean_until_stable` output per place, after the first pass and after all passes."""
    is_retained = F.col("removed_in").isNull()
    return marked_readings.groupBy("place_id").agg(
        F.count("*").alias("n_before"),
        F.count_if(is_retained | (F.col("removed_in") > 1)).alias("n_after_one"),
        F.count_if(is_retained).alias("n_final"),
        F.sum(F.when(is_retained, F.col("occupancy")).otherwise(0)).alias(
            "total_final"
        ),
        F.coalesce(F.max("removed_in"), F.lit(0)).alias("passes"),
    )
