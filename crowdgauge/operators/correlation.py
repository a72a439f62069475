"""Pairwise occupancy correlation between the places of a centre.

To avoid a self-join, each task pivots one time bucket of a centre's readings into a time-by-place
matrix and computes the sums for all pairs with a few matrix products. Centres with many places are
split into tiles to bound the matrix size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.functions.rounding import WIDE_INTEGER
from crowdgauge.functions.timeparts import MINUTES_PER_DAY, to_epoch_minutes
from crowdgauge.operators.readings import hint_shuffle_join
from crowdgauge.session import register_pickle_by_value

register_pickle_by_value(__name__)

PLACES_PER_TILE = 64
TIME_BUCKET_DAYS = 182

_SUM_COLUMNS = ("a", "b", "aa", "bb", "ab")
_GROUP_KEYS = ("centre_id", "low_tile", "high_tile", "stretch")


def _compute_pair_sums(rows: pa.Table) -> pa.Table:
    """Compute exact sums over shared timestamps for each place pair assigned to this group."""
    place_ids, first_row, place_idx = np.unique(
        rows["place_id"], return_index=True, return_inverse=True
    )
    times, time_idx = np.unique(rows["minute"], return_inverse=True)
    # Split counts into 16-bit halves so that their sums of products are exact in a double.
    present, high, low = np.zeros((3, len(times), len(place_ids)))
    present[time_idx, place_idx] = 1
    high[time_idx, place_idx], low[time_idx, place_idx] = np.divmod(
        rows["occupancy"].to_numpy(), 1 << 16
    )

    n_common = present.T @ present
    tile = rows["tile"].to_numpy()[first_row]
    is_single_tile = rows["low_tile"][0] == rows["high_tile"][0]
    pair_mask = is_single_tile | (tile[:, None] != tile)
    a, b = np.nonzero(np.triu((n_common > 0) & pair_mask, 1))

    def sum_products(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Sum the products per pair. Operands are base-2**16 digits, least significant first."""
        return sum(
            (x.T @ y)[a, b].astype(np.int64).astype(object) << 16 * (i + j)
            for i, x in enumerate(left)
            for j, y in enumerate(right)
        )

    one = [present]
    value = [low, high]
    square = [low * low, 2 * low * high, high * high]
    factors = ((value, one), (one, value), (square, one), (one, square), (value, value))
    sums = [sum_products(left, right) for left, right in factors]
    return pa.table(
        {
            "centre_id": pa.repeat(rows["centre_id"][0], len(a)),
            "place_a": place_ids[a],
            "place_b": place_ids[b],
            "n_common": n_common[a, b].astype(np.int64),
            **{
                name: pa.array(map(int, s), pa.decimal128(38, 0))
                for name, s in zip(_SUM_COLUMNS, sums)
            },
        }
    )


def _explode_tile_pairs(places: DataFrame, tile_places: int) -> DataFrame:
    """Assign each place to a tile and emit one row per pairing with a tile of the same centre."""
    tile_counts = places.groupBy("centre_id").agg(
        F.ceil(F.count("*") / tile_places).alias("n_tiles")
    )
    return (
        places.join(tile_counts, "centre_id")
        .withColumn("tile", F.pmod(F.xxhash64("place_id"), F.col("n_tiles")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        .select(
            "place_id",
            "centre_id",
            "tile",
            F.least("tile", "other").alias("low_tile"),
            F.greatest("tile", "other").alias("high_tile"),
        )
    )


def place_correlation(
    series: DataFrame, places: DataFrame, tile_places: int = PLACES_PER_TILE
) -> DataFrame:
    """Compute the Pearson `correlation` for each pair of places in a centre.

    Each pair uses its `n_common` shared timestamps. The result is null if either place is constant
    over those timestamps; integer sums make that check exact.
    """
    pair_keys = ["centre_id", "place_a", "place_b"]
    schema = [f"{name} long" for name in (*pair_keys, "n_common")]
    schema += [f"{name} {WIDE_INTEGER}" for name in _SUM_COLUMNS]
    pair_sums = (
        series.select(
            "place_id", to_epoch_minutes(F.col("ts")).alias("minute"), "occupancy"
        )
        .join(hint_shuffle_join(_explode_tile_pairs(places, tile_places)), "place_id")
        .withColumn(
            "stretch", F.floor(F.col("minute") / (TIME_BUCKET_DAYS * MINUTES_PER_DAY))
        )
        .groupBy(*_GROUP_KEYS)
        .applyInArrow(_compute_pair_sums, ", ".join(schema))
        .groupBy(*pair_keys)
        .agg(*[F.sum(name).alias(name) for name in ("n_common", *_SUM_COLUMNS)])
    )
    n, a, b, aa, bb, ab = map(F.col, ("n_common", *_SUM_COLUMNS))
    covariance, variance_a, variance_b = (
        moment.cast("double")
        for moment in (n * ab - a * b, n * aa - a * a, n * bb - b * b)
    )
    correlation = F.try_divide(covariance, F.sqrt(variance_a * variance_b))
    return pair_sums.select(*pair_keys, "n_common", correlation.alias("correlation"))
