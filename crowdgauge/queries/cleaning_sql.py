"""DuckDB SQL reference implementations of the `cleaning` queries."""

from crowdgauge.queries.shared_sql import (
    CLEANED_SERIES,
    SLOT_SERIES,
    is_open,
    with_quartiles_sql,
)

CLEAN_READINGS = f"SELECT place_id, ts, occupancy FROM {CLEANED_SERIES}"

SLOT_QUARTILES = f"""
SELECT place_id, dow, slot, count(*) AS n_readings, quantile_cont(occupancy, 0.25) AS q1,
       quantile_cont(occupancy, 0.75) AS q3, q1 - 1.5 * q1 AS low, q3 + 1.5 * q1 AS high
FROM {SLOT_SERIES} GROUP BY place_id, dow, slot
"""

OUTLIER_READINGS = f"""
SELECT place_id, ts, occupancy, q1, q3, occupancy > q3 + 1.5 * q1 AS by_default,
       occupancy NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS by_iqr
FROM {with_quartiles_sql(SLOT_SERIES)} WHERE by_default OR by_iqr
"""

CLOSED_DAYS = f"""
WITH days AS (
    SELECT place_id, centre_id, date, max(occupancy) FILTER (kept) AS peak,
           count(*) FILTER (kept) AS zero_readings, count(*) FILTER (NOT kept) AS outliers
    FROM (SELECT *, occupancy <= q3 + 1.5 * q1 AS kept FROM {with_quartiles_sql(SLOT_SERIES)})
    LEFT JOIN places USING (place_id) GROUP BY place_id, centre_id, date)
SELECT place_id, date, zero_readings, outliers,
       CASE WHEN centre_id IS NOT NULL THEN NOT EXISTS (
           SELECT 1 FROM days o WHERE o.centre_id = d.centre_id AND o.date = d.date AND o.peak > 0)
       END AS whole_centre
FROM days d WHERE peak = 0
"""

OPENING_HOURS_READINGS = f"""
SELECT place_id, ts, dow, slot, occupancy
FROM (FROM {SLOT_SERIES} JOIN places USING (place_id)) r WHERE {is_open("r")}
"""


def _filled_grid_sql(partition_key: str) -> str:
    """Return SQL for the gap-filled grid within opening hours, filled separately per `partition_key`."""
    return f"""(
WITH known AS MATERIALIZED (
    SELECT place_id, centre_id, {partition_key} AS part, ts, occupancy
    FROM {SLOT_SERIES} JOIN places USING (place_id)),
grid AS (
    FROM (SELECT centre_id, part,
                 unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts
          FROM known GROUP BY centre_id, part)
    JOIN (SELECT DISTINCT centre_id, part, place_id FROM known) USING (centre_id, part)),
bracketed AS MATERIALIZED (
    SELECT g.*, last_value(k.ts IGNORE NULLS) OVER up AS t0,
           last_value(k.ts IGNORE NULLS) OVER down AS t1,
           last_value(k.occupancy IGNORE NULLS) OVER up AS v0,
           last_value(k.occupancy IGNORE NULLS) OVER down AS v1
    FROM grid g LEFT JOIN known k ON k.place_id = g.place_id AND k.ts = g.ts
    WINDOW up AS (PARTITION BY g.place_id, g.part ORDER BY g.ts),
           down AS (PARTITION BY g.place_id, g.part ORDER BY g.ts DESC))
SELECT place_id, ts,
       CASE WHEN t0 IS NULL THEN v1 WHEN t1 IS NULL OR t0 = ts THEN v0
            ELSE round_even(v0 + (v1 - v0) * epoch(ts - t0) / epoch(t1 - t0), 0)
       END::INT AS occupancy,
       CASE WHEN t0 = ts THEN 'observed' WHEN t0 IS NULL THEN 'backward'
            WHEN t1 IS NULL THEN 'forward' ELSE 'linear' END AS fill
FROM bracketed WHERE {is_open("bracketed")})"""


FILL_GAPS = f"SELECT * FROM {_filled_grid_sql('date')}"

FILL_GAPS_ACROSS_DAYS = f"""
SELECT place_id, ts::DATE AS date, count(*) AS n_slots,
       count(*) FILTER (fill <> 'observed') AS n_filled, sum(occupancy)::BIGINT AS total
FROM {_filled_grid_sql("centre_id")} GROUP BY 1, 2
"""

SLICE_READINGS = f"""
SELECT place_id, centre_id, place, ts, occupancy FROM {SLOT_SERIES} JOIN places USING (place_id)
WHERE place IN ('Gym', 'Pool') AND dow = 2 AND year IN (2019, 2021) AND period = 'afternoon'
  AND ts >= TIMESTAMP '2018-10-01' AND ts < TIMESTAMP '2021-03-10 18:00:00'
"""

PLACES_WIDE = f"""
SELECT centre_id, ts, max(occupancy) FILTER (place = 'Gym') AS gym,
       max(occupancy) FILTER (place = 'Pool') AS pool,
       max(occupancy) FILTER (place = 'Spin Room') AS spin_room,
       max(occupancy) FILTER (place = 'Hall') AS hall
FROM {SLOT_SERIES} JOIN places USING (place_id) WHERE place IN ('Gym', 'Pool', 'Spin Room', 'Hall')
GROUP BY centre_id, ts
"""
