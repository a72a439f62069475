"""DuckDB SQL equivalents of the exact (non-approximate) queries in `usage`."""

from crowdgauge.queries.shared_sql import (
    CLEANED_SERIES,
    LATEST_PER_TIMESTAMP,
    MEAN_OCCUPANCY,
    SLOT_SERIES,
    usable_counts_sql,
)

CAPACITY_HISTORY = f"""
SELECT place_id, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY place_id ORDER BY min(ts)) AS valid_to,
       capacity, count(*) AS n_readings
FROM (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY ts)
                - row_number() OVER (PARTITION BY place_id, capacity ORDER BY ts) AS run_no
      FROM {LATEST_PER_TIMESTAMP} WHERE capacity IS NOT NULL)
GROUP BY place_id, capacity, run_no
"""

CAPACITY_UTILISATION = f"""
SELECT place_id, year, month, count(*) AS n_readings, avg(occupancy / allowed) AS mean_load,
       max(occupancy / allowed) AS peak_load, count(*) FILTER (occupancy >= allowed) AS full_slots
FROM (SELECT *, last_value(capacity IGNORE NULLS) OVER (PARTITION BY place_id ORDER BY ts)
                AS allowed
      FROM {SLOT_SERIES})
WHERE allowed > 0 GROUP BY place_id, year, month
"""

CROWDING_EPISODES = f"""
WITH marked AS (
    SELECT *, capacity > 0 AND occupancy >= capacity AS is_full,
           ts > lag(ts) OVER (PARTITION BY place_id ORDER BY ts) + INTERVAL 30 MINUTE AS after_pause
    FROM {LATEST_PER_TIMESTAMP} WHERE occupancy IS NOT NULL AND capacity IS NOT NULL)
SELECT place_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings,
       max(occupancy) AS peak
FROM (SELECT *, count(*) FILTER (NOT is_full OR after_pause)
                OVER (PARTITION BY place_id ORDER BY ts) AS episode_no FROM marked)
WHERE is_full GROUP BY place_id, episode_no
"""

HOURLY_FLOWS = f"""
WITH steps AS (
    SELECT *, entries - lag(entries, 1, 0) OVER d AS came, exits - lag(exits, 1, 0) OVER d AS went
    FROM {LATEST_PER_TIMESTAMP} WHERE entries >= 0 AND exits >= 0
    WINDOW d AS (PARTITION BY place_id, ts::DATE ORDER BY ts))
SELECT place_id, date_trunc('hour', ts) AS hour_start,
       sum(if(is_reset, entries, came))::BIGINT AS arrivals,
       sum(if(is_reset, exits, went))::BIGINT AS departures, count(*) FILTER (is_reset) AS resets
FROM (SELECT *, came < 0 OR went < 0 AS is_reset FROM steps) GROUP BY 1, 2
"""

DAILY_STAY_TIME = f"""
WITH days AS (
    SELECT place_id, date, sum(occupancy * least(held, 30)) AS person_minutes,
           list(entries ORDER BY ts) FILTER (entries IS NOT NULL) AS totals
    FROM (SELECT *, (epoch_us(lead(ts, 1, ts) OVER (PARTITION BY place_id, date ORDER BY ts))
                     - epoch_us(ts)) / 60000000 AS held FROM {usable_counts_sql(LATEST_PER_TIMESTAMP)})
    GROUP BY place_id, date)
SELECT place_id, date, person_minutes,
       CASE WHEN totals = list_sort(totals) THEN totals[-1] END AS visits,
       CASE WHEN visits > 0 THEN person_minutes / visits END AS mean_stay
FROM days
"""

BEST_TIMES_TO_VISIT = f"""
SELECT place_id, dow, kind, row_number() OVER (
           PARTITION BY place_id, dow, kind ORDER BY people * direction, slot)::INT AS slot_rank,
       slot, people
FROM (SELECT place_id, dow, slot, {MEAN_OCCUPANCY} AS people
      FROM {CLEANED_SERIES} JOIN places USING (place_id) JOIN opening_hours USING (centre_id, dow)
      WHERE slot % 30 = 0 AND slot BETWEEN open_slot AND close_slot - 60 GROUP BY 1, 2, 3),
     (VALUES ('quietest', 1), ('busiest', -1)) t(kind, direction)
QUALIFY slot_rank <= 3
"""

CENTRE_DAILY_PEAKS = f"""
SELECT centre_id, date, sum(occupancy)::BIGINT AS peak_total, ts AS peak_ts,
       count(*) AS places_reporting,
       first(place_id ORDER BY occupancy DESC, place_id) AS top_place_id
FROM {SLOT_SERIES} JOIN places USING (place_id) GROUP BY centre_id, date, ts
QUALIFY row_number() OVER (PARTITION BY centre_id, date ORDER BY sum(occupancy) DESC, ts) = 1
"""

OCCUPANCY_ROLLUP = f"""
SELECT CASE grouping(centre_id, place_id, year)
           WHEN 0 THEN 'place_year' WHEN 1 THEN 'place' WHEN 3 THEN 'centre' ELSE 'all'
       END AS grain,
       centre_id, place_id, year, count(*) AS n_readings, avg(occupancy) AS mean,
       quantile_cont(occupancy, 0.5) AS median, max(occupancy) AS peak
FROM (FROM {CLEANED_SERIES} JOIN places USING (place_id))
GROUP BY ROLLUP (centre_id, place_id, year) HAVING count(*) > 0
"""

PLACE_CORRELATION = f"""
WITH kept AS MATERIALIZED (FROM {CLEANED_SERIES} JOIN places USING (place_id))
SELECT centre_id, a.place_id AS place_a, b.place_id AS place_b, count(*) AS n_common,
       CASE WHEN min(a.occupancy) < max(a.occupancy) AND min(b.occupancy) < max(b.occupancy)
            THEN corr(a.occupancy, b.occupancy) END AS correlation
FROM kept a JOIN kept b USING (centre_id, ts) WHERE a.place_id < b.place_id GROUP BY 1, 2, 3
"""
