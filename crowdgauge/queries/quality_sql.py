"""DuckDB SQL equivalents of the queries in `quality`."""

from crowdgauge.queries.history_sql import FEED_CANDIDATES
from crowdgauge.queries.shared_sql import (
    LATEST_PER_TIMESTAMP,
    FLOORED_TS,
    ISO_WEEK,
    SLOT_SERIES,
    timestamped_lines_sql,
    is_open,
    log_readings_sql,
)

READING_QUALITY = f"""
WITH ids AS (SELECT place_id FROM readings UNION SELECT place_id FROM places),
disputed AS (
    SELECT place_id FROM readings GROUP BY place_id, {FLOORED_TS} HAVING count(DISTINCT occupancy) > 1)
SELECT place_id, place_id IN (SELECT place_id FROM places) AS registered, count(seq) AS n_rows,
       count(DISTINCT {FLOORED_TS}) AS n_slots,
       (SELECT count(*) FROM disputed d WHERE d.place_id = ids.place_id) AS conflicts,
       count(seq) - count(occupancy) AS null_rows, count(*) FILTER (occupancy < 0) AS negative_rows,
       count(*) FILTER (capacity > 0 AND capacity < occupancy) AS over_capacity_rows,
       count(*) FILTER (ts <> {FLOORED_TS}) AS off_grid_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM ids LEFT JOIN readings USING (place_id) GROUP BY ids.place_id
"""

COLLECTION_COVERAGE = f"""
WITH seen AS (
    SELECT DISTINCT place_id, centre_id, {FLOORED_TS} AS ts, 1 AS hit
    FROM readings JOIN places USING (place_id) WHERE occupancy IS NOT NULL),
grid AS (
    SELECT place_id, centre_id, unnest(range(
        min(ts)::DATE::TIMESTAMP, (max(ts)::DATE + 1)::TIMESTAMP, INTERVAL 15 MINUTE)) AS ts
    FROM seen GROUP BY place_id, centre_id)
SELECT place_id, {ISO_WEEK}, count(*) AS expected, count(hit) AS seen,
       count(hit) / count(*) AS coverage
FROM (FROM grid WHERE {is_open("grid")}) LEFT JOIN seen USING (place_id, ts) GROUP BY 1, 2, 3
"""

COLLECTOR_OUTAGES = f"""
WITH delivered AS (
    SELECT DISTINCT centre_id, {FLOORED_TS} AS ts, 1 AS hit
    FROM readings JOIN places USING (place_id)),
grid AS (
    SELECT centre_id, unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts
    FROM delivered GROUP BY centre_id),
due AS (
    SELECT *, count(hit) OVER (PARTITION BY centre_id ORDER BY ts) AS run_no
    FROM (FROM grid WHERE minute(ts) IN (0, 30) AND {is_open("grid")})
    LEFT JOIN delivered USING (centre_id, ts))
SELECT centre_id, min(ts) AS first_missed, max(ts) AS last_missed, count(*) AS n_missed
FROM due WHERE hit IS NULL GROUP BY centre_id, run_no
"""

LATE_ARRIVALS = """
SELECT place_id, count(*) AS n_rows, count(*) FILTER (delay > 0) AS late_rows,
       count(*) FILTER (delay > 3600000000) AS over_hour,
       count(*) FILTER (delay > 86400000000) AS over_day, max(delay) // 1000000 AS max_delay_seconds
FROM (SELECT place_id,
             epoch_us(max(ts) OVER (PARTITION BY place_id ORDER BY seq)) - epoch_us(ts) AS delay
      FROM readings)
GROUP BY place_id
"""

FROZEN_COUNTERS = f"""
SELECT place_id, min(ts) AS first_ts, max(ts) AS last_ts, occupancy, count(*) AS n_readings
FROM (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY ts)
                - row_number() OVER (PARTITION BY place_id, occupancy ORDER BY ts) AS run_no
      FROM {LATEST_PER_TIMESTAMP} WHERE occupancy IS NOT NULL)
WHERE occupancy <> 0 GROUP BY place_id, ts::DATE, occupancy, run_no
HAVING count(*) >= 4 AND max(ts) >= min(ts) + INTERVAL 2 HOUR
"""

COUNTER_BALANCE = f"""
SELECT place_id, ts::DATE AS date, count(*) AS n_readings, count(*) FILTER (gap <> 0) AS mismatches,
       max(abs(gap)) AS max_abs_gap, last(gap ORDER BY ts) AS closing_gap,
       min(ts) FILTER (gap <> 0) AS first_mismatch
FROM (SELECT *, occupancy::BIGINT - entries + exits AS gap FROM {LATEST_PER_TIMESTAMP})
WHERE gap IS NOT NULL GROUP BY 1, 2
"""

LATENESS_LIMIT_LOSSES = f"""
WITH clocked AS (
    SELECT *, {FLOORED_TS} AS slot_start, max(ts) OVER (PARTITION BY place_id ORDER BY seq) AS clock
    FROM readings),
slots AS (
    SELECT place_id, limit_minutes, count(*) AS n, count(*) FILTER (lost) AS n_lost,
           last(lost ORDER BY seq) AS last_lost, bool_and(lost) AS all_lost
    FROM (SELECT *, clock >= slot_start + to_minutes(15 + limit_minutes) AS lost
          FROM clocked, unnest([15, 60, 360, 1440, 10080]) t(limit_minutes))
    GROUP BY place_id, limit_minutes, slot_start)
SELECT place_id, limit_minutes, sum(n)::BIGINT AS n_rows, sum(n_lost)::BIGINT AS lost_rows,
       count(*) FILTER (last_lost) AS changed_slots, count(*) FILTER (all_lost) AS lost_slots
FROM slots GROUP BY place_id, limit_minutes
"""

FEED_AGREEMENT = f"""
WITH winners AS MATERIALIZED (
    FROM {FEED_CANDIDATES} QUALIFY
    row_number() OVER (PARTITION BY place_id, ts, feed ORDER BY file_name DESC, seq DESC) = 1)
SELECT place_id, a.feed AS feed_a, b.feed AS feed_b, count(*) AS n_common,
       count(*) FILTER (a.occupancy <> b.occupancy) AS n_different,
       avg(abs(a.occupancy - b.occupancy)) AS mean_abs_difference,
       avg(a.occupancy - b.occupancy) AS bias
FROM winners a JOIN winners b USING (place_id, ts) WHERE a.trust < b.trust GROUP BY 1, 2, 3
"""

POLLING_CADENCE = f"""
WITH days AS (
    SELECT place_id, ts::DATE AS date,
           if(4 * count(*) FILTER (minute(ts) IN (15, 45)) > count(*), 15, 30) AS cadence_minutes
    FROM (SELECT DISTINCT place_id, {FLOORED_TS} AS ts FROM readings)
    GROUP BY 1, 2 HAVING count(*) >= 8)
SELECT place_id, cadence_minutes, min(date) AS first_date, max(date) AS last_date,
       count(*) AS n_days
FROM (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY date)
                - row_number() OVER (PARTITION BY place_id, cadence_minutes ORDER BY date) AS run_no
      FROM days)
GROUP BY place_id, cadence_minutes, run_no
"""

OBSERVED_OPENING_HOURS = f"""
WITH days AS (
    SELECT centre_id, dow, min(slot) AS first_slot, max(slot) AS last_slot,
           bool_and(in_hours) AS all_in_hours
    FROM (SELECT *, {is_open("r")} AS in_hours FROM (FROM {SLOT_SERIES} JOIN places USING (place_id)) r)
    WHERE occupancy > 0 GROUP BY centre_id, dow, date)
SELECT centre_id, dow, open_slot, close_slot, quantile_cont(first_slot, 0.5) AS usual_first,
       quantile_cont(last_slot, 0.5) AS usual_last, count(*) AS n_days,
       count(*) FILTER (NOT all_in_hours) AS days_outside
FROM days LEFT JOIN opening_hours USING (centre_id, dow) GROUP BY 1, 2, 3, 4
"""

UNREGISTERED_NAMES = f"""
SELECT *, (SELECT min(place_id) FROM places p
           WHERE p.centre_id = n.centre_id AND lower(trim(p.place)) = lower(trim(n.place)))
          AS likely_place_id
FROM (SELECT centre_id, place, count(*) AS n_lines, min(ts) AS first_ts, max(ts) AS last_ts
      FROM {log_readings_sql(timestamped_lines_sql())} ANTI JOIN places USING (centre_id, place) GROUP BY 1, 2) n
"""
