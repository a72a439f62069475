"""DuckDB SQL equivalents of the final `streams` results, computed over the feed in one batch."""

from crowdgauge.queries.ingest_sql import COLLECT_SNAPSHOTS
from crowdgauge.queries.shared_sql import (
    ACCEPTED_RECORDS,
    FLOORED_TS,
    MEAN_OCCUPANCY,
    SLOT_SERIES,
    cleaned_sql,
    usable_counts_sql,
    latest,
    series,
)

STREAM_COLLECT_SNAPSHOTS = COLLECT_SNAPSHOTS

STREAM_COLLECTOR_SESSIONS = """
WITH polls AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY centre_id ORDER BY ts) + INTERVAL 40 MINUTE AS opens
    FROM (SELECT DISTINCT seq, centre_id, ts FROM snapshots))
SELECT centre_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS polls
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY centre_id ORDER BY ts) AS session_no
      FROM polls)
GROUP BY centre_id, session_no
"""

STREAM_SLOT_LATEST = f"""
SELECT place_id, {FLOORED_TS} AS slot_start, seq, occupancy, capacity, entries, exits,
       count(*) OVER w AS arrivals
FROM readings WINDOW w AS (PARTITION BY place_id, {FLOORED_TS}) QUALIFY seq = max(seq) OVER w
"""

STREAM_LIVE_BOARD = f"""
SELECT place_id, centre_id, place, ts, occupancy, capacity,
       CASE WHEN capacity > 0 THEN occupancy / capacity END AS utilisation
FROM {usable_counts_sql("readings")} LEFT JOIN places USING (place_id)
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY ts DESC, seq DESC) = 1
"""

STREAM_DAILY_PEAK_MEAN = f"""
SELECT place_id, date, count(*) AS n_readings, max(occupancy) AS peak,
       first(ts ORDER BY occupancy DESC, ts) AS peak_ts, {MEAN_OCCUPANCY} AS mean
FROM {SLOT_SERIES} GROUP BY place_id, date
"""

STREAM_BASELINE_DEVIATION = f"""
SELECT place_id, ts, occupancy, baseline, occupancy - baseline AS deviation
FROM {usable_counts_sql(latest("fresh_readings"), "ts >= DATE '2021-03-08'")}
LEFT JOIN (SELECT place_id, dow, slot, {MEAN_OCCUPANCY} AS baseline
           FROM {cleaned_sql(series("ts >= DATE '2020-12-14' AND ts < DATE '2021-03-08'"))}
           GROUP BY place_id, dow, slot) USING (place_id, dow, slot)
"""

_MERGED_READINGS = f"""(
    FROM {latest("fresh_readings")}
    UNION ALL FROM {latest()} ANTI JOIN {latest("fresh_readings")} USING (place_id, ts))"""

STREAM_REFRESH_REPORTS = f"""
SELECT place_id, dow, slot, {MEAN_OCCUPANCY} AS people, count(*) AS n_readings
FROM {cleaned_sql(usable_counts_sql(_MERGED_READINGS))} WHERE slot % 30 = 0 GROUP BY place_id, dow, slot
"""

STREAM_SNAPSHOTS_TO_PAGES = f"""
WITH winners AS (
    FROM (SELECT place_id, {FLOORED_TS} AS ts, occupancy, seq, false AS streamed FROM readings
          UNION ALL SELECT place_id, ts, occupancy, seq, true FROM {ACCEPTED_RECORDS})
    QUALIFY row_number() OVER (PARTITION BY place_id, ts ORDER BY streamed DESC, seq DESC) = 1),
uncleaned AS {usable_counts_sql("winners")},
kept AS {cleaned_sql("uncleaned")}
SELECT place_id, 'ceiling' AS report, 'all' AS label, quantile_cont(occupancy, 0.992) AS people
FROM uncleaned GROUP BY place_id
UNION ALL
SELECT place_id, 'peak', date::VARCHAR, max(occupancy) FROM kept GROUP BY place_id, date
UNION ALL
SELECT place_id, 'daily', date::VARCHAR, {MEAN_OCCUPANCY} FROM kept GROUP BY place_id, date
UNION ALL
SELECT place_id, 'monthly', strftime(ts, '%Y-%m') AS label, {MEAN_OCCUPANCY}
FROM kept GROUP BY place_id, label
UNION ALL
SELECT place_id, 'season', year || '-' || season, {MEAN_OCCUPANCY} FROM kept GROUP BY place_id, year, season
"""
