"""DuckDB SQL equivalents of the queries in `ingest`."""

from crowdgauge.queries.shared_sql import (
    ACCEPTED_RECORDS,
    CLAMPED_OCCUPANCY,
    DOW,
    FLOORED_TS,
    ISO_WEEK,
    LOG_LINES,
    LOG_READINGS,
    MEAN_OCCUPANCY,
    PERIOD,
    SNAPSHOT_RECORDS,
    SLOT,
    DEDUPLICATED_SNAPSHOTS,
    TIME_PATTERN,
    WEEKDAY_LIST,
    cleaned_sql,
    usable_counts_sql,
    timestamped_lines_sql,
    is_open,
    log_readings_sql,
)

SLOT_CALENDAR = f"""
SELECT centre_id, ts, dow, {SLOT} AS slot
FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '2022-01-01', INTERVAL 15 MINUTE) t(ts)
JOIN opening_hours ON dow = {DOW} AND {SLOT} BETWEEN open_slot AND close_slot
"""

DECODE_SNAPSHOTS = f"""
SELECT *, area_code IS NOT NULL
          AND row_number() OVER (PARTITION BY seq, area_code ORDER BY record_no) = 1 AS is_first
FROM {SNAPSHOT_RECORDS}
"""

SNAPSHOT_AUDIT = f"""
WITH codes AS (
    SELECT DISTINCT seq, centre_id, area_code FROM {SNAPSHOT_RECORDS} WHERE area_code IS NOT NULL),
polls AS (
    SELECT * REPLACE ({FLOORED_TS} AS ts), records IS NOT NULL AS readable FROM {DEDUPLICATED_SNAPSHOTS}),
missing AS (
    SELECT seq, count(*) AS n_missing
    FROM polls JOIN places USING (centre_id) ANTI JOIN codes USING (seq, area_code) GROUP BY seq),
strangers AS (
    SELECT seq, count(*) AS n_unknown
    FROM codes ANTI JOIN places USING (centre_id, area_code) GROUP BY seq)
SELECT seq, centre_id, deliveries,
       CASE WHEN NOT readable THEN 'unreadable' WHEN n_missing > 0 THEN 'incomplete'
            WHEN NOT {is_open("polls")} THEN 'closed' ELSE 'accepted' END AS status,
       CASE WHEN readable THEN coalesce(n_missing, 0) END::INT AS missing_places,
       CASE WHEN readable THEN coalesce(n_unknown, 0) END::INT AS unknown_codes
FROM polls LEFT JOIN missing USING (seq) LEFT JOIN strangers USING (seq)
"""

COLLECT_SNAPSHOTS = f"""
SELECT seq, centre_id, place_id, ts, occupancy, capacity, entries, exits, {ISO_WEEK} FROM {ACCEPTED_RECORDS}
"""

_LOGGED_COUNTERS = """array_to_string(list_transform(
    [occupancy, capacity, entries, exits],
    lambda n: CASE WHEN abs(n::BIGINT) < 1e9 THEN n::VARCHAR ELSE 'None' END), ', ')"""

WRITE_WEEKLY_LOGS = rf"""
SELECT centre_id, strftime(ts, 'counts_%G_week_%V.csv') AS file_name,
       row_number() OVER (PARTITION BY centre_id, strftime(ts, '%G%V') ORDER BY seq) AS line_no,
       lower(strftime(ts, '%A,%H:%M,')) || '"{{' || string_agg(
           chr(39) || regexp_replace(place, '[''"\\\r\n]|^$', '_', 'g') || chr(39)
           || ': (' || {_LOGGED_COUNTERS} || ')', ', ' ORDER BY place_id) || '}}"' AS line_text
FROM {ACCEPTED_RECORDS} GROUP BY seq, centre_id, ts
"""

APPEND_WEEKLY_LOGS = rf"""
SELECT centre_id, file_name,
       row_number() OVER (PARTITION BY centre_id, file_name ORDER BY is_new, line_no) AS line_no,
       replace(regexp_replace(line_text, '\r$', ''), chr(10), '\') AS line_text
FROM (SELECT *, false AS is_new FROM weekly_logs
      UNION ALL BY NAME SELECT *, true AS is_new FROM ({WRITE_WEEKLY_LOGS}))
"""

IMPORT_WEEKLY_LOGS = f"""
SELECT centre_id, place, ts, {CLAMPED_OCCUPANCY} AS occupancy, capacity, entries, exits,
       file_year AS iso_year, file_week AS iso_week, year(ts)::INT AS year, {PERIOD} AS period
FROM {LOG_READINGS}
"""

SLOT_STATISTICS_COMMAND = f"""
SELECT *, (ceil(max(greatest(mean, median)) OVER (PARTITION BY centre_id, place) / 20) * 20)::BIGINT
          AS axis_top
FROM (SELECT centre_id, place, dow, slot, count(*) AS n_readings, avg(occupancy) AS mean,
             quantile_cont(occupancy, 0.5) AS median
      FROM {usable_counts_sql(LOG_READINGS)} GROUP BY centre_id, place, dow, slot)
"""

LOGS_TO_WEEKDAY_HEATMAP = f"""
SELECT centre_id, place, dow, strftime(ts, '%H:%M') AS time_label, {MEAN_OCCUPANCY} AS people,
       count(*) AS n_readings
FROM {cleaned_sql(usable_counts_sql(LOG_READINGS), "centre_id, place")} WHERE minute(ts) NOT IN (15, 45)
GROUP BY centre_id, place, dow, time_label
"""

_LEGACY_LATEST_LINES = f"""(
    SELECT * FROM {timestamped_lines_sql("legacy_monday")} WHERE line_no <> 1
    QUALIFY line_no = max(line_no) OVER (PARTITION BY centre_id, file_name, ts))"""

LEGACY_LOG_IMPORT = f"""
SELECT centre_id, file_name, place, ts, {CLAMPED_OCCUPANCY} AS occupancy, year(ts)::INT AS year,
       file_week AS week
FROM {log_readings_sql(_LEGACY_LATEST_LINES)}
"""

LOG_REJECTS = f"""
SELECT centre_id, file_name, line_no,
       CASE WHEN monday IS NULL THEN 'file_name'
            WHEN text = '' THEN 'blank'
            WHEN NOT list_contains({WEEKDAY_LIST}, split_part(text, ',', 1)) THEN 'weekday'
            WHEN NOT regexp_full_match(split_part(text, ',', 2), '{TIME_PATTERN}') THEN 'time'
            ELSE 'payload' END AS reason,
       line_text
FROM {LOG_LINES} WHERE monday IS NULL OR NOT well_formed
"""

LOG_FILE_CATALOG = f"""
WITH files AS (
    SELECT centre_id, file_name, count(*) AS n_lines,
           count(*) FILTER (ends_with(line_text, chr(13))) AS cr_lines,
           file_year AS iso_year, file_week AS iso_week, monday, legacy_monday
    FROM {LOG_LINES} GROUP BY ALL)
SELECT *, ((monday - (SELECT max(e.monday) FROM files e
                      WHERE e.centre_id = f.centre_id AND e.monday < f.monday)) // 7 - 1)::INT
          AS weeks_missing_before
FROM files f
"""

LOG_LAYOUT_HISTORY = f"""
SELECT centre_id,
       array_to_string(list_transform(entries, lambda e: '''' || split_part(e, '''', 2) || ''': '
           || len(string_split(split_part(e, '''', 3), ','))), ', ') AS layout,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_lines
FROM {timestamped_lines_sql()} GROUP BY centre_id, layout
"""
