"""DuckDB SQL equivalents of the queries in `history`."""

from crowdgauge.queries.shared_sql import (
    CALENDAR_COLUMNS,
    CLAMPED_OCCUPANCY,
    CLEANED_SERIES,
    LATEST_PER_TIMESTAMP,
    FLOORED_TS,
    ISO_WEEK,
    MEAN_OCCUPANCY,
    PLACE_RECORDS,
    cleaned_sql,
    usable_counts_sql,
    timestamped_lines_sql,
    latest,
    log_readings_sql,
)

_IS_REREAD = """EXISTS (
    SELECT 1 FROM fresh_readings f
    WHERE f.place_id = r.place_id AND yearweek(f.ts) = yearweek(r.ts))"""

_REFRESHED_READINGS = latest(f"""(
    SELECT *, 'stored' AS origin FROM readings r WHERE NOT {_IS_REREAD}
    UNION ALL SELECT *, 'fresh' FROM fresh_readings)""")

PREPARE_READINGS = f"""
SELECT place_id, ts, {CLAMPED_OCCUPANCY} AS occupancy, capacity, entries, exits, {CALENDAR_COLUMNS} FROM {latest()}
"""

REFRESH_RECENT_WEEKS = f"""
SELECT place_id, ts, {CLAMPED_OCCUPANCY} AS occupancy, capacity, entries, exits, origin FROM {_REFRESHED_READINGS}
"""

_IS_GYM = "place_id IN (SELECT place_id FROM places WHERE place = 'Gym')"

SERVE_PAGES_FROM_STORE = f"""
WITH chosen AS {usable_counts_sql(_REFRESHED_READINGS, _IS_GYM)},
lookback AS (FROM chosen WHERE ts >= '2021-02-15' AND ts < '2021-03-15')
SELECT place_id, 'current' AS series, ts, occupancy AS people
FROM chosen WHERE ts BETWEEN '2021-03-15' AND '2021-03-16 18:00:00'
UNION ALL
SELECT place_id, 'baseline', TIMESTAMP '2021-03-15' + to_minutes(dow * 1440 + slot), {MEAN_OCCUPANCY}
FROM {cleaned_sql("lookback")} GROUP BY place_id, dow, slot
UNION ALL
SELECT place_id, 'daily', date::TIMESTAMP, {MEAN_OCCUPANCY} FROM {cleaned_sql("chosen")} GROUP BY place_id, date
UNION ALL
SELECT place_id, 'monthly', make_date(year, month, 1)::TIMESTAMP, {MEAN_OCCUPANCY}
FROM {cleaned_sql("chosen")} GROUP BY place_id, year, month
"""

SERVE_PLACE_DURING_REFRESH = f"""
SELECT reader, place_id, date, centre_id, place, max(occupancy) AS peak, {MEAN_OCCUPANCY} AS mean
FROM (SELECT unnest(['before', 'during']) AS reader, place_id, date, occupancy FROM {CLEANED_SERIES}
      UNION ALL SELECT 'after', place_id, date, occupancy FROM {cleaned_sql(usable_counts_sql(_REFRESHED_READINGS))})
JOIN places USING (place_id) GROUP BY reader, place_id, date, centre_id, place
"""

REFRESH_CHANGES = f"""
WITH stored AS (
    SELECT place_id, ts, seq, {CLAMPED_OCCUPANCY} AS old_occupancy FROM {latest()} r WHERE {_IS_REREAD}),
fresh AS (SELECT place_id, ts, seq, {CLAMPED_OCCUPANCY} AS new_occupancy FROM {latest("fresh_readings")})
SELECT place_id, ts,
       CASE WHEN stored.seq IS NULL THEN 'added' WHEN fresh.seq IS NULL THEN 'removed'
            WHEN old_occupancy IS DISTINCT FROM new_occupancy THEN 'changed' END AS change_type,
       old_occupancy, new_occupancy
FROM stored FULL JOIN fresh USING (place_id, ts) WHERE change_type IS NOT NULL
"""

UPSERT_READINGS = f"""
WITH stored AS {latest()}, fresh AS {latest("fresh_readings")}
SELECT place_id, ts, f.occupancy, f.capacity, f.entries, f.exits,
       CASE WHEN s.seq IS NULL THEN 'inserted'
            WHEN [f.occupancy, f.capacity, f.entries, f.exits]
                 IS DISTINCT FROM [s.occupancy, s.capacity, s.entries, s.exits] THEN 'updated'
            ELSE 'kept' END AS action
FROM fresh f LEFT JOIN stored s USING (place_id, ts)
UNION ALL
SELECT place_id, ts, occupancy, capacity, entries, exits, 'kept'
FROM stored ANTI JOIN fresh USING (place_id, ts)
"""

FEED_CANDIDATES = f"""(
    SELECT * REPLACE ({CLAMPED_OCCUPANCY} AS occupancy), ['reading', 'snapshot', 'log'][trust] AS feed FROM (
        SELECT place_id, {FLOORED_TS} AS ts, occupancy, 1 AS trust, '' AS file_name, seq
        FROM readings JOIN places USING (place_id)
        UNION ALL SELECT place_id, ts, occupancy, 2, '', seq FROM {PLACE_RECORDS}
        UNION ALL SELECT place_id, {FLOORED_TS}, occupancy, 3, file_name, line_no
        FROM {log_readings_sql(timestamped_lines_sql())} JOIN places USING (centre_id, place))
    WHERE occupancy IS NOT NULL)"""

MERGE_FEEDS = f"""
SELECT place_id, ts, first(occupancy ORDER BY trust, file_name DESC, seq DESC) AS occupancy,
       first(feed ORDER BY trust) AS feed, count(DISTINCT trust)::INT AS n_feeds
FROM {FEED_CANDIDATES} GROUP BY place_id, ts
"""

COMPACT_WEEKLY_STORE = f"""
SELECT * FROM (SELECT {ISO_WEEK}, count(*) AS rows_before FROM readings GROUP BY 1, 2)
JOIN (SELECT {ISO_WEEK}, count(*) AS rows_after, count(DISTINCT place_id) AS n_places,
             max(seq) AS max_seq, coalesce(sum(occupancy), 0)::BIGINT AS total
      FROM {LATEST_PER_TIMESTAMP} GROUP BY 1, 2) USING (iso_year, iso_week)
"""

SELECT_WEEK_RANGE = f"""
SELECT selection, seq, place_id, ts, occupancy, {ISO_WEEK}
FROM (SELECT *, dense_rank() OVER (ORDER BY yearweek(ts)) - 1 AS from_oldest,
                dense_rank() OVER (ORDER BY yearweek(ts) DESC) - 1 AS from_newest FROM readings),
     unnest([CASE WHEN from_oldest BETWEEN 1 AND 8 THEN 'forward' END,
             CASE WHEN from_newest BETWEEN 1 AND 8 THEN 'reverse' END,
             CASE WHEN from_newest < 4 THEN 'latest' END]) t(selection)
WHERE selection IS NOT NULL
"""


def _table_summary_sql(table_name: str, group_by: str, where: str = "true") -> str:
    return f"""
SELECT '{table_name}' AS table_name, count(*) AS n_rows, coalesce(sum(people), 0)::BIGINT AS people_total
FROM (SELECT {MEAN_OCCUPANCY} AS people FROM history WHERE {where} GROUP BY place_id, {group_by})"""


REBUILD_STATISTICS_TABLES = f"""
WITH history AS MATERIALIZED {cleaned_sql(usable_counts_sql(_REFRESHED_READINGS))}
{_table_summary_sql("monthly", "year, month")}
UNION ALL {_table_summary_sql("weekday", "year, dow")}
UNION ALL {_table_summary_sql("period", "year, period")}
UNION ALL {_table_summary_sql("slot", "dow, slot", "slot % 30 = 0")}
UNION ALL {_table_summary_sql("daily", "date")}
UNION ALL {_table_summary_sql("season", "year, season")}
"""
