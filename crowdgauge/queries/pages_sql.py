"""DuckDB SQL equivalents of the queries in `pages`."""

from crowdgauge.queries.shared_sql import (
    CALENDAR_COLUMNS,
    CLEANED_SERIES,
    CLEANED_DAYS,
    MEAN_OCCUPANCY,
    SLOT_SERIES,
    cleaned_sql,
    series,
    with_trend_line_sql,
)

THIS_WEEK = "ts BETWEEN TIMESTAMP '2021-03-08' AND TIMESTAMP '2021-03-10 18:00:00'"
FOUR_WEEKS_BEFORE = "ts >= DATE '2021-02-08' AND ts < DATE '2021-03-08'"

DAY_CURVE = f"""
SELECT place_id, ts, dow, occupancy,
       quantile_cont(occupancy, 0.992) OVER (PARTITION BY place_id) AS ceiling
FROM {SLOT_SERIES} QUALIFY {THIS_WEEK}
"""

CURRENT_VS_BASELINE = f"""
WITH lookback AS {series(FOUR_WEEKS_BEFORE)},
first_week AS (
    SELECT place_id, dow, slot, occupancy AS early FROM lookback WHERE ts < DATE '2021-02-15'),
usual AS (SELECT place_id, dow, slot, {MEAN_OCCUPANCY} AS mean FROM {cleaned_sql("lookback")} GROUP BY 1, 2, 3),
this_week AS (SELECT place_id, dow, slot, occupancy AS now FROM {series(THIS_WEEK)}),
frame AS (SELECT DISTINCT centre_id, dow, slot FROM first_week JOIN places USING (place_id))
SELECT place_id, dow, slot, unnest(['baseline', 'current']) AS series,
       unnest([coalesce(mean, early), now]) AS people
FROM frame JOIN places USING (centre_id)
LEFT JOIN usual USING (place_id, dow, slot)
LEFT JOIN first_week USING (place_id, dow, slot)
LEFT JOIN this_week USING (place_id, dow, slot)
"""

REST_OF_DAY_OUTLOOK = f"""
WITH usual AS (
    SELECT place_id, slot, {MEAN_OCCUPANCY} AS baseline
    FROM {cleaned_sql(series(FOUR_WEEKS_BEFORE))} WHERE dow = 2 GROUP BY place_id, slot),
paces AS (
    SELECT place_id,
           quantile_cont((occupancy + 5.0::DOUBLE) / (baseline + 5.0::DOUBLE), 0.5) AS seen
    FROM usual JOIN {series(f"{THIS_WEEK} AND dow = 2")} USING (place_id, slot) GROUP BY place_id)
SELECT place_id, TIMESTAMP '2021-03-10' + to_minutes(slot) AS ts, baseline,
       coalesce(seen, 1) AS pace, greatest((baseline + 5.0::DOUBLE) * pace - 5, 0) AS outlook
FROM usual LEFT JOIN paces USING (place_id) WHERE slot > 18 * 60
"""

_SERIES_BY_LOOKBACK = f"""(
    FROM {SLOT_SERIES}, unnest([1, 4, 12, 52]) t(weeks)
    WHERE ts >= DATE '2021-03-08' - weeks * 7 AND ts < DATE '2021-03-08')"""

BASELINE_PROFILES = f"""
SELECT place_id, weeks, dow, slot, {MEAN_OCCUPANCY} AS people, count(*) AS n_readings,
       strftime(DATE '2021-03-08' - weeks * 7 + dow, '%d/%m/%Y') || ' - 08/03/2021' AS range_label
FROM {cleaned_sql(_SERIES_BY_LOOKBACK, "place_id, weeks")} GROUP BY place_id, weeks, dow, slot
"""

_SERIES_BY_TARGET_WEEK = f"""(
    SELECT *, yearweek(date + 7 * ahead) AS target FROM {SLOT_SERIES}, unnest([1, 2, 3, 4]) t(ahead))"""

BASELINE_BACKTEST = f"""
SELECT place_id, iso_year, iso_week, count(*) AS n_readings, count(baseline) AS n_compared,
       avg(abs(occupancy - baseline)) AS mean_abs_error, avg(occupancy - baseline) AS bias
FROM (SELECT *, yearweek(ts) AS target FROM {SLOT_SERIES})
LEFT JOIN (SELECT place_id, target, dow, slot, {MEAN_OCCUPANCY} AS baseline
           FROM {cleaned_sql(_SERIES_BY_TARGET_WEEK, "place_id, target")} GROUP BY 1, 2, 3, 4)
    USING (place_id, target, dow, slot)
GROUP BY place_id, iso_year, iso_week
"""


def _report_sql(report_name: str, group_by: str, where: str = "true") -> str:
    return f"""SELECT place_id, '{report_name}' AS report, {group_by}, {MEAN_OCCUPANCY} AS people
    FROM chosen WHERE {where} GROUP BY place_id, {group_by}"""


_CROSSFILTERED_REPORTS = f"""
    {_report_sql("weekday", "year, dow")}
    UNION ALL BY NAME {_report_sql("period", "year, period")}
    UNION ALL BY NAME {_report_sql("slot", "dow, slot", "slot % 30 = 0")}"""

TEMPORAL_COMPARISON = f"""
WITH chosen AS MATERIALIZED {CLEANED_SERIES}
SELECT place_id, report, year, month, dow, period, slot, people
FROM ({_report_sql("month", "year, month")} UNION ALL BY NAME {_CROSSFILTERED_REPORTS})
"""

_MATCHES_YEAR_AND_MONTH = """year IN (SELECT pick_year FROM month_picks)
    AND month IN (SELECT pick_month FROM month_picks)"""

TEMPORAL_CROSSFILTER = f"""
WITH chosen AS MATERIALIZED {series(_MATCHES_YEAR_AND_MONTH)}
SELECT place_id, report, year, dow, period, slot, people FROM ({_CROSSFILTERED_REPORTS})
"""

_MATCHES_YEAR_MONTH_PAIR = (
    "EXISTS (SELECT 1 FROM month_picks WHERE pick_year = year AND pick_month = month)"
)

PICKED_MONTHS_WEEKDAY_MEANS = f"""
SELECT place_id, year, dow, {MEAN_OCCUPANCY} AS people, count(*) AS n_readings
FROM {cleaned_sql(series(_MATCHES_YEAR_MONTH_PAIR))} GROUP BY place_id, year, dow
"""

MONTHLY_MEANS_LABELLED = f"""
SELECT place_id, year, month,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month] AS month_label,
       {MEAN_OCCUPANCY} AS people,
       row_number() OVER (PARTITION BY place_id ORDER BY month, year DESC)::INT AS chart_order
FROM {cleaned_sql(series("year IN (2020, 2021)"))} GROUP BY place_id, year, month
"""

_HALF_HOUR_PIVOT_COLUMNS = ", ".join(
    f"coalesce(max(people) FILTER (slot = {hour * 60 + minute}), 0) AS t{hour:02d}{minute:02d}"
    for hour in range(24)
    for minute in (0, 30)
)

WEEKDAY_SLOT_MATRIX = f"""
SELECT place_id, dow, {_HALF_HOUR_PIVOT_COLUMNS}
FROM (SELECT place_id, dow, slot, {MEAN_OCCUPANCY} AS people
      FROM {CLEANED_SERIES} WHERE slot % 30 = 0 GROUP BY 1, 2, 3)
GROUP BY place_id, dow
"""

_NUMBERED_WEEKS = """(
    SELECT place_id, iso_year, iso_week, max(date) AS week_date,
           round_even((sum(peak) + sum(mean)) / (2 * count(*)), 0)::INT AS week_level,
           row_number() OVER (PARTITION BY place_id ORDER BY iso_year, iso_week) AS week_no
    FROM days GROUP BY place_id, iso_year, iso_week)"""

ANNUAL_OVERVIEW = f"""
WITH days AS MATERIALIZED {CLEANED_DAYS}
SELECT place_id, date, peak, mean, week_level, week_date, trend, slope, axis_top
FROM days
JOIN {with_trend_line_sql(_NUMBERED_WEEKS, "week_no", "week_level")} USING (place_id, iso_year, iso_week)
JOIN (SELECT place_id, max(occupancy) * 1.2::DOUBLE AS axis_top FROM {SLOT_SERIES} GROUP BY 1)
    USING (place_id)
"""

AFTERNOON_DAILY_SERIES = f"""
WITH chosen AS {series("year >= 2020")}
SELECT place_id, date, unnest(['peak', 'mean']) AS series, unnest([peak, mean]) AS people,
       peak, mean, axis_top
FROM (SELECT place_id, date, max(occupancy) AS peak, {MEAN_OCCUPANCY} AS mean
      FROM {cleaned_sql("(FROM chosen WHERE period = 'afternoon')")} GROUP BY place_id, date)
JOIN (SELECT place_id, max(occupancy) * 1.2::DOUBLE AS axis_top FROM chosen GROUP BY 1)
    USING (place_id)
"""

SEASON_OVERVIEW = f"""
WITH chosen AS MATERIALIZED {CLEANED_SERIES}
SELECT place_id, report, season, year, dow, period, people FROM (
    {_report_sql("year", "season, year")}
    UNION ALL BY NAME {_report_sql("weekday", "season, dow")}
    UNION ALL BY NAME {_report_sql("period", "season, period")})
"""

CALENDAR_OVERVIEW = f"""
SELECT *, round_even(list_avg([morning, afternoon]), 0)::INT AS day_mean,
       coalesce(afternoon - morning, 0) AS delta,
       max(abs(coalesce(afternoon - morning, 0))) OVER (PARTITION BY place_id) AS extent
FROM (SELECT place_id, month, month_day,
             round_even(avg(occupancy) FILTER (period = 'morning'), 0)::INT AS morning,
             round_even(avg(occupancy) FILTER (period = 'afternoon'), 0)::INT AS afternoon
      FROM {CLEANED_SERIES} GROUP BY place_id, month, month_day)
"""

_DAY_PIVOT_COLUMNS = ", ".join(
    f"coalesce(max(cell) FILTER (month_day = {day}), 0) AS d{day:02d}"
    for day in range(1, 32)
)

CALENDAR_MATRICES = f"""
SELECT place_id, matrix, month, {_DAY_PIVOT_COLUMNS}
FROM (SELECT *, unnest(['level', 'delta']) AS matrix, unnest([day_mean, delta]) AS cell
      FROM ({CALENDAR_OVERVIEW}))
GROUP BY place_id, matrix, month
"""

SELECTOR_VALUES = f"""
WITH dated AS MATERIALIZED (SELECT place_id, ts, {CALENDAR_COLUMNS} FROM readings)
SELECT place_id, dimension, value,
       row_number() OVER (PARTITION BY place_id, dimension ORDER BY sort_key)::INT AS list_order
FROM (SELECT place_id, 'year' AS dimension, year::VARCHAR AS value, -year AS sort_key FROM dated
      UNION SELECT place_id, 'weekday', lower(dayname(ts)), dow FROM dated
      UNION SELECT place_id, 'period', period, (period = 'afternoon')::INT FROM dated
      UNION SELECT place_id, 'year_start', iso_year || '-01-01', iso_year
      FROM dated WHERE iso_week = 1)
"""
