"""DuckDB SQL equivalents of the queries in `trends`."""

from crowdgauge.queries.shared_sql import (
    CLEANED_SERIES,
    CLEANED_DAYS,
    MEAN_OCCUPANCY,
    cleaned_sql,
    series,
    with_trend_line_sql,
)

ANNOTATE_DAY_STATS = f"""
SELECT place_id, ts, occupancy, peak AS day_peak, day_mean
FROM {CLEANED_SERIES} JOIN {CLEANED_DAYS} USING (place_id, date)
"""

BUSIEST_DAYS = f"""
SELECT place_id, date, day_mean, day_mean / (sum(total) OVER p / sum(n_readings) OVER p) AS ratio,
       row_number() OVER (p ORDER BY total / n_readings DESC, date)::INT AS day_rank
FROM {CLEANED_DAYS} WINDOW p AS (PARTITION BY place_id)
"""

MOVING_DAILY_MEAN = f"""
WITH days AS MATERIALIZED {CLEANED_DAYS}
SELECT d.place_id, d.date, d.day_mean, count(*) AS n_days, avg(e.day_mean) AS moving_mean,
       max(e.peak) AS moving_peak
FROM days d JOIN days e ON e.place_id = d.place_id AND e.date BETWEEN d.date - 27 AND d.date
GROUP BY 1, 2, 3
"""

_CALENDAR_WEEKS = f"""(
    SELECT *, ((monday - min(monday) OVER (PARTITION BY place_id)) // 7)::INT AS week_index
    FROM (SELECT place_id, iso_year, iso_week, max(date) AS week_date,
                 date_trunc('week', max(date))::DATE AS monday,
                 round_even(avg(mean), 0)::INT AS week_level
          FROM {CLEANED_DAYS} GROUP BY place_id, iso_year, iso_week))"""

WEEKLY_TREND_CALENDAR = f"""
SELECT place_id, iso_year, iso_week, week_date, week_index, week_level, trend, slope
FROM {with_trend_line_sql(_CALENDAR_WEEKS, "week_index", "week_level")}
"""

_MONTHLY_LEVELS = f"""(
    SELECT place_id, make_date(year, month, 1) AS month_start, {MEAN_OCCUPANCY} AS people,
           (year - 2019) * 12 + month - 3 AS month_no
    FROM {cleaned_sql(series("ts >= DATE '2019-03-01' AND ts < DATE '2021-03-01'"))}
    GROUP BY place_id, year, month)"""

MONTHLY_TREND = f"""
SELECT place_id, month_start, people, trend, slope FROM {with_trend_line_sql(_MONTHLY_LEVELS, "month_no", "people")}
"""

YEAR_OVER_YEAR = f"""
WITH kept AS MATERIALIZED {CLEANED_SERIES}
SELECT n.place_id, n.year, n.month, count(*) AS n_pairs, avg(n.occupancy) AS mean_now,
       avg(b.occupancy) AS mean_before, mean_now / nullif(mean_before, 0) AS ratio
FROM kept n JOIN kept b ON b.place_id = n.place_id AND b.ts = n.ts - INTERVAL 364 DAY
GROUP BY 1, 2, 3
"""

LEVEL_SHIFTS = f"""
WITH splits AS (
    SELECT place_id, date AS shift_date,
           count(*) OVER early AS n_early, count(*) OVER late AS n_late,
           avg(peak) OVER early AS mean_before, avg(peak) OVER late AS mean_after,
           var_pop(peak) OVER early AS spread_early, var_pop(peak) OVER late AS spread_late
    FROM {CLEANED_DAYS}
    WINDOW by_date AS (PARTITION BY place_id ORDER BY date),
           early AS (by_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           late AS (by_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT place_id, shift_date, n_early + n_late AS n_days, mean_before, mean_after
FROM splits WHERE n_early >= 14 AND n_late >= 14
QUALIFY row_number() OVER (PARTITION BY place_id
    ORDER BY round(n_early * spread_early + n_late * spread_late, 5), shift_date) = 1
"""
