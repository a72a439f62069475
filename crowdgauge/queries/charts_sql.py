"""DuckDB SQL reference implementations of the `charts` queries."""

from crowdgauge.queries.pages_sql import CALENDAR_MATRICES, FOUR_WEEKS_BEFORE, THIS_WEEK
from crowdgauge.queries.shared_sql import (
    CLEANED_SERIES,
    CLEANED_DAYS,
    MEAN_OCCUPANCY,
    cleaned_sql,
    series,
)


def _means_sql(group_columns: str) -> str:
    return f"""
SELECT place_id, {group_columns}, {MEAN_OCCUPANCY} AS people, count(*) AS n_readings
FROM {CLEANED_SERIES} GROUP BY place_id, {group_columns}
"""


SLOT_PROFILE = f"""
SELECT *,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][dow + 1]
           AS dow_label,
       printf('%02d:%02d', slot // 60, slot % 60) AS time_label
FROM ({_means_sql("dow, slot")}) WHERE slot % 30 = 0
"""

SEASON_YEAR_MEANS = _means_sql("season, year")
SEASON_WEEKDAY_MEANS = _means_sql("season, dow")
SEASON_PERIOD_MEANS = _means_sql("season, period")

PERIOD_DELTA_MATRIX = f"""
SELECT * EXCLUDE (matrix) FROM ({CALENDAR_MATRICES}) WHERE matrix = 'delta'
"""

DISTINCT_DAYS = f"SELECT place_id, date, peak AS day_peak, day_mean FROM {CLEANED_DAYS}"

DAILY_LONG = f"""
SELECT place_id, date, unnest(['peak', 'mean']) AS series, unnest([peak, mean]) AS people
FROM {CLEANED_DAYS}
"""

YEAR_STARTS = f"""
SELECT DISTINCT place_id, make_date(iso_year, 1, 1) AS year_start FROM {CLEANED_SERIES} WHERE iso_week = 1
"""

COMMON_SLOTS = f"""
SELECT place_id, dow, slot FROM {series(THIS_WEEK)}
INTERSECT SELECT place_id, dow, slot FROM {cleaned_sql(series(FOUR_WEEKS_BEFORE))}
"""
