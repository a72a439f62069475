"""Shared DuckDB SQL fragments. Each is a parenthesized subquery or an expression."""

FLOORED_TS = "time_bucket(INTERVAL 15 MINUTE, ts)"
DOW = "(isodow(ts) - 1)::INT"
SLOT = "(hour(ts) * 60 + minute(ts))::INT"
ISO_WEEK = "isoyear(ts)::INT AS iso_year, week(ts)::INT AS iso_week"
PERIOD = "CASE WHEN hour(ts) >= 15 THEN 'afternoon' ELSE 'morning' END"
CLAMPED_OCCUPANCY = "CASE WHEN occupancy < 0 THEN 0 ELSE occupancy END"
MEAN_OCCUPANCY = "round_even(avg(occupancy), 0)::INT"
WEEKDAY_LIST = (
    "['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday']"
)

CALENDAR_COLUMNS = f"""
    ts::DATE AS date, year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS month_day,
    {ISO_WEEK}, {DOW} AS dow, {SLOT} AS slot, {PERIOD} AS period,
    CASE WHEN strftime(ts, '%m-%d') < '03-20' THEN 'winter'
         WHEN strftime(ts, '%m-%d') < '06-21' THEN 'spring'
         WHEN strftime(ts, '%m-%d') < '09-23' THEN 'summer'
         WHEN strftime(ts, '%m-%d') < '12-21' THEN 'autumn'
         ELSE 'winter' END AS season"""


def latest(table: str = "readings", time: str = FLOORED_TS) -> str:
    """Build a subquery that deduplicates by place and `time`, keeping the highest `seq`."""
    return f"""(
        SELECT * FROM (SELECT * REPLACE ({time} AS ts) FROM {table})
        QUALIFY row_number() OVER (PARTITION BY place_id, ts ORDER BY seq DESC) = 1)"""


def usable_counts_sql(relation: str, where: str = "true") -> str:
    """Build a subquery that drops null occupancy, clamps it at 0 and adds calendar columns."""
    return f"""(
        SELECT * FROM (SELECT * REPLACE ({CLAMPED_OCCUPANCY} AS occupancy), {CALENDAR_COLUMNS} FROM {relation})
        WHERE occupancy IS NOT NULL AND ({where}))"""


def series(where: str = "true") -> str:
    """Build a subquery over `readings` with one occupancy value per place and 15-minute slot."""
    return usable_counts_sql(latest(), where)


def with_quartiles_sql(relation: str, keys: str = "place_id") -> str:
    """Build a subquery that adds occupancy quartiles `q1` and `q3` per key, weekday and slot."""
    return f"""(
        SELECT *, quantile_cont(occupancy, 0.25) OVER w AS q1,
                  quantile_cont(occupancy, 0.75) OVER w AS q3
        FROM {relation} WINDOW w AS (PARTITION BY {keys}, dow, slot))"""


def cleaned_sql(relation: str, keys: str = "place_id") -> str:
    """Build a subquery that filters out outliers and closed days."""
    return f"""(
        SELECT * FROM {with_quartiles_sql(relation, keys)} WHERE occupancy <= q3 + 1.5 * q1
        QUALIFY max(occupancy) OVER (PARTITION BY {keys}, date) > 0)"""


def is_open(alias: str) -> str:
    """Build a predicate that checks whether `alias.ts` is within its centre's opening hours."""
    return f"""EXISTS (
        SELECT 1 FROM opening_hours h
        WHERE h.centre_id = {alias}.centre_id AND h.dow = isodow({alias}.ts) - 1
          AND hour({alias}.ts) * 60 + minute({alias}.ts) BETWEEN h.open_slot AND h.close_slot)"""


def rounded_quotient_sql(numerator: str, denominator: str) -> str:
    """Build an expression that divides two integers, rounding half to even to 2 decimals."""
    dividend = f"(abs({numerator}) * 100)"
    divisor = f"nullif({denominator}, 0)"
    return f"""sign({numerator}) * ({dividend} // {divisor} + CASE
        WHEN 2 * ({dividend} % {divisor}) > {divisor} THEN 1
        WHEN 2 * ({dividend} % {divisor}) = {divisor} THEN ({dividend} // {divisor}) % 2
        ELSE 0 END) / 100"""


def with_trend_line_sql(relation: str, x: str, y: str) -> str:
    """Build a subquery that adds `trend` and `slope` from a least-squares fit per place."""
    numerator = "(n * sxy - sx * sy)"
    denominator = "(n * sxx - sx * sx)"
    return f"""(
        SELECT *, {rounded_quotient_sql(f"sy * sxx - sx * sxy + {numerator} * {x}", denominator)} AS trend,
                  {rounded_quotient_sql(numerator, denominator)} AS slope
        FROM (SELECT *, count(*) OVER p AS n, sum({x}) OVER p AS sx, sum({y}) OVER p AS sy,
                     sum({x}::HUGEINT * {x}) OVER p AS sxx, sum({x}::HUGEINT * {y}) OVER p AS sxy
              FROM {relation} WINDOW p AS (PARTITION BY place_id)))"""


LATEST_PER_TIMESTAMP = latest(time="ts")
SLOT_SERIES = series()
CLEANED_SERIES = cleaned_sql(SLOT_SERIES)
CLEANED_DAYS = f"""(
    SELECT place_id, date, iso_year, iso_week, max(occupancy) AS peak, {MEAN_OCCUPANCY} AS mean,
           avg(occupancy) AS day_mean, sum(occupancy) AS total, count(*) AS n_readings
    FROM {CLEANED_SERIES} GROUP BY place_id, date, iso_year, iso_week)"""

DEDUPLICATED_SNAPSHOTS = """(
    SELECT seq, centre_id, ts, count(*) AS deliveries,
           CASE WHEN json_valid(body) THEN CASE
               WHEN json_type(body) = 'ARRAY'
                AND len(list_filter(json_type(body, '$[*]'), lambda t: t <> 'OBJECT')) = 0
               THEN json_extract(body, '$[*]') END END AS records
    FROM snapshots GROUP BY seq, centre_id, ts, body)"""


def _json_int_sql(field: str) -> str:
    return f"""CASE WHEN json_type(record, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(record, '$.{field}') AS INT) END"""


SNAPSHOT_RECORDS = f"""(
    SELECT seq, record_no::INT AS record_no, centre_id, ts, {_json_int_sql("IdRecinto")} AS area_code,
           {_json_int_sql("Ocupacion")} AS occupancy, {_json_int_sql("Aforo")} AS capacity,
           {_json_int_sql("Entradas")} AS entries, {_json_int_sql("Salidas")} AS exits
    FROM (SELECT seq, centre_id, ts, unnest(records) AS record,
                 generate_subscripts(records, 1) AS record_no FROM {DEDUPLICATED_SNAPSHOTS}))"""

PLACE_RECORDS = f"""(
    SELECT * REPLACE ({FLOORED_TS} AS ts) FROM {SNAPSHOT_RECORDS} JOIN places USING (centre_id, area_code)
    QUALIFY row_number() OVER (PARTITION BY seq, place_id ORDER BY record_no) = 1)"""

ACCEPTED_RECORDS = f"""(
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY seq) AS found FROM {PLACE_RECORDS}) r
    WHERE {is_open("r")}
      AND found = (SELECT count(*) FROM places p WHERE p.centre_id = r.centre_id))"""

TIME_PATTERN = "([01]?[0-9]|2[0-3]):[0-5][0-9]"
_VALUE_PAIR_PATTERN = "(None|-?[0-9]{1,9}), (None|-?[0-9]{1,9})"
_ENTRY_PATTERN = (
    rf"""''[^''"\\\r\n]+'': \({_VALUE_PAIR_PATTERN}(, {_VALUE_PAIR_PATTERN})?\)"""
)
_LINE_PATTERN = rf'(mon|tues|wednes|thurs|fri|satur|sun)day,{TIME_PATTERN},"\{{{_ENTRY_PATTERN}(, {_ENTRY_PATTERN})*\}}"'

LOG_LINES = rf"""(
    WITH named AS (
        SELECT *, regexp_extract(
            file_name, '^[A-Za-z]+_([0-9]{{4}})_[A-Za-z]+_([0-9]{{2}})\.csv$', ['y', 'w']) AS parts
        FROM weekly_logs),
    calendar AS (
        SELECT strftime(d, '%G') AS y, strftime(d, '%V') AS w, d::DATE AS monday
        FROM generate_series(DATE '1900-01-01', DATE '2099-12-28', INTERVAL 7 DAY) t(d)),
    first_mondays AS (
        SELECT year(monday)::VARCHAR AS y, min(monday) AS first_monday FROM calendar GROUP BY 1)
    SELECT centre_id, file_name, line_no, line_text, y::INT AS file_year, w::INT AS file_week,
           monday, first_monday + (w::INT - 1) * 7 AS legacy_monday,
           regexp_replace(line_text, '\r$', '') AS text,
           regexp_full_match(text, '{_LINE_PATTERN}') AS well_formed
    FROM named LEFT JOIN (FROM calendar JOIN first_mondays USING (y)) c
        ON c.y = parts.y AND c.w = parts.w)"""


def timestamped_lines_sql(week_start: str = "monday") -> str:
    """Build a subquery of well-formed lines from validly named files, adding `ts` and `entries`."""
    return rf"""(
        SELECT *, {week_start} + (list_position({WEEKDAY_LIST}, split_part(text, ',', 1)) - 1)
                  + (split_part(text, ',', 2) || ':00')::TIME AS ts,
               regexp_extract_all(text, '{_ENTRY_PATTERN}') AS entries
        FROM {LOG_LINES} WHERE well_formed AND monday IS NOT NULL)"""


def log_readings_sql(lines: str) -> str:
    """Build a subquery with one row per timestamped line and place name, keeping the last entry."""
    return f"""(
        SELECT centre_id, file_name, file_year, file_week, line_no, ts, place,
               try_cast(v[1] AS INT) AS occupancy, try_cast(v[2] AS INT) AS capacity,
               try_cast(v[3] AS INT) AS entries, try_cast(v[4] AS INT) AS exits
        FROM (SELECT *, split_part(entry, '''', 2) AS place,
                     string_split(trim(split_part(entry, '''', 3), ': ()'), ', ') AS v
              FROM (SELECT * EXCLUDE (entries), unnest(entries) AS entry,
                           generate_subscripts(entries, 1) AS entry_no FROM {lines}))
        QUALIFY entry_no = max(entry_no) OVER (
            PARTITION BY centre_id, file_name, line_no, place))"""


LOG_READINGS = log_readings_sql(f"""(
    SELECT * FROM {timestamped_lines_sql()}
    QUALIFY row_number() OVER (
        PARTITION BY centre_id, ts ORDER BY file_name DESC, line_no DESC) = 1)""")
