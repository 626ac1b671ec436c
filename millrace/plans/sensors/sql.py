"""DuckDB reference queries that the tests compare against the Spark sensor jobs."""

from millrace.functions.sql import instant, is_number, trim


def _normalise_field_sql(name: str) -> str:
    return trim(
        f"CASE WHEN {name} NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN {name} END"
    )


def _mean_sql(value: str, rounding_mode: str) -> str:
    """Build SQL for the mean rounded to two decimals, using integer arithmetic in units of 1e-12."""
    scaled_sum = f"sum(({value} * 1000000000000)::HUGEINT)"
    divisor = "(count(*)::HUGEINT * 10000000000)"
    hundredths = f"(abs({scaled_sum}) // {divisor})"
    twice_remainder = f"(2 * (abs({scaled_sum}) % {divisor}))"
    round_up_on_tie = f"{hundredths} % 2 = 1" if rounding_mode == "even" else "true"
    round_up = f"({twice_remainder} > {divisor} OR {twice_remainder} = {divisor} AND {round_up_on_tie})::INT"
    return f"try_cast((sign({scaled_sum}) * ({hundredths} + {round_up}))::DECIMAL(30,0) * 0.01 AS DECIMAL(8,2))"


def _statistics_sql(temperature: str, humidity: str, rounding_mode: str) -> str:
    return f"""count(*) AS readings_count, {_mean_sql(temperature, rounding_mode)} AS avg_temperature_c,
        {_mean_sql(humidity, rounding_mode)} AS avg_humidity_pct, count(*) FILTER (status <> 'ok') AS alerts_count"""


RAW_PRECISION_AGGREGATES = _statistics_sql(
    "t::DECIMAL(24,12)", "h::DECIMAL(24,12)", "even"
)
FACT_PRECISION_AGGREGATES = _statistics_sql(
    "temperature_c::DECIMAL(24,2)", "humidity_pct::DECIMAL(24,2)", "up"
)
FACT_READING_COLUMNS = """reading_id, sensor_id, site, stored_t AS temperature_c, stored_h AS humidity_pct, status,
    date_trunc('second', recorded_at) AS recorded_at"""

# CTEs over a `lines` table, in which `file_date` identifies and orders the source files.
CTES_FROM_LINES = f"""
texts AS (
    SELECT line_id, file_date, nullif({_normalise_field_sql("reading_id")}, '') AS reading_id,
        nullif({_normalise_field_sql("sensor_id")}, '') AS sensor_id, {_normalise_field_sql("site")} AS site,
        {_normalise_field_sql("temperature_c")} AS t, {_normalise_field_sql("humidity_pct")} AS h,
        lower(coalesce({_normalise_field_sql("status")}, 'ok')) AS status, {_normalise_field_sql("recorded_at")} AS time_text
    FROM lines
), parsed AS (
    SELECT *, CASE WHEN {is_number("t")} THEN t::DOUBLE END AS temperature_c,
        CASE WHEN {is_number("h")} THEN h::DOUBLE END AS humidity_pct, {instant("time_text")} AS recorded_at,
        try_cast(round(try_cast(t AS DECIMAL(38,18)), 2) AS DECIMAL(6,2)) AS stored_t,
        try_cast(round(try_cast(h AS DECIMAL(38,18)), 2) AS DECIMAL(6,2)) AS stored_h
    FROM texts
), assessed AS (
    SELECT *,
        CASE WHEN reading_id IS NULL THEN 'no_reading_id' WHEN sensor_id IS NULL THEN 'no_sensor_id'
            WHEN site IS NULL THEN 'no_site' WHEN temperature_c IS NULL THEN 'bad_temperature'
            WHEN humidity_pct IS NULL THEN 'bad_humidity' WHEN recorded_at IS NULL THEN 'bad_time' END AS defect,
        temperature_c IS NOT NULL AND stored_t IS NULL OR humidity_pct IS NOT NULL AND stored_h IS NULL AS overflows,
        line_id = max(line_id) OVER (PARTITION BY reading_id) AS last_of_batch,
        line_id = max(line_id) OVER (PARTITION BY reading_id, file_date) AS last_of_file
    FROM parsed
), cleaned AS (
    SELECT * FROM assessed WHERE last_of_batch AND defect IS NULL
), valid_in_file AS (
    SELECT * FROM assessed WHERE last_of_file AND defect IS NULL
), loaded AS (
    SELECT * FROM valid_in_file QUALIFY NOT bool_or(overflows) OVER (PARTITION BY file_date)
), fact AS (
    SELECT {FACT_READING_COLUMNS} FROM loaded QUALIFY file_date = max(file_date) OVER (PARTITION BY reading_id)
), daily_mart AS (
    SELECT * EXCLUDE (file_date)
    FROM (SELECT file_date, recorded_at::DATE AS reading_date, {RAW_PRECISION_AGGREGATES} FROM loaded GROUP BY 1, 2)
    QUALIFY file_date = max(file_date) OVER (PARTITION BY reading_date)
), site_mart AS (
    SELECT recorded_at::DATE AS reading_date, site, {FACT_PRECISION_AGGREGATES} FROM fact GROUP BY 1, 2
), site_mart_after_file AS (
    SELECT after_file, recorded_at::DATE AS reading_date, site, {FACT_PRECISION_AGGREGATES}
    FROM (
        SELECT after_file, {FACT_READING_COLUMNS}
        FROM loaded JOIN (SELECT DISTINCT file_date AS after_file FROM loaded) ON file_date <= after_file
        QUALIFY file_date = max(file_date) OVER (PARTITION BY after_file, reading_id)
    )
    GROUP BY 1, 2, 3
)"""

SENSOR_CTES = f"WITH lines AS (FROM sensor_readings), {CTES_FROM_LINES}"

CLEAN_READINGS = f"""{SENSOR_CTES}
SELECT reading_id, sensor_id, site, temperature_c, humidity_pct, status, recorded_at FROM cleaned"""

REJECTED_LINES = f"""{SENSOR_CTES}
SELECT line_id, file_date,
    CASE WHEN reading_id IS NOT NULL AND NOT last_of_batch THEN 'superseded' ELSE defect END AS reason
FROM assessed WHERE reason IS NOT NULL"""

RAW_FILE_AUDIT = f"""{SENSOR_CTES}, metrics AS (
    SELECT file_date, count(DISTINCT reading_id) FILTER (NOT last_of_file) AS duplicate_reading_ids,
        count(*) FILTER (temperature_c < -40 OR temperature_c > 85) AS invalid_temperature_range,
        count(*) FILTER (reading_id IS NULL OR sensor_id IS NULL OR recorded_at IS NULL) AS null_key_fields,
        count(*) FILTER (overflows) AS numeric_overflow
    FROM assessed GROUP BY 1
)
SELECT *, if(metric_value = 0, 'pass', 'fail') AS status
FROM (UNPIVOT metrics ON COLUMNS(* EXCLUDE (file_date)) INTO NAME check_name VALUE metric_value)"""

DAILY_STATS = f"""{SENSOR_CTES}
SELECT recorded_at::DATE AS reading_date, {RAW_PRECISION_AGGREGATES} FROM cleaned GROUP BY 1 ORDER BY 1"""

QUALITY_AUDIT = f"""{SENSOR_CTES}, metrics AS (
    SELECT count(DISTINCT reading_id) FILTER (copies > 1) AS duplicate_reading_ids,
        count(*) FILTER (temperature_c NOT BETWEEN -40 AND 85) AS invalid_temperature_range,
        count(*) - count(reading_id || sensor_id || recorded_at::VARCHAR) AS null_key_fields
    FROM (SELECT *, count(*) OVER (PARTITION BY reading_id) AS copies FROM fact)
)
SELECT *, if(metric_value = 0, 'pass', 'fail') AS status
FROM (UNPIVOT metrics ON COLUMNS(*) INTO NAME check_name VALUE metric_value)"""

SITE_DAILY_MART = f"{SENSOR_CTES} SELECT * FROM site_mart"

SITE_MART_INCREMENTAL = f"""{SENSOR_CTES}
SELECT * EXCLUDE (after_file), after_file < (SELECT max(file_date) FROM loaded) AS is_stale
FROM site_mart_after_file QUALIFY after_file = max(after_file) OVER (PARTITION BY reading_date, site)"""

MART_RECONCILIATION = f"""{SENSOR_CTES}
SELECT reading_date, coalesce(d.readings_count, 0) AS daily_readings, coalesce(d.alerts_count, 0) AS daily_alerts,
    coalesce(s.readings, 0)::BIGINT AS site_readings, coalesce(s.alerts, 0)::BIGINT AS site_alerts,
    daily_readings = site_readings AND daily_alerts = site_alerts AS agrees
FROM daily_mart d FULL JOIN (
    SELECT reading_date, sum(readings_count) AS readings, sum(alerts_count) AS alerts FROM site_mart GROUP BY 1
) s USING (reading_date)"""

PUBLISHED_SITE_MART = f"""{SENSOR_CTES}
SELECT * EXCLUDE (after_file) FROM site_mart_after_file
WHERE after_file IN (SELECT max(file_date) FROM loaded GROUP BY file_date < DATE '2026-04-10')
QUALIFY after_file = max(after_file) OVER (PARTITION BY reading_date, site)"""
