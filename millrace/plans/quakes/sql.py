"""DuckDB reference queries that the tests use to verify the Spark earthquake jobs."""

from millrace.functions.sql import instant, number, trim

QUAKE_CTES = f"""
WITH listings AS (
    SELECT *, {instant(trim('"time"'))} AS happened_at, happened_at::DATE AS event_date,
        {number(trim("mag"))} AS magnitude, coalesce(mag <> '' AND magnitude IS NULL, false) AS bad_magnitude,
        fetched_at = max(fetched_at) OVER (PARTITION BY feed_date) AS is_latest
    FROM quake_feed
), calendar AS (
    SELECT unnest(generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY))::DATE AS feed_date FROM quake_feed
)"""

OPERATIONAL_TABLE = """
SELECT nullif(COLUMNS(*), '') FROM (
    SELECT "time", latitude, longitude, depth, mag, magtype AS mag_type, nst, gap, dmin, rms, net, id, updated,
        place, type, horizontalerror AS horizontal_error, deptherror AS depth_error, magerror AS mag_error,
        magnst AS mag_nst, status, locationsource AS location_source, magsource AS mag_source
    FROM quake_feed
)"""

RELOAD_COUNTS = f"""{QUAKE_CTES}
SELECT feed_date AS load_date, count(DISTINCT fetched_at) AS load_count, count(*) FILTER (is_latest) AS stored_rows,
    count(*) FILTER (NOT is_latest) AS replaced_rows, count(DISTINCT id) FILTER (is_latest AND id <> '') AS stored_ids
FROM listings GROUP BY 1"""

DAILY_COUNTS = f"""{QUAKE_CTES}
SELECT event_date AS "date", count(*) AS "count" FROM listings WHERE event_date IS NOT NULL GROUP BY 1"""

DAILY_MEANS = f"""{QUAKE_CTES}
SELECT event_date AS "date", avg(magnitude) AS "avg"
FROM listings WHERE event_date IS NOT NULL GROUP BY 1 HAVING NOT bool_or(bad_magnitude)"""

DOWNLOAD_MART = f"""{QUAKE_CTES}
SELECT feed_date AS "date", fetched_at, count(*) AS event_count, avg(magnitude) AS avg_mag
FROM listings WHERE event_date = feed_date GROUP BY 1, 2
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY feed_date)"""

BACKFILL_REPORT = f"""{QUAKE_CTES}, chosen AS (
    SELECT feed_date, fetched_at, count(*) AS row_count, fetched_at < TIMESTAMPTZ '2026-04-20 00:00:00Z' AS early
    FROM quake_feed GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY feed_date ORDER BY early DESC, fetched_at DESC) = 1
)
SELECT feed_date, CASE WHEN early THEN 'present' WHEN NOT early THEN 'backfilled' ELSE 'unavailable' END AS state,
    fetched_at, coalesce(row_count, 0) AS row_count
FROM calendar LEFT JOIN chosen USING (feed_date)"""

LOCAL_DAY_STATS = f"""{QUAKE_CTES}
SELECT timezone('Europe/Berlin', happened_at)::DATE AS local_date, count(*) AS event_count, avg(magnitude) AS avg_mag
FROM listings WHERE happened_at IS NOT NULL GROUP BY 1"""

LATEST_REVISIONS = f"""
SELECT id, revised_at AS updated, "time", mag, status, count(*) OVER (PARTITION BY id) AS listing_count
FROM (SELECT *, {instant(trim("updated"))} AS revised_at FROM quake_feed WHERE id <> '')
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY revised_at DESC NULLS LAST, fetched_at DESC, "time" DESC NULLS LAST, mag DESC NULLS LAST,
        status DESC NULLS LAST
) = 1"""

QUALITY_AUDIT = f"""{QUAKE_CTES}, metrics AS (
    SELECT feed_date, count(DISTINCT id) FILTER (copies > 1 AND id <> '') AS duplicate_event_ids,
        count(*) FILTER (coalesce(id, '') = '' OR coalesce("time", '') = '') AS null_key_fields,
        count(*) FILTER ("time" <> '' AND event_date IS NULL) AS unreadable_time,
        count(*) FILTER (bad_magnitude) AS unreadable_mag,
        count(*) FILTER (event_date <> feed_date) AS outside_feed_date
    FROM (SELECT *, count(*) OVER (PARTITION BY feed_date, id) AS copies FROM listings) GROUP BY 1
)
SELECT *, if(metric_value = 0, 'pass', 'fail') AS status
FROM (UNPIVOT metrics ON COLUMNS(* EXCLUDE (feed_date)) INTO NAME check_name VALUE metric_value)"""

REPUBLISHED_RANGE = f"""{QUAKE_CTES}, days AS (
    SELECT event_date AS date, event_date >= DATE '2026-04-01' AND event_date < DATE '2026-04-24' AS in_range,
        count(*) AS new_count, avg(magnitude) AS new_avg, bool_or(bad_magnitude) AS fails,
        count(*) FILTER (early) AS old_count,
        CASE WHEN NOT bool_or(bad_magnitude AND early) THEN avg(magnitude) FILTER (early) END AS old_avg
    FROM (SELECT *, fetched_at < TIMESTAMPTZ '2026-04-15 00:00:00+00' AS early FROM listings)
    WHERE event_date IS NOT NULL GROUP BY event_date
)
SELECT date, if(in_range, new_count, old_count) AS count, if(in_range AND NOT fails, new_avg, old_avg) AS avg,
    CASE WHEN NOT in_range THEN 'kept' WHEN fails THEN 'avg_failed' ELSE 'published' END AS outcome
FROM days WHERE in_range OR old_count > 0"""
