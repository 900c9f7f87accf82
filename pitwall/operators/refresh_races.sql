-- Stored races against the newest schedules (XML parsed with plain string functions).
WITH latest AS (
    SELECT xml FROM (SELECT xml, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, feed_id DESC) AS rn FROM schedule_feed)
    WHERE rn = 1
),
events AS (SELECT unnest(regexp_extract_all(xml, '(?s)<Race [^>]*>.*?</Race>', 0)) AS r FROM latest),
feed AS (
    SELECT regexp_extract(r, '<Race [^>]*season="([^"]*)"', 1) AS season,
           trim(regexp_extract(r, '<RaceName>([^<]*)</RaceName>', 1)) AS event,
           CAST(regexp_extract(r, '<Race [^>]*round="([^"]*)"', 1) AS INTEGER) AS rd,
           TRY_CAST(regexp_extract(r, '<Date>([^<]*)</Date>', 1) AS DATE) AS date,
           nullif(left(regexp_extract(r, '<Time>([^<]*)</Time>', 1), 5), '') AS start_time_gmt
    FROM events
),
stored AS (
    SELECT *, substr(race_id, 5, 4) AS season, trim(gp) || ' Grand Prix' AS event,
           count(*) OVER (PARTITION BY substr(race_id, 5, 4), trim(gp)) AS alike
    FROM races
),
matched AS (
    SELECT s.race_id, any_value(s.rd) AS old_rd, any_value(s.date) AS old_date, any_value(s.start_time_gmt) AS old_start,
           any_value(s.alike) AS alike, count(f.event) AS n, any_value(f.rd) AS rd, any_value(f.date) AS date,
           any_value(f.start_time_gmt) AS start
    FROM stored s LEFT JOIN feed f ON s.season = f.season AND s.event = f.event GROUP BY s.race_id
),
refreshed AS (
    SELECT *, CASE WHEN n = 1 AND alike = 1 THEN coalesce(rd, old_rd) ELSE old_rd END AS new_rd,
           CASE WHEN n = 1 AND alike = 1 THEN coalesce(date, old_date) ELSE old_date END AS new_date,
           CASE WHEN n = 1 AND alike = 1 THEN coalesce(start, old_start) ELSE old_start END AS new_start
    FROM matched
)
SELECT race_id,
       CASE WHEN n = 0 THEN 'missing' WHEN n > 1 OR alike > 1 THEN 'ambiguous'
            WHEN new_rd IS DISTINCT FROM old_rd OR new_date IS DISTINCT FROM old_date OR new_start IS DISTINCT FROM old_start
            THEN 'changed' ELSE 'same' END AS status,
       new_rd AS rd, new_date AS date, new_start AS start_time_gmt, old_rd, old_date, old_start AS old_start_time_gmt
FROM refreshed
