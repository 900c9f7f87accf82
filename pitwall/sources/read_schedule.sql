-- The latest document per feed url, flattened to one row per scheduled race (XML parsed with plain string functions).
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, feed_id DESC) AS rn FROM schedule_feed)
    WHERE rn = 1
),
races AS (SELECT feed_id, unnest(regexp_extract_all(xml, '(?s)<Race [^>]*>.*?</Race>', 0)) AS r FROM latest)
SELECT feed_id,
       CAST(regexp_extract(r, '<Race [^>]*season="([^"]*)"', 1) AS INTEGER) AS season,
       CAST(regexp_extract(r, '<Race [^>]*round="([^"]*)"', 1) AS INTEGER) AS rd,
       nullif(regexp_extract(r, '<Race [^>]*url="([^"]*)"', 1), '') AS url,
       nullif(regexp_extract(r, '<RaceName>([^<]*)</RaceName>', 1), '') AS gp,
       nullif(regexp_extract(r, '<Circuit [^>]*circuitId="([^"]*)"', 1), '') AS circuit_id,
       nullif(regexp_extract(r, '<Circuit [^>]*url="([^"]*)"', 1), '') AS circuit_url,
       nullif(regexp_extract(r, '<CircuitName>([^<]*)</CircuitName>', 1), '') AS circuit_name,
       TRY_CAST(regexp_extract(r, '<Location [^>]*lat="([^"]*)"', 1) AS DOUBLE) AS lat,
       TRY_CAST(regexp_extract(r, '<Location [^>]*long="([^"]*)"', 1) AS DOUBLE) AS lon,
       nullif(regexp_extract(r, '<Locality>([^<]*)</Locality>', 1), '') AS locality,
       nullif(regexp_extract(r, '<Country>([^<]*)</Country>', 1), '') AS country,
       TRY_CAST(regexp_extract(r, '<Date>([^<]*)</Date>', 1) AS DATE) AS date,
       nullif(regexp_extract(r, '<Time>([^<]*)</Time>', 1), '') AS start_time_gmt
FROM races
