-- Per race and car totals as hh:mm:ss.fff text; the mean rounded half up to 1 ms.
WITH laps AS (
    SELECT race_id, no, lap, pit, time_ms FROM race_history WHERE lap = 1
    UNION ALL
    SELECT race_id, no, lap, pit, time_ms FROM lap_times WHERE session = 'r' AND lap > 1
),
agg AS (
    SELECT race_id, no, count(*) AS laps, sum(time_ms) AS total_ms, count(time_ms) AS n, min(time_ms) AS fastest_ms
    FROM laps WHERE no IS NOT NULL GROUP BY race_id, no
),
r AS (
    SELECT race_id, no, laps, CAST(total_ms AS BIGINT) AS t,
           CASE WHEN n > 0 THEN CAST((2 * total_ms + n) // (2 * n) AS BIGINT) END AS a,
           fastest_ms AS f
    FROM agg
)
SELECT race_id, no, laps,
  CASE WHEN t IS NOT NULL THEN printf('%02d:%02d:%02d.%03d', t // 3600000, (t // 60000) % 60, (t // 1000) % 60, t % 1000) END AS total,
  CASE WHEN a IS NOT NULL THEN printf('%02d:%02d:%02d.%03d', a // 3600000, (a // 60000) % 60, (a // 1000) % 60, a % 1000) END AS avg,
  CASE WHEN f IS NOT NULL THEN printf('%02d:%02d:%02d.%03d', f // 3600000, (f // 60000) % 60, (f // 1000) % 60, f % 1000) END AS fastest
FROM r
