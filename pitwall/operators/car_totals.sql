-- Per race and car: lap count, total, mean and fastest lap in seconds.
WITH laps AS (
    SELECT race_id, no, lap, pit, time_ms FROM race_history WHERE lap = 1
    UNION ALL
    SELECT race_id, no, lap, pit, time_ms FROM lap_times WHERE session = 'r' AND lap > 1
),
agg AS (
    SELECT race_id, no, count(*) AS laps, sum(time_ms) AS total_ms, count(time_ms) AS n, min(time_ms) AS fastest_ms
    FROM laps WHERE no IS NOT NULL GROUP BY race_id, no
)
SELECT race_id, no, laps, total_ms / 1000 AS total, total_ms / n / 1000 AS avg, fastest_ms / 1000 AS fastest FROM agg
