-- Per race, the car with most laps in least lap time, with its mean lap rounded half up to 1 ms.
WITH laps AS (
    SELECT race_id, no, lap, pit, time_ms FROM race_history WHERE lap = 1
    UNION ALL
    SELECT race_id, no, lap, pit, time_ms FROM lap_times WHERE session = 'r' AND lap > 1
),
agg AS (
    SELECT race_id, no, count(*) AS laps, sum(time_ms) AS total_ms, count(time_ms) AS n, min(time_ms) AS fastest_ms
    FROM laps WHERE no IS NOT NULL GROUP BY race_id, no
),
leader AS (
    SELECT race_id, no, laps, total_ms, n FROM (
        SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY laps DESC, total_ms ASC NULLS LAST, no) AS rn FROM agg
    ) WHERE rn = 1
)
SELECT race_id, no, laps, CAST(total_ms AS BIGINT) AS total_ms,
       CASE WHEN n > 0 THEN CAST((2 * total_ms + n) // (2 * n) AS BIGINT) END AS avg_ms
FROM leader
