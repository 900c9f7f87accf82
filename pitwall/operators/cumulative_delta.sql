-- Running sum per car of the lap deltas over laps up to this one, to 3 decimals.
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
),
avg AS (SELECT race_id, CASE WHEN n > 0 THEN CAST((2 * total_ms + n) // (2 * n) AS BIGINT) END AS avg_ms FROM leader),
d AS (
    SELECT l.race_id, l.no, l.lap, a.avg_ms - l.time_ms AS diff_ms
    FROM laps l LEFT JOIN avg a ON l.race_id = a.race_id WHERE l.no IS NOT NULL
)
SELECT race_id, no, lap,
       CAST(sum(diff_ms) OVER (PARTITION BY race_id, no ORDER BY lap RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 1000 AS cum_diff
FROM d
