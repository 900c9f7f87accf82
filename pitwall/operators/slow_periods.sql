-- Runs of laps on which the typical car took at least 20 % longer than usual.
WITH laps AS (
    SELECT race_id, no, lap, min(time_ms) AS ms, coalesce(bool_or(pit), false) AS pit FROM (
        SELECT race_id, no, lap, pit, time_ms FROM race_history WHERE lap = 1
        UNION ALL
        SELECT race_id, no, lap, pit, time_ms FROM lap_times WHERE session = 'r' AND lap > 1
    ) WHERE no IS NOT NULL GROUP BY race_id, no, lap
),
by_lap AS (SELECT race_id, lap, quantile_disc(ms, 0.5) AS lap_ms FROM laps WHERE lap > 1 AND NOT pit AND ms IS NOT NULL GROUP BY race_id, lap),
usual AS (SELECT race_id, quantile_disc(lap_ms, 0.5) AS usual_ms FROM by_lap GROUP BY race_id),
slow AS (
    SELECT b.*, u.usual_ms, lap - row_number() OVER (PARTITION BY b.race_id ORDER BY lap) AS run
    FROM by_lap b JOIN usual u ON b.race_id = u.race_id WHERE lap_ms * 100 >= usual_ms * 120
)
SELECT race_id, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps, usual_ms, CAST(sum(lap_ms - usual_ms) AS BIGINT) AS lost_ms
FROM slow GROUP BY race_id, usual_ms, run
