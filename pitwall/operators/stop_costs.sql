-- Laps into and out of the pits against the car's usual lap.
WITH laps AS (
    SELECT race_id, no, lap, min(time_ms) AS ms, coalesce(bool_or(pit), false) AS pit FROM (
        SELECT race_id, no, lap, pit, time_ms FROM race_history WHERE lap = 1
        UNION ALL
        SELECT race_id, no, lap, pit, time_ms FROM lap_times WHERE session = 'r' AND lap > 1
    ) WHERE no IS NOT NULL GROUP BY race_id, no, lap
),
usual AS (
    SELECT l.race_id, l.no, quantile_disc(l.ms, 0.5) AS usual_ms FROM (
        SELECT *, lag(pit, 1, false) OVER (PARTITION BY race_id, no ORDER BY lap) AS leaves FROM laps
    ) l WHERE l.lap > 1 AND NOT l.pit AND NOT l.leaves AND l.ms IS NOT NULL GROUP BY l.race_id, l.no
)
SELECT s.race_id, s.no, s.lap, s.ms AS in_ms, o.ms AS out_ms, u.usual_ms, s.ms + o.ms - 2 * u.usual_ms AS lost_ms
FROM laps s
LEFT JOIN laps o ON o.race_id = s.race_id AND o.no = s.no AND o.lap = s.lap + 1
LEFT JOIN usual u ON u.race_id = s.race_id AND u.no = s.no
WHERE s.pit
