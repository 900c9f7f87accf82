-- Places won and lost on the road and by the car's own pit stops.
WITH laps AS (
    SELECT race_id, no, lap, min(time_ms) AS ms, coalesce(bool_or(pit), false) AS pit FROM (
        SELECT race_id, no, lap, pit, time_ms FROM race_history WHERE lap = 1
        UNION ALL
        SELECT race_id, no, lap, pit, time_ms FROM lap_times WHERE session = 'r' AND lap > 1
    ) WHERE no IS NOT NULL GROUP BY race_id, no, lap
),
chart AS (
    SELECT c.race_id, c.no, c.lap, min(c.pos) AS pos, coalesce(bool_or(l.pit), false) AS pit
    FROM lap_chart c LEFT JOIN laps l ON l.race_id = c.race_id AND l.no = c.no AND l.lap = c.lap
    WHERE c.no IS NOT NULL AND c.pos IS NOT NULL GROUP BY c.race_id, c.no, c.lap
),
gains AS (
    SELECT *, coalesce(lag(pos) OVER car - pos, 0) AS gain, pit OR lag(pit, 1, false) OVER car AS stopped
    FROM chart WINDOW car AS (PARTITION BY race_id, no ORDER BY lap)
)
SELECT race_id, no, arg_min(pos, lap) AS first_pos, arg_max(pos, lap) AS last_pos,
       CAST(sum(CASE WHEN gain > 0 AND NOT stopped THEN gain ELSE 0 END) AS BIGINT) AS won,
       CAST(sum(CASE WHEN gain < 0 AND NOT stopped THEN -gain ELSE 0 END) AS BIGINT) AS lost,
       CAST(sum(CASE WHEN stopped THEN gain ELSE 0 END) AS BIGINT) AS by_stops
FROM gains GROUP BY race_id, no
