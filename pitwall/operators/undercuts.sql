-- Stops made up to five laps before the car ahead, and the gap to it before and after both stops.
WITH times AS (
    SELECT race_id, no, lap, min(time_ms) AS ms, max(time_ms) AS most, coalesce(bool_or(pit), false) AS pit FROM (
        SELECT race_id, no, lap, pit, time_ms FROM race_history WHERE lap = 1
        UNION ALL
        SELECT race_id, no, lap, pit, time_ms FROM lap_times WHERE session = 'r' AND lap > 1
    ) WHERE no IS NOT NULL GROUP BY race_id, no, lap
),
elapsed AS (
    SELECT race_id, no, lap, CAST(sum(ms) OVER car AS BIGINT) AS ms
    FROM times WHERE lap >= 1 AND ms = most
    WINDOW car AS (PARTITION BY race_id, no ORDER BY lap) QUALIFY count(*) OVER car = lap
),
ahead AS (
    SELECT a.race_id, a.lap, a.no, b.no AS rival_no
    FROM lap_chart a JOIN lap_chart b ON b.race_id = a.race_id AND b.lap = a.lap AND b.pos < a.pos
    QUALIFY row_number() OVER (PARTITION BY a.race_id, a.lap, a.no, a.pos ORDER BY b.pos DESC, b.no) = 1
),
answered AS (
    SELECT s.race_id, s.no, s.lap, h.rival_no, min(r.lap) AS rival_lap
    FROM times s
    JOIN ahead h ON h.race_id = s.race_id AND h.no = s.no AND h.lap = s.lap - 1
    JOIN times r ON r.race_id = s.race_id AND r.no = h.rival_no AND r.pit AND r.lap BETWEEN s.lap AND s.lap + 5
    WHERE s.pit GROUP BY s.race_id, s.no, s.lap, h.rival_no HAVING min(r.lap) > s.lap
)
SELECT a.race_id, a.no, a.lap, a.rival_no, a.rival_lap, b.ms - rb.ms AS before_ms, e.ms - re.ms AS after_ms, e.ms < re.ms AS worked
FROM answered a
LEFT JOIN elapsed b ON b.race_id = a.race_id AND b.no = a.no AND b.lap = a.lap - 1
LEFT JOIN elapsed rb ON rb.race_id = a.race_id AND rb.no = a.rival_no AND rb.lap = a.lap - 1
LEFT JOIN elapsed e ON e.race_id = a.race_id AND e.no = a.no AND e.lap = a.rival_lap + 1
LEFT JOIN elapsed re ON re.race_id = a.race_id AND re.no = a.rival_no AND re.lap = a.rival_lap + 1
