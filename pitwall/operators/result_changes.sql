-- Order at the flag next to the official one, and the time added to every car's laps.
WITH results AS (
    SELECT DISTINCT race_id, no, driver, status, pos, laps, total_ms FROM race_results
    WHERE no IS NOT NULL AND (pos IS NOT NULL OR status = 'DQ')
),
last_laps AS (
    SELECT race_id, no, lap, min(pos) AS pos FROM lap_chart WHERE pos IS NOT NULL GROUP BY race_id, no, lap
    QUALIFY lap = max(lap) OVER (PARTITION BY race_id, no)
),
times AS (
    SELECT race_id, no, lap, min(time_ms) AS ms, max(time_ms) AS most FROM (
        SELECT race_id, no, lap, time_ms FROM race_history WHERE lap = 1
        UNION ALL
        SELECT race_id, no, lap, time_ms FROM lap_times WHERE session = 'r' AND lap > 1
    ) GROUP BY race_id, no, lap
),
road AS (
    SELECT r.*, rank() OVER (PARTITION BY r.race_id ORDER BY l.lap DESC, l.pos) AS road_pos
    FROM results r JOIN last_laps l ON l.race_id = r.race_id AND l.no = r.no
)
SELECT race_id, no, driver, status, road_pos, pos, road_pos - pos AS gained,
       total_ms - (SELECT CASE WHEN count(*) = r.laps THEN CAST(sum(ms) AS BIGINT) END FROM times t
                   WHERE t.race_id = r.race_id AND t.no = r.no AND t.lap <= r.laps AND ms = most) AS penalty_ms
FROM road r
