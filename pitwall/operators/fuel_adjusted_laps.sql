-- Top-ten lap times corrected for the fuel load still on board.
WITH laps AS (
    SELECT race_id, no, lap, pit, time_ms FROM race_history WHERE lap = 1
    UNION ALL
    SELECT race_id, no, lap, pit, time_ms FROM lap_times WHERE session = 'r' AND lap > 1
),
cls AS (
    SELECT race_id, pos, no, driver, total_ms, laps,
           row_number() OVER (PARTITION BY race_id ORDER BY pos, no) AS rn
    FROM race_results WHERE pos > 0
),
s AS (
    SELECT c.race_id, c.pos, c.no, substr(c.driver, 4) AS label, l.lap, l.time_ms,
           row_number() OVER (PARTITION BY l.race_id, l.no ORDER BY l.lap, l.time_ms) AS idx,
           sum(l.time_ms) OVER (PARTITION BY l.race_id, l.no ORDER BY l.lap, l.time_ms
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
    FROM laps l JOIN cls c ON l.race_id = c.race_id AND l.no = c.no
    WHERE c.rn <= 10 AND l.time_ms IS NOT NULL
),
win AS (SELECT race_id, laps AS l FROM cls WHERE rn = 1),
f AS (
    SELECT race_id, CAST(fuel_consumption_kg * 100 AS BIGINT) AS cons_c, CAST(fuel_effect_10kg * 100 AS BIGINT) AS eff_c
    FROM (SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY fuel_consumption_kg, fuel_effect_10kg) AS rn FROM fuel)
    WHERE rn = 1
)
SELECT s.race_id, s.pos, s.no, s.label, s.lap, CAST(s.idx AS INTEGER) AS idx, s.time_ms / 1000 AS secs,
       CAST(s.time_ms * 100 - coalesce(f.eff_c * f.cons_c, 0) * (w.l - s.idx) AS DOUBLE) / 100000 AS adj_secs
FROM s LEFT JOIN win w ON s.race_id = w.race_id LEFT JOIN f ON s.race_id = f.race_id
