-- Lap times in seconds of the top ten classified cars of every race.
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
)
SELECT race_id, pos, no, label, lap, CAST(idx AS INTEGER) AS idx, time_ms / 1000 AS secs FROM s
