-- Race laps on which the lap sheet and the history chart disagree.
WITH sheet AS (SELECT race_id, no, lap, min(time_ms) AS ms FROM lap_times WHERE session = 'r' AND lap > 1 GROUP BY ALL),
chart AS (
    SELECT race_id, no, lap, min(time_ms) AS ms, count(DISTINCT time_ms) AS times
    FROM race_history WHERE lap > 1 AND no IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT coalesce(s.race_id, c.race_id) AS race_id, coalesce(s.no, c.no) AS no, coalesce(s.lap, c.lap) AS lap,
           CASE WHEN c.race_id IS NULL THEN 'not in history' WHEN s.race_id IS NULL THEN 'not on sheet'
                WHEN s.ms IS NULL OR c.ms IS NULL THEN 'no time' WHEN c.times > 1 THEN 'several times'
                WHEN s.ms <> c.ms THEN 'time differs' END AS issue,
           s.ms AS sheet_ms, c.ms AS history_ms, s.ms - c.ms AS diff_ms
    FROM sheet s FULL JOIN chart c ON s.race_id = c.race_id AND s.no = c.no AND s.lap = c.lap
)
SELECT * FROM compared
WHERE issue IS NOT NULL AND race_id IN (SELECT race_id FROM sheet) AND race_id IN (SELECT race_id FROM chart)
