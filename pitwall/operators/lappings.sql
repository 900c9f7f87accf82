-- Laps at whose end a car was further behind the leader, in laps, than ever before.
WITH times AS (
    SELECT race_id, no, lap, min(time_ms) AS ms, max(time_ms) AS most FROM (
        SELECT race_id, no, lap, time_ms FROM race_history WHERE lap = 1
        UNION ALL
        SELECT race_id, no, lap, time_ms FROM lap_times WHERE session = 'r' AND lap > 1
    ) WHERE no IS NOT NULL GROUP BY race_id, no, lap
),
elapsed AS (
    SELECT race_id, no, lap, sum(ms) OVER car AS ms FROM times WHERE ms = most
    WINDOW car AS (PARTITION BY race_id, no ORDER BY lap) QUALIFY count(*) OVER car = lap
),
behind AS (
    SELECT c.race_id, c.no, c.lap, max(o.lap) - c.lap AS laps_down
    FROM elapsed c JOIN elapsed o ON o.race_id = c.race_id AND o.ms <= c.ms GROUP BY c.race_id, c.no, c.lap
)
SELECT b.* FROM behind b
WHERE laps_down > 0
  AND NOT EXISTS (SELECT 1 FROM behind e WHERE e.race_id = b.race_id AND e.no = b.no AND e.lap < b.lap AND e.laps_down >= b.laps_down)
