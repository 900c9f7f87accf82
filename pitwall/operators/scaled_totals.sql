-- Race-sheet laps after lap 1 per car: count, and summed seconds / 58 rounded half up to 3 decimals.
WITH a AS (
    SELECT race_id, no, count(*) AS laps, sum(time_ms) AS s
    FROM lap_times WHERE session = 'r' AND lap > 1 GROUP BY race_id, no
)
SELECT race_id, no, laps, CAST((2 * s + 58) // 116 AS BIGINT) / 1000 AS total FROM a
