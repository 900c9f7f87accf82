-- Every race lap: lap 1 from the history chart, later laps from the race lap sheet.
WITH laps AS (
    SELECT race_id, no, lap, pit, time_ms FROM race_history WHERE lap = 1
    UNION ALL
    SELECT race_id, no, lap, pit, time_ms FROM lap_times WHERE session = 'r' AND lap > 1
)
SELECT race_id, no, lap, pit, time_ms FROM laps
