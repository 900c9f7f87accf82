-- Race laps with the time as a fraction of a day.
WITH laps AS (
    SELECT race_id, no, lap, pit, time_ms FROM race_history WHERE lap = 1
    UNION ALL
    SELECT race_id, no, lap, pit, time_ms FROM lap_times WHERE session = 'r' AND lap > 1
)
SELECT race_id, no, lap, pit, time_ms / 86400000 AS jtime FROM laps
