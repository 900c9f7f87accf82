-- Every race lap for CSV export: pit as P or NULL, time as hh:mm:ss.fff.
WITH laps AS (
    SELECT race_id, no, lap, pit, time_ms FROM race_history WHERE lap = 1
    UNION ALL
    SELECT race_id, no, lap, pit, time_ms FROM lap_times WHERE session = 'r' AND lap > 1
)
SELECT race_id, no, lap, CASE WHEN pit THEN 'P' END AS pit,
       CASE WHEN time_ms IS NOT NULL THEN printf('%02d:%02d:%02d.%03d', time_ms // 3600000, (time_ms // 60000) % 60, (time_ms // 1000) % 60, time_ms % 1000) END AS time
FROM laps
