-- First-practice lap-sheet rows for CSV export: formatted duration, else the printed clock.
SELECT race_id, no, lap, CASE WHEN pit THEN 'P' END AS pit,
       CASE WHEN time_ms IS NOT NULL THEN printf('%02d:%02d:%02d.%03d', time_ms // 3600000, (time_ms // 60000) % 60, (time_ms // 1000) % 60, time_ms % 1000) ELSE time_of_day END AS time
FROM lap_times WHERE session = 'p1'
