-- Official race time against the sum of recorded lap times per car.
WITH laps AS (
    SELECT race_id, no, lap, pit, time_ms FROM race_history WHERE lap = 1
    UNION ALL
    SELECT race_id, no, lap, pit, time_ms FROM lap_times WHERE session = 'r' AND lap > 1
),
s AS (
    SELECT race_id, no, count(*) AS found_laps, count(*) - count(time_ms) AS null_times,
           CAST(sum(time_ms) AS BIGINT) AS lap_sum_ms
    FROM laps WHERE no IS NOT NULL GROUP BY race_id, no
)
SELECT r.race_id, r.no, r.status, r.laps AS official_laps, coalesce(s.found_laps, 0) AS found_laps,
       coalesce(s.null_times, 0) AS null_times, s.lap_sum_ms, r.total_ms, r.total_ms - s.lap_sum_ms AS diff_ms
FROM race_results r LEFT JOIN s ON r.race_id = s.race_id AND r.no = s.no
WHERE r.total_ms IS NOT NULL
