-- The official winner of every race and the winner's average lap in seconds.
WITH cls AS (
    SELECT race_id, pos, no, driver, total_ms, laps,
           row_number() OVER (PARTITION BY race_id ORDER BY pos, no) AS rn
    FROM race_results WHERE pos > 0
)
SELECT race_id, no, total_ms, laps, CASE WHEN laps <> 0 THEN total_ms / laps / 1000 END AS avg_secs
FROM cls WHERE rn = 1
