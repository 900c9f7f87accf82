-- The first ten classified finishers of every race.
WITH cls AS (
    SELECT race_id, pos, no, driver, total_ms, laps,
           row_number() OVER (PARTITION BY race_id ORDER BY pos, no) AS rn
    FROM race_results WHERE pos > 0
)
SELECT race_id, pos, no, driver, total_ms, laps FROM cls WHERE rn <= 10
