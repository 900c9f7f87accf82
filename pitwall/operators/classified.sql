-- Classified finishers of every race.
SELECT race_id, pos, no, driver, total_ms, laps FROM race_results WHERE pos > 0
