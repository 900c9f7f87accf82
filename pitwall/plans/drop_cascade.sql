-- Rows removed and kept per table when every 2011 race is dropped.
SELECT 'races' AS "table", count(*) FILTER (WHERE substr(race_id, 5, 4) = '2011') AS removed, count(*) FILTER (WHERE race_id IS NULL OR substr(race_id, 5, 4) <> '2011') AS kept FROM races
UNION ALL SELECT 'fuel' AS "table", count(*) FILTER (WHERE substr(race_id, 5, 4) = '2011') AS removed, count(*) FILTER (WHERE race_id IS NULL OR substr(race_id, 5, 4) <> '2011') AS kept FROM fuel
UNION ALL SELECT 'drivers' AS "table", count(*) FILTER (WHERE substr(race_id, 5, 4) = '2011') AS removed, count(*) FILTER (WHERE race_id IS NULL OR substr(race_id, 5, 4) <> '2011') AS kept FROM drivers
UNION ALL SELECT 'lap_times' AS "table", count(*) FILTER (WHERE substr(race_id, 5, 4) = '2011') AS removed, count(*) FILTER (WHERE race_id IS NULL OR substr(race_id, 5, 4) <> '2011') AS kept FROM lap_times
UNION ALL SELECT 'race_history' AS "table", count(*) FILTER (WHERE substr(race_id, 5, 4) = '2011') AS removed, count(*) FILTER (WHERE race_id IS NULL OR substr(race_id, 5, 4) <> '2011') AS kept FROM race_history
UNION ALL SELECT 'lap_chart' AS "table", count(*) FILTER (WHERE substr(race_id, 5, 4) = '2011') AS removed, count(*) FILTER (WHERE race_id IS NULL OR substr(race_id, 5, 4) <> '2011') AS kept FROM lap_chart
UNION ALL SELECT 'race_results' AS "table", count(*) FILTER (WHERE substr(race_id, 5, 4) = '2011') AS removed, count(*) FILTER (WHERE race_id IS NULL OR substr(race_id, 5, 4) <> '2011') AS kept FROM race_results
