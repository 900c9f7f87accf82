-- Rows re-keyed and total rows per table when 2011 races move to 2041.
SELECT 'races' AS "table", count(*) FILTER (WHERE substr(race_id, 5, 4) = '2011') AS rekeyed, count(*) AS rows FROM races
UNION ALL SELECT 'fuel' AS "table", count(*) FILTER (WHERE substr(race_id, 5, 4) = '2011') AS rekeyed, count(*) AS rows FROM fuel
UNION ALL SELECT 'drivers' AS "table", count(*) FILTER (WHERE substr(race_id, 5, 4) = '2011') AS rekeyed, count(*) AS rows FROM drivers
UNION ALL SELECT 'lap_times' AS "table", count(*) FILTER (WHERE substr(race_id, 5, 4) = '2011') AS rekeyed, count(*) AS rows FROM lap_times
UNION ALL SELECT 'race_history' AS "table", count(*) FILTER (WHERE substr(race_id, 5, 4) = '2011') AS rekeyed, count(*) AS rows FROM race_history
UNION ALL SELECT 'lap_chart' AS "table", count(*) FILTER (WHERE substr(race_id, 5, 4) = '2011') AS rekeyed, count(*) AS rows FROM lap_chart
UNION ALL SELECT 'race_results' AS "table", count(*) FILTER (WHERE substr(race_id, 5, 4) = '2011') AS rekeyed, count(*) AS rows FROM race_results
