-- Row counts of every stored table.
SELECT 'races' AS "table", count(*) AS rows FROM races
UNION ALL SELECT 'fuel', count(*) FROM fuel
UNION ALL SELECT 'drivers', count(*) FROM drivers
UNION ALL SELECT 'lap_times', count(*) FROM lap_times
UNION ALL SELECT 'race_history', count(*) FROM race_history
UNION ALL SELECT 'lap_chart', count(*) FROM lap_chart
UNION ALL SELECT 'race_results', count(*) FROM race_results
