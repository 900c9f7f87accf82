-- Race header for charts: round, date, epoch seconds and title.
SELECT race_id, rd, date, gp, laps, CAST(date - DATE '1970-01-01' AS BIGINT) * 86400 AS epoch,
       gp || ' Grand Prix ' || strftime(date, '%Y') AS title
FROM races
