-- How often every driver finished as the first of the own team.
WITH cars AS (
    SELECT * FROM (
        SELECT race_id, no, pos, entrant, driver, row_number() OVER (PARTITION BY race_id, no ORDER BY pos, entrant, driver) AS rn
        FROM race_results WHERE pos > 0
    ) WHERE rn = 1
),
placed AS (
    SELECT *, min(pos) OVER (PARTITION BY race_id, entrant) AS best, count(*) OVER (PARTITION BY race_id, entrant) AS cars FROM cars
)
SELECT substr(race_id, 5, 4) AS season, entrant, driver, count(*) AS races, count(*) FILTER (pos = best) AS ahead
FROM placed WHERE cars > 1 AND entrant IS NOT NULL GROUP BY ALL
