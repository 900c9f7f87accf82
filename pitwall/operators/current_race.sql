-- As-of lookup of the current race weekend for three dates.
WITH dates AS (SELECT * FROM (VALUES (DATE '2015-01-01'), (DATE '2020-06-15'), (DATE '2030-12-31')) t(as_of)),
r AS (
    SELECT *, CAST(date - INTERVAL (CASE WHEN trim(gp) = 'Monaco' THEN 3 ELSE 2 END) DAY AS DATE) AS weekend_start
    FROM races
),
chosen AS (
    SELECT as_of, coalesce((SELECT max(date) FROM r WHERE weekend_start <= as_of), (SELECT min(date) FROM r)) AS d
    FROM dates
)
SELECT c.as_of, r.rd, substr(r.race_id, 1, 3) AS id, substr(r.race_id, 5, 4) AS season, r.gp AS page
FROM chosen c JOIN r ON r.date = c.d
