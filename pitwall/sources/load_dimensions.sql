-- Rows read, duplicate copies, rejected and loaded rows of the race and fuel dimensions.
WITH rd AS (SELECT DISTINCT * FROM races),
good_races AS (
    SELECT * FROM rd WHERE race_id IS NOT NULL AND rd IS NOT NULL AND date IS NOT NULL AND gp IS NOT NULL
      AND location IS NOT NULL AND start_time_local IS NOT NULL AND start_time_gmt IS NOT NULL
      AND lap_km IS NOT NULL AND lap_mi IS NOT NULL AND laps IS NOT NULL
      AND regexp_matches(race_id, '^[a-z]{3}-[0-9]{4}$')
),
fd AS (SELECT DISTINCT * FROM fuel),
single AS (SELECT race_id FROM fd GROUP BY race_id HAVING count(*) = 1),
good_fuel AS (
    SELECT * FROM fd WHERE race_id IN (SELECT race_id FROM single) AND race_id IN (SELECT race_id FROM good_races)
)
SELECT 'races' AS "table", (SELECT count(*) FROM races) AS rows_read,
       (SELECT count(*) FROM races) - (SELECT count(*) FROM rd) AS duplicates,
       (SELECT count(*) FROM rd) - (SELECT count(*) FROM good_races) AS rows_rejected,
       (SELECT count(*) FROM good_races) AS rows_loaded
UNION ALL
SELECT 'fuel', (SELECT count(*) FROM fuel), (SELECT count(*) FROM fuel) - (SELECT count(*) FROM fd),
       (SELECT count(*) FROM fd) - (SELECT count(*) FROM good_fuel), (SELECT count(*) FROM good_fuel)
