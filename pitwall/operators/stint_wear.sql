-- Slope of lap times over each stint, with the effect of burning fuel taken out.
WITH laps AS (
    SELECT DISTINCT * FROM (
        SELECT race_id, no, lap, pit, time_ms FROM race_history WHERE lap = 1
        UNION ALL
        SELECT race_id, no, lap, pit, time_ms FROM lap_times WHERE session = 'r' AND lap > 1
    ) WHERE no IS NOT NULL
),
stops AS (SELECT DISTINCT race_id, no, lap FROM laps WHERE pit),
numbered AS (
    SELECT l.*, 1 + (SELECT count(*) FROM stops s WHERE s.race_id = l.race_id AND s.no = l.no AND s.lap < l.lap) AS stint FROM laps l
),
counted AS (
    SELECT * FROM (SELECT *, min(lap) OVER (PARTITION BY race_id, no, stint) AS first_lap FROM numbered)
    WHERE time_ms IS NOT NULL AND NOT pit AND lap > first_lap
),
slopes AS (
    SELECT race_id, no, stint, count(*) AS laps, regr_slope(time_ms / 1000.0, lap) AS slope
    FROM counted GROUP BY race_id, no, stint HAVING count(DISTINCT lap) > 1
),
burnt AS (
    SELECT race_id, CAST(fuel_effect_10kg AS DOUBLE) / 10 * CAST(fuel_consumption_kg AS DOUBLE) AS gain FROM (
        SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY fuel_consumption_kg, fuel_effect_10kg) AS rn FROM fuel
    ) WHERE rn = 1
)
SELECT s.race_id, s.no, s.stint, s.laps, round(s.slope, 9) AS slope_secs, coalesce(b.gain, 0) AS fuel_secs,
       round(s.slope + coalesce(b.gain, 0), 9) AS wear_secs
FROM slopes s LEFT JOIN burnt b ON s.race_id = b.race_id
