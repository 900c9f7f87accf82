-- Practice runs of at least five timed laps between two visits to the pits.
WITH laps AS (
    SELECT race_id, session, no, lap, min(time_ms) AS ms, coalesce(bool_or(pit), false) AS pit
    FROM lap_times WHERE session IN ('p1', 'p2', 'p3') AND no IS NOT NULL GROUP BY race_id, session, no, lap
),
exits AS (
    SELECT *, ms IS NULL OR coalesce(lag(pit) OVER (PARTITION BY race_id, session, no ORDER BY lap), false) AS leaves FROM laps
),
runs AS (SELECT *, count(*) FILTER (WHERE leaves) OVER (PARTITION BY race_id, session, no ORDER BY lap) AS run FROM exits)
SELECT race_id, session, no, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       min(ms) AS best_ms, quantile_disc(ms, 0.5) AS usual_ms, round(regr_slope(ms / 1000.0, lap), 9) AS slope_secs,
       rank() OVER (PARTITION BY race_id, session ORDER BY quantile_disc(ms, 0.5)) AS pace_pos
FROM runs WHERE ms IS NOT NULL AND NOT pit GROUP BY race_id, session, no, run HAVING count(*) >= 5
