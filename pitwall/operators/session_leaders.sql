-- Every lap that was the fastest of its practice or qualifying session when it ended.
WITH laps AS (
    SELECT race_id, session, no, lap, time_ms,
           CAST(epoch(CAST(time_of_day AS TIME)) * 1000 AS BIGINT) AS printed_ms,
           -- Every time of day starts a new run; so does a lap without any time.
           count(*) FILTER (WHERE time_ms IS NULL) OVER (PARTITION BY race_id, session, no ORDER BY lap) AS run
    FROM lap_times WHERE session <> 'r' AND no IS NOT NULL
),
ended AS (
    SELECT *, max(printed_ms) OVER (PARTITION BY race_id, session, no, run)
              + sum(time_ms) OVER (PARTITION BY race_id, session, no, run ORDER BY lap) AS clock_ms
    FROM laps
),
led AS (
    SELECT *, min(time_ms) OVER (
        PARTITION BY race_id, session ORDER BY clock_ms, time_ms, no, lap ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS best
    FROM ended WHERE time_ms IS NOT NULL AND clock_ms IS NOT NULL QUALIFY best IS NULL OR time_ms < best
)
SELECT race_id, session, no, lap,
       printf('%02d:%02d:%02d.%03d', CAST(clock_ms // 3600000 AS BIGINT), CAST(clock_ms // 60000 % 60 AS BIGINT),
              CAST(clock_ms // 1000 % 60 AS BIGINT), CAST(clock_ms % 1000 AS BIGINT)) AS clock,
       time_ms, best - time_ms AS gain_ms,
       CAST(lead(clock_ms) OVER (PARTITION BY race_id, session ORDER BY clock_ms, time_ms, no, lap) - clock_ms AS BIGINT) AS held_ms
FROM led
