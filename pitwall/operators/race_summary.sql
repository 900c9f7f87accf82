-- One line per race: winner, race time, podium and fastest lap.
WITH cls AS (
    SELECT race_id, pos, no, driver, total_ms, laps,
           row_number() OVER (PARTITION BY race_id ORDER BY pos, no) AS rn
    FROM race_results WHERE pos > 0
),
p AS (
    SELECT race_id,
           max(CASE WHEN rn = 1 THEN no END) AS winner_no, max(CASE WHEN rn = 1 THEN driver END) AS winner,
           max(CASE WHEN rn = 1 THEN total_ms END) AS race_ms,
           max(CASE WHEN rn = 2 THEN no END) AS second_no, max(CASE WHEN rn = 3 THEN no END) AS third_no
    FROM cls WHERE rn <= 3 GROUP BY race_id
),
f AS (
    SELECT race_id, no AS fastest_no, best_ms AS fastest_ms, on_lap AS fastest_lap FROM (
        SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY best_ms, no) AS rn
        FROM race_results WHERE best_ms IS NOT NULL
    ) WHERE rn = 1
)
SELECT r.race_id, r.gp, r.date, p.winner_no, p.winner, p.race_ms, p.second_no, p.third_no,
       f.fastest_no, f.fastest_ms, f.fastest_lap
FROM races r JOIN p ON r.race_id = p.race_id LEFT JOIN f ON r.race_id = f.race_id
