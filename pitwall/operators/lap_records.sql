-- Race weekends whose fastest lap beat all earlier ones at their venue.
WITH timed AS (
    SELECT l.race_id, r.date, l.session, l.no, l.lap, l.time_ms, k.kind
    FROM lap_times l JOIN races r ON l.race_id = r.race_id
    JOIN (VALUES ('race'), ('any')) k(kind) ON k.kind = 'any' OR l.session = 'r'
    WHERE l.time_ms IS NOT NULL
),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY race_id, kind ORDER BY time_ms, session, no, lap) AS rn FROM timed
    ) WHERE rn = 1
),
ranked AS (
    SELECT *, min(time_ms) OVER (
        PARTITION BY substr(race_id, 1, 3), kind ORDER BY date, race_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_ms
    FROM best
),
records AS (
    SELECT *, lead(date) OVER (PARTITION BY substr(race_id, 1, 3), kind ORDER BY date, race_id) AS beaten_on
    FROM ranked WHERE previous_ms IS NULL OR time_ms < previous_ms
),
names AS (SELECT race_id, session, no, min(name) AS name FROM drivers GROUP BY ALL)
SELECT substr(r.race_id, 1, 3) AS venue, r.kind, r.race_id, r.date, r.session, r.no, n.name, r.lap, r.time_ms, r.previous_ms,
       date_diff('day', r.date, r.beaten_on) AS days
FROM records r LEFT JOIN names n ON r.race_id = n.race_id AND r.session = n.session AND r.no = n.no
