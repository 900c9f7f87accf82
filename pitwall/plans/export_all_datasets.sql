-- Data rows of each of the 11 named exports.
WITH laps AS (
    SELECT race_id, no, lap, pit, time_ms FROM race_history WHERE lap = 1
    UNION ALL
    SELECT race_id, no, lap, pit, time_ms FROM lap_times WHERE session = 'r' AND lap > 1
)
SELECT 'race-laps-xtab' AS dataset, (SELECT count(*) FROM (SELECT DISTINCT race_id, lap FROM laps WHERE no IS NOT NULL)) AS rows
UNION ALL SELECT 'race-laps', (SELECT count(*) FROM laps)
UNION ALL SELECT 'race-drivers', (SELECT count(*) FROM drivers WHERE session = 'r')
UNION ALL SELECT 'qualifying-drivers', (SELECT count(*) FROM drivers WHERE session = 'q')
UNION ALL SELECT 'session1-drivers', (SELECT count(*) FROM drivers WHERE session = 'p1')
UNION ALL SELECT 'session2-drivers', (SELECT count(*) FROM drivers WHERE session = 'p2')
UNION ALL SELECT 'session3-drivers', (SELECT count(*) FROM drivers WHERE session = 'p3')
UNION ALL SELECT 'qualifying-laps', (SELECT count(*) FROM lap_times WHERE session = 'q')
UNION ALL SELECT 'session1-laps', (SELECT count(*) FROM lap_times WHERE session = 'p1')
UNION ALL SELECT 'session2-laps', (SELECT count(*) FROM lap_times WHERE session = 'p2')
UNION ALL SELECT 'session3-laps', (SELECT count(*) FROM lap_times WHERE session = 'p3')
