-- Rows whose race is unknown, and lap rows whose car is missing from the roster.
WITH r AS (SELECT DISTINCT race_id FROM races),
roster AS (SELECT DISTINCT race_id, session, no FROM drivers),
race_roster AS (SELECT DISTINCT race_id, no FROM drivers WHERE session = 'r'),
orphans AS (
    SELECT 'fuel' AS t, race_id, NULL AS session FROM fuel WHERE race_id NOT IN (SELECT race_id FROM r)
    UNION ALL SELECT 'drivers', race_id, session FROM drivers WHERE race_id NOT IN (SELECT race_id FROM r)
    UNION ALL SELECT 'lap_times', race_id, session FROM lap_times WHERE race_id NOT IN (SELECT race_id FROM r)
    UNION ALL SELECT 'race_history', race_id, NULL FROM race_history WHERE race_id NOT IN (SELECT race_id FROM r)
    UNION ALL SELECT 'lap_chart', race_id, NULL FROM lap_chart WHERE race_id NOT IN (SELECT race_id FROM r)
    UNION ALL SELECT 'race_results', race_id, NULL FROM race_results WHERE race_id NOT IN (SELECT race_id FROM r)
),
missing AS (
    SELECT 'lap_times' AS t, l.race_id, l.session, l.no FROM lap_times l
    WHERE l.race_id IS NOT NULL AND l.session IS NOT NULL AND l.no IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM roster d WHERE d.race_id = l.race_id AND d.session = l.session AND d.no = l.no)
    UNION ALL
    SELECT 'race_history', h.race_id, NULL, h.no FROM race_history h
    WHERE h.race_id IS NOT NULL AND h.no IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM race_roster d WHERE d.race_id = h.race_id AND d.no = h.no)
    UNION ALL
    SELECT 'lap_chart', c.race_id, NULL, c.no FROM lap_chart c
    WHERE c.race_id IS NOT NULL AND c.no IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM race_roster d WHERE d.race_id = c.race_id AND d.no = c.no)
)
SELECT t AS "table", 'race' AS rule, race_id, CAST(session AS VARCHAR) AS session, CAST(NULL AS INTEGER) AS no, count(*) AS n
FROM orphans WHERE race_id IS NOT NULL GROUP BY t, race_id, session
UNION ALL
SELECT t, 'roster', race_id, CAST(session AS VARCHAR), no, count(*) FROM missing GROUP BY t, race_id, session, no
