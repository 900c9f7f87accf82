-- Key values held by two or more rows, per table and key.
WITH k AS (
    SELECT 'races' AS t, 'race_id' AS key, race_id AS value FROM races WHERE race_id IS NOT NULL
    UNION ALL SELECT 'races', 'season,rd', substr(race_id, 5, 4) || '|' || CAST(rd AS VARCHAR) FROM races
        WHERE race_id IS NOT NULL AND rd IS NOT NULL
    UNION ALL SELECT 'fuel', 'race_id', race_id FROM fuel WHERE race_id IS NOT NULL
    UNION ALL SELECT 'drivers', 'race_id,session,no', race_id || '|' || session || '|' || CAST(no AS VARCHAR) FROM drivers
        WHERE race_id IS NOT NULL AND session IS NOT NULL AND no IS NOT NULL
    UNION ALL SELECT 'drivers', 'race_id,session,name', race_id || '|' || session || '|' || name FROM drivers
        WHERE race_id IS NOT NULL AND session IS NOT NULL AND name IS NOT NULL
    UNION ALL SELECT 'lap_times', 'race_id,session,no,lap',
        race_id || '|' || session || '|' || CAST(no AS VARCHAR) || '|' || CAST(lap AS VARCHAR) FROM lap_times
        WHERE race_id IS NOT NULL AND session IS NOT NULL AND no IS NOT NULL AND lap IS NOT NULL
    UNION ALL SELECT 'lap_chart', 'race_id,lap,pos', race_id || '|' || CAST(lap AS VARCHAR) || '|' || CAST(pos AS VARCHAR)
        FROM lap_chart WHERE race_id IS NOT NULL AND lap IS NOT NULL AND pos IS NOT NULL
    UNION ALL SELECT 'lap_chart', 'race_id,no,lap', race_id || '|' || CAST(no AS VARCHAR) || '|' || CAST(lap AS VARCHAR)
        FROM lap_chart WHERE race_id IS NOT NULL AND no IS NOT NULL AND lap IS NOT NULL
    UNION ALL SELECT 'race_results', 'race_id,no', race_id || '|' || CAST(no AS VARCHAR) FROM race_results
        WHERE race_id IS NOT NULL AND no IS NOT NULL
    UNION ALL SELECT 'race_results', 'race_id,pos', race_id || '|' || CAST(pos AS VARCHAR) FROM race_results
        WHERE race_id IS NOT NULL AND pos IS NOT NULL
)
SELECT t AS "table", key, value, count(*) AS n FROM k GROUP BY t, key, value HAVING count(*) > 1
