-- Rows breaking required-column or range rules, counted per table, race, session and rule.
WITH flagged AS (
    SELECT 'drivers' AS t, race_id, session, [
        CASE WHEN race_id IS NULL THEN 'required:race_id' END,
        CASE WHEN session IS NULL THEN 'required:session' END,
        CASE WHEN no IS NULL THEN 'required:no' END,
        CASE WHEN name IS NULL THEN 'required:name' END,
        CASE WHEN no < 1 OR no > 99 THEN 'no_range' END] AS rules
    FROM drivers
    UNION ALL
    SELECT 'lap_times', race_id, session, [
        CASE WHEN race_id IS NULL THEN 'required:race_id' END,
        CASE WHEN session IS NULL THEN 'required:session' END,
        CASE WHEN no IS NULL THEN 'required:no' END,
        CASE WHEN lap IS NULL THEN 'required:lap' END,
        CASE WHEN pit IS NULL THEN 'required:pit' END,
        CASE WHEN no < 1 OR no > 99 THEN 'no_range' END,
        CASE WHEN (time_ms IS NULL) = (time_of_day IS NULL) THEN 'one_time' END]
    FROM lap_times
    UNION ALL
    SELECT 'race_history', race_id, NULL, [CASE WHEN no < 1 OR no > 99 THEN 'no_range' END]
    FROM race_history
    UNION ALL
    SELECT 'lap_chart', race_id, NULL, [
        CASE WHEN race_id IS NULL THEN 'required:race_id' END,
        CASE WHEN no IS NULL THEN 'required:no' END,
        CASE WHEN lap IS NULL THEN 'required:lap' END,
        CASE WHEN pos IS NULL THEN 'required:pos' END,
        CASE WHEN no < 1 OR no > 99 THEN 'no_range' END,
        CASE WHEN pos < 1 OR pos > 26 THEN 'pos_range' END]
    FROM lap_chart
    UNION ALL
    SELECT 'race_results', race_id, NULL, [
        CASE WHEN race_id IS NULL THEN 'required:race_id' END,
        CASE WHEN no IS NULL THEN 'required:no' END,
        CASE WHEN driver IS NULL THEN 'required:driver' END,
        CASE WHEN nat IS NULL THEN 'required:nat' END,
        CASE WHEN entrant IS NULL THEN 'required:entrant' END,
        CASE WHEN laps IS NULL THEN 'required:laps' END,
        CASE WHEN no < 1 OR no > 99 THEN 'no_range' END]
    FROM race_results
),
rules AS (SELECT t, race_id, session, unnest(list_filter(rules, lambda x: x IS NOT NULL)) AS rule FROM flagged)
SELECT t AS "table", race_id, CAST(session AS VARCHAR) AS session, rule, count(*) AS n
FROM rules GROUP BY t, race_id, session, rule
