-- The 2020 calendar with start times shown in Europe/London.
SELECT rd, strftime(date, '%d-%m-%Y') AS date, gp,
       CASE WHEN regexp_matches(trim(start_time_gmt), '^\d\d:\d\d$')
                 AND try_strptime(strftime(date, '%Y-%m-%d') || 'T' || trim(start_time_gmt), '%Y-%m-%dT%H:%M') IS NOT NULL
            THEN strftime(timezone('Europe/London', timezone('UTC',
                     strptime(strftime(date, '%Y-%m-%d') || 'T' || trim(start_time_gmt), '%Y-%m-%dT%H:%M'))), '%H:%M')
            ELSE 'TBA' END AS start,
       substr(race_id, 1, 3) AS id, CASE WHEN fta THEN 'yes' ELSE '' END AS fta, strftime(date, '%Y') AS season
FROM races WHERE year(date) = 2020
