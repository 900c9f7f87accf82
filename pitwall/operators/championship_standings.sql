-- Driver and entrant standings after every round: points by finishing position, totals so far and rank per season.
WITH results AS (
    SELECT substr(r.race_id, 5, 4) AS season, c.rd, r.driver, r.entrant, r.pos,
           CASE WHEN r.pos BETWEEN 1 AND 10 THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][r.pos] ELSE 0 END AS points
    FROM race_results r JOIN (SELECT DISTINCT race_id, rd FROM races WHERE rd IS NOT NULL) c ON r.race_id = c.race_id
),
scores AS (
    SELECT season, rd, 'driver' AS kind, driver AS name, points, pos FROM results WHERE driver IS NOT NULL
    UNION ALL
    SELECT season, rd, 'entrant', entrant, points, pos FROM results WHERE entrant IS NOT NULL
),
calendar AS (SELECT DISTINCT season, rd FROM scores),
totals AS (
    SELECT c.season, c.rd, s.kind, s.name,
           sum(CASE WHEN s.rd = c.rd THEN s.points ELSE 0 END) AS points, sum(s.points) AS total_points,
           sum(CASE WHEN s.pos = 1 THEN 1 ELSE 0 END) AS wins
    FROM calendar c JOIN scores s ON s.season = c.season AND s.rd <= c.rd
    GROUP BY c.season, c.rd, s.kind, s.name
)
SELECT season, rd, kind, name, CAST(points AS BIGINT) AS points, CAST(total_points AS BIGINT) AS total_points,
       CAST(wins AS BIGINT) AS wins,
       CAST(rank() OVER (PARTITION BY season, rd, kind ORDER BY total_points DESC, wins DESC) AS INTEGER) AS position
FROM totals
