-- Every current sheet split into pages (form feeds) and lines (newlines), numbered through the document.
WITH cat(kind, session) AS (VALUES
    ('session1-classification', 'p1'), ('session1-times', 'p1'),
    ('session2-classification', 'p2'), ('session2-times', 'p2'),
    ('session3-classification', 'p3'), ('session3-times', 'p3'),
    ('qualifying-sectors', 'q'), ('qualifying-speeds', 'q'), ('qualifying-times', 'q'),
    ('qualifying-trap', 'q'), ('qualifying-classification', 'q'),
    ('race-analysis', 'r'), ('race-grid', 'r'), ('race-history', 'r'), ('race-laps', 'r'),
    ('race-sectors', 'r'), ('race-speeds', 'r'), ('race-summary', 'r'), ('race-trap', 'r'),
    ('race-classification', 'r'), ('race-lap-chart', 'r')
),
parsed AS (
    SELECT s.*, regexp_extract(path, '^(\d{4})/([a-z]{3})/([a-z]{3})-([a-z0-9-]+)\.pdf$', 1) AS season_text,
           regexp_extract(path, '^(\d{4})/([a-z]{3})/([a-z]{3})-([a-z0-9-]+)\.pdf$', 2) AS code,
           regexp_extract(path, '^(\d{4})/([a-z]{3})/([a-z]{3})-([a-z0-9-]+)\.pdf$', 3) AS code2,
           regexp_extract(path, '^(\d{4})/([a-z]{3})/([a-z]{3})-([a-z0-9-]+)\.pdf$', 4) AS kind
    FROM sheets s WHERE regexp_matches(path, '^(\d{4})/([a-z]{3})/([a-z]{3})-([a-z0-9-]+)\.pdf$')
),
cur AS (
    SELECT p.sheet_id, p.code || '-' || p.season_text AS race_id, CAST(p.season_text AS INTEGER) AS season, p.kind,
           c.session, p.path, p.text, p.modified_at
    FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, sheet_id DESC) AS rn
          FROM parsed WHERE code = code2) p
    JOIN cat c ON p.kind = c.kind
    WHERE p.rn = 1
),
pages AS (
    SELECT sheet_id, race_id, kind, unnest(string_split(text, chr(12))) AS p,
           unnest(generate_series(1, len(string_split(text, chr(12))))) AS page
    FROM cur
),
pl AS (SELECT sheet_id, race_id, kind, page, string_split(p, chr(10)) AS l FROM pages),
pl2 AS (SELECT *, CASE WHEN l[len(l)] = '' THEN len(l) - 1 ELSE len(l) END AS n FROM pl),
lines AS (
    SELECT sheet_id, race_id, kind, page, unnest(l[1:n]) AS line, unnest(generate_series(1, n)) AS idx
    FROM pl2 WHERE n > 0
)
SELECT race_id, kind, CAST(page AS INTEGER) AS page,
       CAST(row_number() OVER (PARTITION BY sheet_id ORDER BY page, idx) AS INTEGER) AS line_no, line
FROM lines
