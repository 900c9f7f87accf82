-- Manifest documents not yet in the sheet archive.
WITH onclick AS (
    SELECT page_id, unnest(list_filter(
        list_concat(regexp_extract_all(html, '<a\b[^>]*?\bonclick\s*=\s*(?:"([^"]*)"|''([^'']*)'')', 1),
                    regexp_extract_all(html, '<a\b[^>]*?\bonclick\s*=\s*(?:"([^"]*)"|''([^'']*)'')', 2)),
        lambda v: v <> '')) AS v
    FROM event_pages
),
cat(prefix, stem, kind, session) AS (VALUES
    ('P1', 'FirstPracticeSessionClassification', 'session1-classification', 'p1'),
    ('P1', 'FirstPracticeSessionLapTimes', 'session1-times', 'p1'),
    ('P2', 'SecondPracticeSessionClassification', 'session2-classification', 'p2'),
    ('P2', 'SecondPracticeSessionLapTimes', 'session2-times', 'p2'),
    ('P3', 'ThirdPracticeSessionClassification', 'session3-classification', 'p3'),
    ('P3', 'ThirdPracticeSessionLapTimes', 'session3-times', 'p3'),
    ('Q0', 'QualifyingSessionBestSectorTimes', 'qualifying-sectors', 'q'),
    ('Q0', 'QualifyingSessionMaximumSpeeds', 'qualifying-speeds', 'q'),
    ('Q0', 'QualifyingSessionLapTimes', 'qualifying-times', 'q'),
    ('Q0', 'QualifyingSessionSpeedTrap', 'qualifying-trap', 'q'),
    ('Q0', 'QualifyingSessionPreliminaryClassification', 'qualifying-classification', 'q'),
    ('R0', 'RaceLapAnalysis', 'race-analysis', 'r'),
    ('Q0', 'ProvisionalStartingGrid', 'race-grid', 'r'),
    ('R0', 'RaceHistoryChart', 'race-history', 'r'),
    ('R0', 'RaceFastestLaps', 'race-laps', 'r'),
    ('R0', 'RaceBestSectorTimes', 'race-sectors', 'r'),
    ('R0', 'RaceMaximumSpeeds', 'race-speeds', 'r'),
    ('R0', 'RacePitStopSummary', 'race-summary', 'r'),
    ('R0', 'RaceSpeedTrap', 'race-trap', 'r'),
    ('R0', 'RacePreliminaryClassification', 'race-classification', 'r'),
    ('R0', 'RaceLapChart', 'race-lap-chart', 'r')
),
urls AS (SELECT unnest(regexp_extract_all(v, '([^''"\s()]+\.pdf)', 1)) AS url FROM onclick),
parsed AS (
    SELECT url, regexp_extract(url, '(\d{4})_(\d{2})_([A-Za-z]{3})_F1_([A-Z0-9]+)_Timing_([A-Za-z]+)_V(\d+)\.pdf$', 1) AS season,
           lower(regexp_extract(url, '(\d{4})_(\d{2})_([A-Za-z]{3})_F1_([A-Z0-9]+)_Timing_([A-Za-z]+)_V(\d+)\.pdf$', 3)) AS code,
           regexp_extract(url, '(\d{4})_(\d{2})_([A-Za-z]{3})_F1_([A-Z0-9]+)_Timing_([A-Za-z]+)_V(\d+)\.pdf$', 4) AS prefix,
           regexp_extract(url, '(\d{4})_(\d{2})_([A-Za-z]{3})_F1_([A-Z0-9]+)_Timing_([A-Za-z]+)_V(\d+)\.pdf$', 5) AS stem,
           CAST(regexp_extract(url, '(\d{4})_(\d{2})_([A-Za-z]{3})_F1_([A-Z0-9]+)_Timing_([A-Za-z]+)_V(\d+)\.pdf$', 6) AS INTEGER) AS version
    FROM urls WHERE regexp_matches(url, '(\d{4})_(\d{2})_([A-Za-z]{3})_F1_([A-Z0-9]+)_Timing_([A-Za-z]+)_V(\d+)\.pdf$')
),
known AS (
    SELECT p.*, c.kind, c.session, p.code || '-' || p.season AS race_id
    FROM parsed p JOIN cat c ON p.prefix = c.prefix AND p.stem = c.stem
    WHERE p.code || '-' || p.season IN (SELECT race_id FROM races)
),
manifest AS (
    SELECT race_id, kind, session, version, url, season || '/' || code || '/' || code || '-' || kind || '.pdf' AS dest
    FROM (SELECT *, row_number() OVER (PARTITION BY race_id, kind ORDER BY version DESC, url DESC) AS rn FROM known)
    WHERE rn = 1
)
SELECT * FROM manifest WHERE dest NOT IN (SELECT path FROM sheets)
