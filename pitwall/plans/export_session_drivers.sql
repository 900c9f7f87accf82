-- The qualifying rosters for CSV export.
SELECT race_id, no, name FROM drivers WHERE session = 'q'
