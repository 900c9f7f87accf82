-- Race keys split into venue code and season, with round and event name.
SELECT race_id, rd, substr(race_id, 1, 3) AS id, substr(race_id, 5, 4) AS season, gp AS page FROM races
