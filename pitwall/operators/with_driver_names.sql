-- Running order with the race-roster driver name of each car.
WITH roster AS (SELECT race_id, no, min(name) AS name FROM drivers WHERE session = 'r' GROUP BY race_id, no)
SELECT c.race_id, c.no, c.lap, c.pos, r.name
FROM lap_chart c LEFT JOIN roster r ON c.race_id = r.race_id AND c.no = r.no
