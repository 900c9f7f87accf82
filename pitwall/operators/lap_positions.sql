-- History lap times next to the running position at the end of the lap.
SELECT h.race_id, h.no, h.lap, h.time_ms, c.pos
FROM race_history h JOIN lap_chart c ON h.race_id = c.race_id AND h.no = c.no AND h.lap = c.lap
