-- Every lap-sheet row of car 1.
SELECT race_id, session, no, lap, pit, time_ms, time_of_day FROM lap_times WHERE no = 1
