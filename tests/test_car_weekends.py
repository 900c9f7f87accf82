"""Race weekends of cars, from made-up tables and from the sheet archive."""

from pitwall import jobs, schemas
from pitwall.operators.weekends import ENTRY_TABLES, WEEKEND_TABLES, car_weekends


def table(spark, name, *rows):
    """Rows of one table, given by column name."""
    fields = schemas.TABLES[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schemas.TABLES[name])


def test_a_weekend_is_put_together_from_what_there_is(spark):
    a, b = {"race_id": "aaa-2031"}, {"race_id": "bbb-2031"}
    tables = {
        "practice_results": table(spark, "practice_results", {**a, "session": "p1", "no": 7, "time_ms": 91_000, "laps": 20},
                                  {**a, "session": "p2", "no": 7, "time_ms": 90_000, "laps": 25}, {**a, "session": "p1", "no": 40, "laps": 3}),
        "qualifying_results": table(spark, "qualifying_results", {**a, "no": 7, "pos": 2, "q1_time_ms": 89_000, "q2_time_ms": 88_000}),
        "grid": table(spark, "grid", {**a, "no": 7, "pos": 3, "driver": "A. ALDER", "entrant": "Old"}, {**b, "no": 7, "pos": 1, "driver": "B. BIRCH"}),
        "race_results": table(spark, "race_results", {**a, "no": 7, "pos": 1, "driver": "A. ALDER", "entrant": "New", "laps": 50, "best_ms": 92_000}),
        "pit_stops": table(spark, "pit_stops", {**a, "no": 7, "stop": 1, "duration_ms": 21_000}, {**a, "no": 7, "stop": 2, "duration_ms": 22_000},
                           {**a, "no": 99, "stop": 1, "duration_ms": 1}),
        "speed_traps": table(spark, "speed_traps", {**a, "session": "q", "no": 7}, {**a, "session": "r", "no": 8}),
    }
    found = {(r.race_id, r.no): tuple(r)[2:] for r in car_weekends(tables).collect()}
    nothing = (None,) * 9
    assert found == {
        ("aaa-2031", 7): ("A. ALDER", "New", 90_000, 45, 2, 88_000, 3, 1, None, 50, 92_000, 2, 2, 43_000, None),
        ("aaa-2031", 40): (None, None, None, 3, *nothing[:8], 0, 0, None),
        ("bbb-2031", 7): ("B. BIRCH", None, None, None, None, None, 1, *nothing[:7], None),
    }


def test_every_listed_car_has_one_row(spark, odd):
    found = jobs.car_weekends_job(spark, odd)
    keys = [tuple(r) for r in found.select("race_id", "no").collect()]
    listed = set()
    for name in ENTRY_TABLES:
        job = getattr(jobs, f"extract_{name}_job")
        listed |= {tuple(r) for r in job(spark, odd).where("no is not null").select("race_id", "no").collect()}
    assert len(keys) == len(set(keys)) and set(keys) == listed
    assert set(WEEKEND_TABLES) > set(ENTRY_TABLES)
    results = jobs.extract_race_results_job(spark, odd).select("race_id", "no", "pos", "laps", "best_ms", "driver")
    assert results.exceptAll(found.selectExpr("race_id", "no", "finish_pos", "laps", "best_ms", "driver")).count() == 0
