"""Leaders of practice and qualifying, ideal laps, long runs and who went out."""

import pytest

from conftest import assert_same, duck_rows
from pitwall import jobs, schemas
from pitwall.operators import sessions
from pitwall.sql_text import sql_for


def lap_times(spark, *rows):
    """Laps of (car, lap, time, time of day) in one qualifying session."""
    return spark.createDataFrame([("aaa-2031", "q", no, lap, False, ms, clock) for no, lap, ms, clock in rows], schemas.TABLES["lap_times"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["session_leaders", "long_runs"])
def test_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    expected = duck_rows(root, sql_for(name))
    assert expected
    assert_same(getattr(jobs, f"{name}_job")(spark, root), expected)


def test_the_clock_restarts_with_every_run(spark):
    laps = lap_times(
        spark,
        (1, 1, None, "14:00:00"), (1, 2, 90_000, None), (1, 3, None, "14:20:00"), (1, 4, 88_000, None),
        # The last lap is the quickest of all, but nobody knows when it ended.
        (2, 1, None, "14:00:30"), (2, 2, 89_500, None), (2, 3, None, None), (2, 4, 80_000, None),
    )
    found = sorted(tuple(r)[2:] for r in sessions.session_leaders(laps).collect())
    assert found == [
        (1, 2, "14:01:30.000", 90_000, None, 29_500),
        (1, 4, "14:21:28.000", 88_000, 1_500, None),
        (2, 2, "14:01:59.500", 89_500, 500, 1_168_500),
    ]


def test_ideal_laps_need_all_sectors(spark):
    times = {1: (30_000, 31_000, 29_000), 2: (29_900, 31_500, 29_000), 3: (30_000, 30_000), 4: (30_000, 31_000, 29_000)}
    rows = [("aaa-2031", "q", s, no, no, None, ms) for no, each in times.items() for s, ms in enumerate(each, 1)]
    # Next to a blank cell, the third sector of car 4 was read as the second; a row of car 1 came twice.
    rows = [(*r[:2], 2, 9, *r[4:]) if r[2:5] == (3, 4, 4) else r for r in rows] + rows[:1]
    sectors = spark.createDataFrame(rows, schemas.TABLES["best_sectors"])
    laps = lap_times(spark, (1, 2, 90_800, None), (1, 3, 91_000, None), (2, 2, 90_400, None), (3, 2, 90_000, None))
    found = {r.no: tuple(r)[3:] for r in sessions.ideal_laps(sectors, laps).collect()}
    assert found == {1: (90_000, 90_800, 800, 1, 2), 2: (90_400, 90_400, 0, 3, 1), 4: (90_000, None, None, 1, None)}


def test_ideal_laps_cover_the_archive(spark, odd):
    times = jobs.extract_best_sectors_job(spark, odd).where("time_ms is not null and no is not null")
    full = times.groupBy("race_id", "session", "no").count().where("count = 3")
    assert 0 < jobs.ideal_laps_job(spark, odd).count() == full.count()


def test_a_long_run_lies_between_two_visits_to_the_pits(spark):
    times = [None, 90_000, 90_100, 90_200, 90_300, 90_400, 99_000, None, 80_000, 99_000]
    rows = [("aaa-2031", "p2", 1, lap, lap in (7, 10), ms, None if ms else "14:00:00") for lap, ms in enumerate(times, 1)]
    # The same laps in qualifying are no practice.
    rows += [(race, "q", *rest) for race, _, *rest in rows]
    laps = spark.createDataFrame(rows, schemas.TABLES["lap_times"])
    assert [tuple(r)[1:] for r in sessions.long_runs(laps).collect()] == [("p2", 1, 2, 6, 5, 90_000, 90_200, 0.1, 1)]
    assert sorted((r.laps, r.slope_secs, r.pace_pos) for r in sessions.long_runs(laps, least=1).collect()) == [(1, None, 1), (5, 0.1, 2)]


def test_the_margin_between_going_on_and_going_out(spark):
    schema = schemas.TABLES["qualifying_results"]
    cars = [
        {"no": 1, "q1_time_ms": 90_000, "q2_time_ms": 89_000, "q3_time_ms": 88_000},
        {"no": 2, "q1_time_ms": 90_500, "q2_time_ms": 89_300, "q3_status": "DNS"},
        {"no": 3, "q1_time_ms": 90_900, "q2_status": "DNF"},
        {"no": 4, "q1_time_ms": 90_930},
        {"no": 5, "q1_status": "DNF"},
    ]
    rows = [tuple(({"race_id": "aaa-2031"} | c).get(f.name) for f in schema) for c in cars + cars[:1]]
    found = sorted(tuple(r)[1:] for r in sessions.qualifying_cuts(spark.createDataFrame(rows, schema)).collect())
    assert found == [(1, 5, 3, 3, 90_900, 4, 90_930, 30), (2, 3, 2, 2, 89_300, None, None, None)]


def test_cuts_cover_every_qualifying_sheet(spark, sf001):
    sheets = jobs.extract_qualifying_results_job(spark, sf001)
    cuts = jobs.qualifying_cuts_job(spark, sf001).where("part = 1").collect()
    assert len(cuts) == sheets.select("race_id").distinct().count() > 0
    assert sum(c.cars for c in cuts) == sheets.count()
    assert all(c.margin_ms > 0 for c in cuts)
