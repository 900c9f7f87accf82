"""Lap records, tyre wear, source comparison and refreshed races against
plain SQL, and on small made-up races."""

import datetime as dt

import pytest

from conftest import assert_same, duck_rows, rows_of
from pitwall import jobs
from pitwall.operators import lap_sources, race_story, records, refresh
from pitwall.schemas import LAP_TIMES, RACES
from pitwall.sql_text import sql_for


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["lap_records", "stint_wear", "lap_source_check", "refresh_races"])
def test_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    found = rows_of(getattr(jobs, f"{name}_job")(spark, root))
    assert found
    expected = duck_rows(root, sql_for(name))
    assert len(found) == len(expected)
    for a, b in zip(found, expected, strict=True):
        assert a == pytest.approx(b, abs=2e-9) if name == "stint_wear" and a[:4] == b[:4] else a == b


def race(race_id, date, gp="Made Up", rd=1, start="12:00"):
    return (race_id, rd, dt.date.fromisoformat(date), gp, "x", "", start, None, None, 50, None)


def test_records_stand_until_they_are_beaten(spark):
    races = spark.createDataFrame(
        [race("aaa-2031", "2031-05-01"), race("aaa-2032", "2032-05-01"), race("aaa-2033", "2033-05-01"), race("aaa-2034", "2034-05-01")], RACES)
    laps = spark.createDataFrame(
        [("aaa-2031", "r", 7, 3, False, 90_000, None), ("aaa-2031", "r", 7, 2, False, 90_000, None), ("aaa-2031", "q", 9, 1, False, 88_000, None),
         ("aaa-2032", "r", 5, 4, False, 90_000, None), ("aaa-2033", "r", 5, 4, False, 87_000, None), ("aaa-2034", "p1", 5, 4, False, None, "10:00:00"),
         ("zzz-2031", "r", 5, 4, False, 1, None)], LAP_TIMES)
    drivers = spark.createDataFrame([("aaa-2031", "r", 7, "A. ALDER")], "race_id string, session string, no int, name string")
    found = records.lap_records(races, laps, drivers).select("kind", "race_id", "session", "no", "name", "lap", "time_ms", "previous_ms", "days")
    assert sorted((tuple(r) for r in found.collect()), key=str) == [
        ("any", "aaa-2031", "q", 9, None, 1, 88_000, None, 731),
        ("any", "aaa-2033", "r", 5, None, 4, 87_000, 88_000, None),
        ("race", "aaa-2031", "r", 7, "A. ALDER", 2, 90_000, None, 731),
        ("race", "aaa-2033", "r", 5, None, 4, 87_000, 90_000, None),
    ]


@pytest.mark.parametrize("more", [0, 12_345])
def test_wear_is_the_slope_without_fuel(spark, more):
    # Half a second slower each lap; the same time on top of every lap changes nothing.
    laps = spark.createDataFrame(
        [("aaa-2031", 1, lap, lap == 10, 90_000 + more + 500 * lap + 9_000 * (lap in (1, 10, 11))) for lap in range(1, 13)],
        "race_id string, no int, lap int, pit boolean, time_ms long")
    fuel = spark.createDataFrame([("aaa-2031", "2.50", "0.40", "150")], "race_id string, c string, e string, t string").selectExpr(
        "race_id", "cast(c as decimal(3,2)) fuel_consumption_kg", "cast(e as decimal(3,2)) fuel_effect_10kg")
    assert [tuple(r) for r in race_story.stint_wear(laps, fuel).collect()] == [("aaa-2031", 1, 1, 8, 0.5, 0.1, 0.6)]


def test_sources_are_compared_lap_by_lap(spark):
    sheet = spark.createDataFrame(
        [("aaa-2031", "r", 1, lap, False, ms, None) for lap, ms in ((1, None), (2, 90_000), (3, 91_000), (4, None), (5, 93_000), (6, 94_000))]
        + [("bbb-2031", "r", 1, 2, False, 90_000, None)], LAP_TIMES)
    chart = spark.createDataFrame(
        [("aaa-2031", 1, lap, False, ms) for lap, ms in ((2, 90_000), (2, 90_000), (3, 91_500), (4, 92_000), (5, 93_000), (5, 93_100), (7, 95_000))]
        + [("aaa-2031", None, 2, False, 1)], "race_id string, no int, lap int, pit boolean, time_ms long")
    found = lap_sources.lap_source_check(sheet, chart).collect()
    assert sorted(tuple(r)[2:] for r in found) == [
        (3, "time differs", 91_000, 91_500, -500), (4, "no time", None, 92_000, None), (5, "several times", 93_000, 93_000, 0),
        (6, "not in history", 94_000, None, None), (7, "not on sheet", None, 95_000, None)]


def test_refreshing_twice_changes_nothing(spark):
    races = spark.createDataFrame(
        [race("aaa-2031", "2031-05-01", "Alder "), race("bbb-2031", "2031-06-01", "Birch"), race("ccc-2031", "2031-07-01", "Birch"),
         race("ddd-2031", "2031-08-01", "Damson", start=""), race("eee-2031", "2031-09-01", "Elm"), race("fff-2031", "2031-09-09", None)], RACES)
    schedule = spark.createDataFrame(
        [(2031, 4, "Alder Grand Prix", dt.date(2031, 5, 8), "06:00:00Z"), (2031, 5, "Birch Grand Prix", dt.date(2031, 6, 1), None),
         (2031, 1, "Damson Grand Prix", None, None), (2031, 9, "elm Grand Prix", None, None), (2032, 1, "Elm Grand Prix", None, None)],
        "season int, rd int, gp string, date date, start_time_gmt string")
    matched = refresh.match_races(races, schedule)
    assert {r.race_id: r.status for r in matched.collect()} == {
        "aaa-2031": "changed", "bbb-2031": "ambiguous", "ccc-2031": "ambiguous", "ddd-2031": "same", "eee-2031": "missing", "fff-2031": "missing"}
    fresh = refresh.refreshed_races(matched)
    assert fresh.columns == races.columns and fresh.schema == races.schema
    assert tuple(fresh.where("race_id = 'aaa-2031'").select("rd", "date", "start_time_gmt", "gp").first()) == (4, dt.date(2031, 5, 8), "06:00", "Alder ")
    again = refresh.match_races(fresh, schedule)
    assert_same(refresh.refreshed_races(again), rows_of(fresh))
    assert again.where("status = 'changed'").count() == 0
    assert {(r.season, r.gp) for r in refresh.unknown_events(races, schedule).collect()} == {(2031, "elm Grand Prix"), (2032, "Elm Grand Prix")}
