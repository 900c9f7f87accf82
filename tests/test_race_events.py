"""Slow periods, stop costs, place changes and team mates against plain SQL,
and on a made-up race."""

import pytest

from conftest import assert_same, duck_rows
from pitwall import jobs
from pitwall.operators import race_events
from pitwall.sql_text import sql_for

LAPS = "race_id string, no int, lap int, pit boolean, time_ms long"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["slow_periods", "stop_costs", "undercuts", "place_changes", "team_mates"])
def test_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    expected = duck_rows(root, sql_for(name))
    assert expected
    assert_same(getattr(jobs, f"{name}_job")(spark, root), expected)


def test_two_slow_periods(spark):
    slow = {4: 130_000, 5: 150_000, 9: 120_000}
    laps = spark.createDataFrame(
        [("aaa-2031", no, lap, False, slow.get(lap, 100_000) + no) for no in (1, 2, 3) for lap in range(1, 12)]
        # One car's trouble does not slow the field.
        + [("aaa-2031", 4, lap, False, 900_000) for lap in (7, 8)], LAPS)
    assert sorted(tuple(r)[1:] for r in race_events.slow_periods(laps).collect()) == [(4, 5, 2, 100_002, 80_000)]
    assert len(race_events.slow_periods(laps, percent=119).collect()) == 2


def test_a_stop_costs_what_both_laps_took_longer(spark):
    times = {1: 99_000, 2: 90_000, 3: 95_000, 4: 108_000, 5: 90_000, 6: 91_000, 7: 97_000}
    laps = spark.createDataFrame([("aaa-2031", 1, lap, lap in (3, 7), ms) for lap, ms in times.items()], LAPS)
    found = {r.lap: (r.in_ms, r.out_ms, r.usual_ms, r.lost_ms) for r in race_events.stop_costs(laps).collect()}
    assert found == {3: (95_000, 108_000, 90_000, 23_000), 7: (97_000, None, 90_000, None)}


def test_an_undercut_is_answered_by_the_car_ahead(spark):
    stops = {1: 6, 2: 4, 3: 4, 4: 12}
    laps, chart = [], []
    for no in stops:
        for lap in range(1, 15):
            ms = 90_000 + (no * 500 if lap == 1 else 0)
            # Both laps of a stop take longer; old tyres cost car 1 two seconds a lap.
            ms += 10_000 * (lap - stops[no] in (0, 1)) + 2_000 * (no == 1 and lap == 5)
            laps.append(("aaa-2031", no, lap, lap == stops[no], ms))
            chart.append(("aaa-2031", no, lap, no))
    found = race_events.undercuts(spark.createDataFrame(chart, "race_id string, no int, lap int, pos int"), spark.createDataFrame(laps, LAPS))
    # Car 3 stops together with the car ahead, and car 4 after it.
    assert [tuple(r)[1:] for r in found.collect()] == [(2, 4, 1, 6, 500, -1_500, True)]


def test_place_changes_add_up(spark, sf001):
    for r in jobs.place_changes_job(spark, sf001).collect():
        assert r.first_pos - r.last_pos == r.won - r.lost + r.by_stops
