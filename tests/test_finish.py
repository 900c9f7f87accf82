"""Lapped cars and decisions after the flag, against plain SQL and on made-up races."""

import pytest

from conftest import assert_same, duck_rows
from pitwall import jobs, schemas
from pitwall.operators import finish
from pitwall.sql_text import sql_for

LAPS = "race_id string, no int, lap int, pit boolean, time_ms long"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["lappings", "result_changes"])
def test_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    expected = duck_rows(root, sql_for(name))
    assert expected
    assert_same(getattr(jobs, f"{name}_job")(spark, root), expected)


def test_a_car_is_lapped_when_the_leader_has_done_more_laps(spark):
    pace = {1: 60_000, 2: 75_000, 3: 61_000}
    rows = [("aaa-2031", no, lap, False, ms) for no, ms in pace.items() for lap in range(1, 11)]
    # Car 4 loses six minutes at once; car 5 has no time for its second lap.
    rows += [("aaa-2031", 4, lap, False, 360_000 if lap == 2 else 60_000) for lap in range(1, 5)]
    rows += [("aaa-2031", 5, lap, False, None if lap == 2 else 600_000) for lap in range(1, 4)]
    found = sorted(tuple(r)[1:] for r in finish.lappings(spark.createDataFrame(rows, LAPS)).collect())
    # Car 2 ends lap 4 just as the leader ends lap 5.
    assert found == [(2, 4, 1), (2, 8, 2), (4, 2, 5), (5, 1, 9)]


def test_penalties_and_a_disqualification_change_the_order(spark):
    flag = [1, 2, 3, 4, 5]
    laps = [("aaa-2031", no, lap, False, 60_000 + no * 1_000) for no in flag for lap in (1, 2) if (no, lap) != (5, 2)]
    chart = [(race, no, lap, no) for race, no, lap, *_ in laps]
    official = [(1, None, "DQ", 2, 0), (2, 2, None, 2, 5_000), (3, 1, None, 2, 0), (4, 3, None, 2, 0), (5, None, "DNF", 1, 0)]
    columns = [f.name for f in schemas.TABLES["race_results"]]
    results = [
        tuple({"race_id": "aaa-2031", "no": no, "driver": f"D. {no}", "pos": pos, "status": status, "laps": n,
               "total_ms": n * (60_000 + no * 1_000) + penalty}.get(c) for c in columns)
        for no, pos, status, n, penalty in official
    ]
    found = finish.result_changes(
        spark.createDataFrame(results + results[:2], schemas.TABLES["race_results"]),
        spark.createDataFrame(chart, schemas.TABLES["lap_chart"]),
        spark.createDataFrame(laps, LAPS),
    )
    assert sorted((r.no, r.road_pos, r.pos, r.gained, r.penalty_ms) for r in found.collect()) == [
        (1, 1, None, None, 0), (2, 2, 2, 0, 5_000), (3, 3, 1, 2, 0), (4, 4, 3, 1, 0)
    ]
