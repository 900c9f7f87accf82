"""A hand-worked four-car race (made-up cars and times).

Car 5 is disqualified but has the best lap-time sum, so the pace leader
(lap views) and the official winner (chart series) differ; car 44 retired
after two laps; car 9 did not start.  Lap 1 comes from the history chart
and laps 2-3 from the race lap sheet.  Expected values were worked out by
hand, in seconds to three decimals.
"""

import pytest

from pitwall.operators import laps as L
from pitwall.operators import pace as P
from pitwall.schemas import FUEL, LAP_TIMES, RACE_HISTORY, RACE_RESULTS

RACE = "tst-2031"
TIMES = {5: [94000, 90000, 90001], 7: [95000, 90500, 91000], 13: [96250, 112750, 89000], 44: [97000, 92000]}


@pytest.fixture(scope="module")
def tables(spark):
    hist = [(RACE, no, 1, False, t[0]) for no, t in TIMES.items()]
    laps = [(RACE, "r", no, 1, False, None, "14:01:35") for no in TIMES]
    laps += [(RACE, "r", no, i + 1, no == 13 and i == 1, ms, None) for no, t in TIMES.items() for i, ms in enumerate(t) if i > 0]
    res = [
        (RACE, 1, None, 7, "A. ALDER", "GBR", "Team South", 3, 276500, None, None, None, 90500, 2),
        (RACE, 2, None, 13, "B. DE BIRCH", "FRA", "Team South", 3, 298000, 21500, None, None, 89000, 3),
        (RACE, None, "DNF", 44, "C. O'CEDAR", "IRL", "Team North", 2, 189000, None, None, None, 92000, 2),
        (RACE, None, "DQ", 5, "D. DAMSON", "ESP", "Team North", 3, 274001, None, None, None, 90000, 2),
        (RACE, None, "DNS", 9, "E. ELM", "ITA", "Team West", 0, None, None, None, None, None, None),
    ]
    from decimal import Decimal
    fuel = [(RACE, Decimal("2.50"), Decimal("0.30"), Decimal("100.0"))]
    race_laps = L.race_laps(spark.createDataFrame(hist, RACE_HISTORY), spark.createDataFrame(laps, LAP_TIMES))
    return race_laps, spark.createDataFrame(res, RACE_RESULTS), spark.createDataFrame(fuel, FUEL)


def by_car(df, value):
    out = {}
    for r in df.orderBy("no", "lap").collect():
        out.setdefault(r.no, []).append(None if r[value] is None else round(r[value], 3))
    return out


def test_car_totals(tables):
    got = {r.no: (r.laps, round(r.total, 3), round(r.avg, 3), round(r.fastest, 3)) for r in L.car_totals(tables[0]).collect()}
    assert got == {5: (3, 274.001, 91.334, 90.0), 7: (3, 276.5, 92.167, 90.5), 13: (3, 298.0, 99.333, 89.0),
                   44: (2, 189.0, 94.5, 92.0)}


def test_pace_leader_is_the_disqualified_car(tables):
    [leader] = L.pace_leader(tables[0]).collect()
    assert (leader.no, leader.avg_ms) == (5, 91334)


def test_lap_delta_and_cumulative(tables):
    assert by_car(L.lap_delta(tables[0]), "diff") == {
        5: [-2.666, 1.334, 1.333], 7: [-3.666, 0.834, 0.334], 13: [-4.916, -21.416, 2.334], 44: [-5.666, -0.666]}
    assert by_car(L.cumulative_delta(tables[0]), "cum_diff") == {
        5: [-2.666, -1.332, 0.001], 7: [-3.666, -2.832, -2.498], 13: [-4.916, -26.332, -23.998], 44: [-5.666, -6.332]}


def test_race_trace_uses_the_official_winner(tables):
    laps, res, _ = tables
    assert by_car(P.race_trace(laps, res), "gap_secs") == {7: [-2.833, -1.167, 0.0], 13: [-4.083, -24.667, -21.5]}


def test_fuel_adjusted(tables):
    laps, res, fuel = tables
    assert by_car(P.fuel_adjusted_laps(laps, res, fuel), "adj_secs") == {7: [94.85, 90.425, 91.0], 13: [96.1, 112.675, 89.0]}
    no_fuel = fuel.limit(0)
    assert by_car(P.fuel_adjusted_laps(laps, res, no_fuel), "adj_secs") == {7: [95.0, 90.5, 91.0], 13: [96.25, 112.75, 89.0]}


def test_crosstab_keeps_car_13_and_a_hole_for_44(tables):
    rows = {r.lap: r for r in L.lap_crosstab(tables[0]).collect()}
    assert rows[2]["13"] == "00:01:52.750"
    assert rows[3]["44"] is None
