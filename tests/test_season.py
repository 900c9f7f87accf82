"""Season views against their plain-SQL statements, plus hand-worked
calendar and as-of cases (made-up races)."""

import datetime as dt

import pytest

from conftest import assert_same, duck_rows
from pitwall import jobs
from pitwall.operators import season as SN
from pitwall.schemas import RACES
from pitwall.sql_text import sql_for

NAMES = ["race_keys", "race_info", "current_race", "season_calendar"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    df = getattr(jobs, f"{name}_job")(spark, root)
    assert_same(df, duck_rows(root, sql_for(name)))


def races(spark):
    rows = [
        ("spa-2031", 5, dt.date(2031, 5, 11), "Spanish", "x", "", "12:00", None, None, 66, None),
        ("mon-2031", 6, dt.date(2031, 5, 25), "Monaco ", "y", "", "13:00", None, None, 78, True),
        ("gbr-2031", 9, dt.date(2031, 6, 1), "British", "z", "", "", None, None, 52, False),
    ]
    return spark.createDataFrame(rows, RACES)


def test_current_race_cases(spark):
    dates = ["2031-01-01", "2031-05-21", "2031-05-22", "2031-12-31"]
    got = sorted((str(r.as_of), r.id) for r in SN.current_race(races(spark), dates).collect())
    assert got == [("2031-01-01", "spa"), ("2031-05-21", "spa"), ("2031-05-22", "mon"), ("2031-12-31", "gbr")]


def test_calendar_local_start(spark):
    got = {r.id: (r.date, r.start, r.fta) for r in SN.season_calendar(races(spark), 2031, "Europe/London").collect()}
    assert got == {"spa": ("11-05-2031", "13:00", ""), "mon": ("25-05-2031", "14:00", "yes"), "gbr": ("01-06-2031", "TBA", "")}
