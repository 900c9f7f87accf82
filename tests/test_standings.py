"""Championship standings on the stored results, and a made-up two-race season."""

import datetime as dt

from pyspark.sql import functions as F

import pytest

from conftest import assert_same, duck_rows
from pitwall import jobs
from pitwall.sql_text import sql_for
from pitwall.operators.standings import championship_standings
from pitwall.schemas import RACE_RESULTS, RACES


def test_totals_are_sums_of_rounds(spark, sf001):
    st = jobs.championship_standings_job(spark, sf001)
    last = st.groupBy("season", "kind", "name").agg(F.max("total_points").alias("t"), F.sum("points").alias("s"))
    assert last.where(F.col("t") != F.col("s")).count() == 0


def race(race_id, rd, month):
    return (race_id, rd, dt.date(2031, month, 1), "A", "x", "", "12:00", None, None, 50, None)


def result(race_id, pos, no, driver, entrant):
    return (race_id, pos, None, no, driver, "GBR", entrant, 50, 1, None, None, None, None, None)


def test_leader_misses_the_last_race(spark):
    races = spark.createDataFrame([race("aaa-2031", 1, 3), race("bbb-2031", 2, 4)], RACES)
    results = spark.createDataFrame(
        [result("aaa-2031", 1, 7, "A. ALDER", "Team South"), result("aaa-2031", 2, 5, "D. DAMSON", "Team North"),
         result("aaa-2031", 9, 6, "E. ELM", "Team North"), result("bbb-2031", 10, 6, "E. ELM", "Team North"),
         result("bbb-2031", 8, 5, "D. DAMSON", "Team North"), result("bbb-2031", 4, 8, "F. FIR", "Team West")], RACE_RESULTS)
    st = {(r.rd, r.name): (r.points, r.total_points, r.wins, r.position)
          for r in championship_standings(results, races).collect()}
    assert st == {
        (1, "A. ALDER"): (25, 25, 1, 1), (1, "D. DAMSON"): (18, 18, 0, 2), (1, "E. ELM"): (2, 2, 0, 3),
        (1, "Team South"): (25, 25, 1, 1), (1, "Team North"): (20, 20, 0, 2),
        (2, "A. ALDER"): (0, 25, 1, 1), (2, "D. DAMSON"): (4, 22, 0, 2), (2, "F. FIR"): (12, 12, 0, 3),
        (2, "E. ELM"): (1, 3, 0, 4),
        (2, "Team South"): (0, 25, 1, 1), (2, "Team North"): (5, 25, 0, 2), (2, "Team West"): (12, 12, 0, 3),
    }


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(jobs.championship_standings_job(spark, root), duck_rows(root, sql_for("championship_standings")))
