"""Quality checks against their plain-SQL statements, on sf0.01 and on the
small tables with nulls, repeated rows and repeated keys."""

import pytest

from conftest import assert_same, duck_rows
from pitwall import jobs
from pitwall.sql_text import sql_for

NAMES = ["check_rows", "check_keys", "check_parents"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    df = getattr(jobs, f"{name}_job")(spark, root)
    assert_same(df, duck_rows(root, sql_for(name)))


def test_null_positions_never_collide_and_missing_roster_car(spark):
    from pitwall.operators import quality as Q
    from pitwall.schemas import DRIVERS, LAP_TIMES, RACE_RESULTS, RACES

    # Made-up rows: two unclassified results share a NULL position; car 44 has
    # a practice lap but no practice roster entry.
    res = spark.createDataFrame(
        [("tst-2031", None, "DNF", 7, "A. ALDER", "GBR", "T", 2, None, None, None, None, None, None),
         ("tst-2031", None, "DNS", 9, "E. ELM", "ITA", "T", 0, None, None, None, None, None, None)], RACE_RESULTS)
    drivers = spark.createDataFrame([("tst-2031", "p1", 7, "A. ALDER")], DRIVERS)
    laps = spark.createDataFrame(
        [("tst-2031", "p1", 7, 2, False, 90000, None), ("tst-2031", "p1", 44, 2, False, 91000, None),
         ("tst-2031", "p1", 44, 3, False, 91500, None)], LAP_TIMES)
    races = spark.createDataFrame([("tst-2031", 1, None, "T", "x", "", "", None, None, 50, None)], RACES)
    assert Q.check_keys({"race_results": res}).count() == 0
    got = [tuple(r) for r in Q.check_parents({"races": races, "drivers": drivers, "lap_times": laps}).collect()]
    assert got == [("lap_times", "roster", "tst-2031", "p1", 44, 2)]
