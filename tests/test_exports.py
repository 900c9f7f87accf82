"""Exports, dumps and cascades against their plain-SQL statements, and the
written CSV files."""

import glob

import pytest

from conftest import assert_same, duck_rows
from pitwall import jobs
from pitwall.plans import exports as EX
from pitwall.sql_text import sql_for

NAMES = [
    "export_race_laps", "export_session_drivers", "export_session_laps", "export_all_datasets",
    "dump_tables_csv", "drop_cascade", "rekey_cascade",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    df = getattr(jobs, f"{name}_job")(spark, root)
    assert_same(df, duck_rows(root, sql_for(name)))


def test_unknown_dataset_is_an_error(spark, sf0001):
    tables = jobs._stored(spark, sf0001, ["race_history", "lap_times", "drivers"])
    with pytest.raises(ValueError):
        EX.export_dataset(tables, "race-lapz")


def test_csv_has_header_and_order(spark, sf0001, tmp_path):
    df = jobs.export_race_laps_job(spark, sf0001)
    out = EX.write_csv(EX.ordered(df, "race-laps"), str(tmp_path / "laps"))
    lines = []
    for part in sorted(glob.glob(out + "/part-*.csv")):
        with open(part) as fh:
            lines += fh.read().splitlines()
    assert lines[0] == "race_id,no,lap,pit,time"
    keys = [(r.split(",")[0], int(r.split(",")[1] or 0), int(r.split(",")[2])) for r in lines if not r.startswith("race_id")]
    assert keys == sorted(keys)
    assert len(keys) == df.count()


def test_crosstab_has_a_column_per_car(spark, sf0001):
    x = jobs.lap_crosstab_job(spark, sf0001)
    cars = {r.no for r in jobs.race_laps_job(spark, sf0001).select("no").distinct().collect() if r.no is not None}
    assert {int(c) for c in x.columns if c not in ("race_id", "lap")} == cars


def test_session_laps_export_format(spark):
    from pitwall.schemas import LAP_TIMES

    # Made-up practice laps: a clock time, a pit lap and a red-flag lap.
    laps = spark.createDataFrame(
        [("tst-2031", "p1", 7, 1, False, None, "10:13:43"), ("tst-2031", "p1", 7, 2, True, 98129, None),
         ("tst-2031", "p1", 7, 3, False, 3723456, None), ("tst-2031", "q", 7, 1, False, 80000, None)], LAP_TIMES)
    got = sorted(map(tuple, EX.session_laps_export(laps, "p1").collect()))
    assert got == [("tst-2031", 7, 1, None, "10:13:43"), ("tst-2031", 7, 2, "P", "00:01:38.129"),
                   ("tst-2031", 7, 3, None, "01:02:03.456")]
