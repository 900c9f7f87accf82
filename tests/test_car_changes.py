"""Dropped and renumbered cars, and what re-issued sheets change.  All rows
are made up for the tests."""

from pitwall.operators import reissues
from pitwall.plans import cascade
from pitwall.schemas import DRIVERS, LAP_CHART, LAP_TIMES

RACE = "tst-2031"


def tables(spark):
    return {
        "drivers": spark.createDataFrame(
            [(RACE, "r", 1, "A. ALDER"), (RACE, "r", 99, "B. BIRCH"), (RACE, "p1", 1, "A. ALDER")], DRIVERS),
        "lap_chart": spark.createDataFrame(
            [(RACE, 1, 1, 1), (RACE, 1, 1, 1), (RACE, 7, 1, 2), (RACE, None, 2, 1), ("oth-2031", 1, 1, 1)], LAP_CHART),
    }


def test_drop_cars_removes_only_their_race_rows(spark, tmp_path):
    cars = spark.createDataFrame([(RACE, 1), (RACE, 1)], "race_id string, no int")
    report = cascade.drop_cars(tables(spark), cars, str(tmp_path))
    assert sorted(map(tuple, report.collect())) == [
        ("drivers", RACE, 1, 2), ("lap_chart", "oth-2031", 0, 1), ("lap_chart", RACE, 2, 2)]
    left = spark.read.parquet(f"{tmp_path}/drivers.parquet")
    assert sorted(map(tuple, left.collect())) == [(RACE, "p1", 1, "A. ALDER"), (RACE, "r", 99, "B. BIRCH")]
    left = spark.read.parquet(f"{tmp_path}/lap_chart.parquet")
    assert sorted(map(tuple, left.collect()), key=str) == [("oth-2031", 1, 1, 1), (RACE, 7, 1, 2), (RACE, None, 2, 1)]


def test_rekey_cars_swaps_numbers_at_once(spark, tmp_path):
    from pyspark.sql import functions as F

    swap = F.when(F.col("no") == 1, 99).when(F.col("no") == 99, 1)
    report, keys = cascade.rekey_cars(tables(spark), swap, str(tmp_path / "once"))
    assert sorted(map(tuple, report.collect()), key=str) == [
        ("drivers", RACE, "p1", 1, 99, 1), ("drivers", RACE, "r", 1, 99, 1), ("drivers", RACE, "r", 99, 1, 1),
        ("lap_chart", "oth-2031", None, 1, 99, 1), ("lap_chart", RACE, None, 1, 99, 2)]
    assert {r.value for r in keys.collect()} == {f"{RACE}|1|1", f"{RACE}|99|1"}
    written = {n: spark.read.parquet(f"{tmp_path}/once/{n}.parquet") for n in tables(spark)}
    cascade.rekey_cars(written, swap, str(tmp_path / "twice"))
    for name, df in tables(spark).items():
        again = spark.read.parquet(f"{tmp_path}/twice/{name}.parquet")
        assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_changes_of_a_reissued_sheet(spark):
    stored = spark.createDataFrame(
        [(RACE, "r", 7, 2, False, 90000, None), (RACE, "r", 7, 3, False, 91000, None), (RACE, "r", 7, 4, False, 92000, None),
         (RACE, "p1", 7, 2, False, 95000, None)], LAP_TIMES)
    incoming = spark.createDataFrame(
        [(RACE, "r", 7, 2, True, None, "14:02:11"), (RACE, "r", 7, 3, False, 91000, None), (RACE, "r", 7, 5, False, 93000, None)],
        LAP_TIMES)
    got = sorted(map(tuple, reissues.changes("lap_times", stored, incoming).collect()), key=str)
    head = ("lap_times", RACE, "r", 7)
    assert got == [
        (*head, 2, "pit", "changed", "false", "true"),
        (*head, 2, "time_ms", "changed", "90000", None),
        (*head, 2, "time_of_day", "changed", None, "14:02:11"),
        (*head, 4, None, "removed", None, None),
        (*head, 5, None, "added", None, None),
    ]
