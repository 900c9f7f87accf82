"""Imports: unit validation, replacement of loaded units only, and the
report, on small made-up sheets and stores."""

import datetime as dt

from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.plans import ingest as I
from pitwall.session import fresh_dir
from pitwall.sources.sheets import read_sheets

T0 = dt.datetime(2031, 5, 1, 12, 0, 0)

LAPS_A = (
    " 7 A. ALDER                        13 B. DE BIRCH\n\n"
    "LAP      TIME   LAP      TIME      LAP      TIME   LAP      TIME\n"
    "  1  14:01:35     3  1:31.000        1  14:01:36     3  1:29.000\n"
    "  2  1:30.500                        2 P 1:52.750\n"
)
LAPS_A_SHORT = (
    " 7 A. ALDER\n\n"
    "LAP      TIME   LAP      TIME\n"
    "  1  14:01:35     2  1:31.000\n"
)
LAPS_B = (
    " 5 D. DAMSON\n\n"
    "LAP      TIME   LAP      TIME\n"
    "  1  14:01:35     2  1:33.000\n"
)
CHART_A = "LAP 1    7  13\nLAP 2    7  13\n"


def sheets(spark, docs):
    rows = [(i, f"{season}/{code}/{code}-{kind}.pdf", text, T0) for i, (season, code, kind, text) in enumerate(docs)]
    return read_sheets(spark.createDataFrame(rows, schemas.SHEETS))


def races(spark, *ids):
    return spark.createDataFrame([(r,) for r in ids], "race_id string")


def run(spark, store, docs, known):
    return I.ingest(sheets(spark, docs), races(spark, *known), store, fresh_dir(spark, "report"))


def report_of(df):
    return sorted((r.table, r.race_id, r.session, r.rows, r.status) for r in df.collect())


def laps_in(spark, store):
    return sorted(
        (r.race_id, r.no, r.lap) for r in I.stored_table(spark, store, "lap_times").select("race_id", "no", "lap").collect()
    )


def test_replace_one_race_keeps_others(spark):
    store = fresh_dir(spark, "store")
    first = run(spark, store, [("2031", "aaa", "race-analysis", LAPS_A), ("2031", "bbb", "race-analysis", LAPS_B),
                               ("2031", "aaa", "race-lap-chart", CHART_A)], ["aaa-2031", "bbb-2031"])
    assert ("lap_times", "aaa-2031", "r", 6, "loaded") in report_of(first)
    assert len(laps_in(spark, store)) == 8
    again = run(spark, store, [("2031", "aaa", "race-analysis", LAPS_A_SHORT)], ["aaa-2031", "bbb-2031"])
    assert report_of(again) == [
        ("drivers", "aaa-2031", "r", 1, "loaded"),
        ("lap_times", "aaa-2031", "r", 2, "loaded"),
    ]
    assert laps_in(spark, store) == [("aaa-2031", 7, 1), ("aaa-2031", 7, 2), ("bbb-2031", 5, 1), ("bbb-2031", 5, 2)]
    # reloading only the lap sheet never cascades into the lap chart
    assert I.stored_table(spark, store, "lap_chart").count() == 4


def test_empty_rejected_and_unknown_units_keep_old_rows(spark):
    store = fresh_dir(spark, "store")
    run(spark, store, [("2031", "aaa", "race-analysis", LAPS_A)], ["aaa-2031"])
    bad_car = LAPS_A_SHORT.replace(" 7 A. ALDER", "100 A. ALDER")
    dup_lap = LAPS_A_SHORT.replace("     2  1:31.000", "     1  1:31.000")
    for text in ["", dup_lap]:
        rep = report_of(run(spark, store, [("2031", "aaa", "race-analysis", text)], ["aaa-2031"]))
        assert {s for (t, _, _, _, s) in rep if t == "lap_times"} <= {"empty", "rejected"}
        assert len(laps_in(spark, store)) == 6
    rep = report_of(run(spark, store, [("2031", "zzz", "race-analysis", bad_car)], ["aaa-2031"]))
    assert all(s == "rejected" for (_, _, _, _, s) in rep)
    assert len(laps_in(spark, store)) == 6


def test_unparsed_sheets(spark):
    cur = sheets(spark, [("2031", "aaa", "race-analysis", LAPS_A), ("2031", "aaa", "race-trap", "  \n"),
                         ("2031", "aaa", "race-grid", "garbage\n")])
    got = sorted((r.kind, r.reason) for r in I.unparsed_sheets(cur).collect())
    assert got == [("race-grid", "no rows"), ("race-trap", "empty")]


def test_report_counts_match_extraction(spark, sf0001):
    from pitwall import jobs

    rep = jobs.rebuild_race_tables_job(spark, sf0001)
    loaded = rep.where(F.col("status") == "loaded").groupBy("table").agg(F.sum("rows").alias("n"))
    counts = {r.table: r.n for r in loaded.collect()}
    assert counts["lap_times"] == jobs.extract_lap_times_job(spark, sf0001).count()
    assert rep.select("table", "race_id", "session").distinct().count() == rep.count()


def test_import_twice_changes_nothing(spark):
    store = fresh_dir(spark, "store")
    docs = [("2031", "aaa", "race-analysis", LAPS_A), ("2031", "bbb", "race-analysis", LAPS_B),
            ("2031", "aaa", "race-lap-chart", CHART_A)]
    first = report_of(run(spark, store, docs, ["aaa-2031", "bbb-2031"]))
    tables_once = {n: sorted(map(tuple, I.stored_table(spark, store, n).collect())) for n in ["drivers", "lap_times", "lap_chart"]}
    second = report_of(run(spark, store, list(reversed(docs)), ["aaa-2031", "bbb-2031"]))
    tables_twice = {n: sorted(map(tuple, I.stored_table(spark, store, n).collect())) for n in ["drivers", "lap_times", "lap_chart"]}
    assert first == second
    assert tables_once == tables_twice


def test_analyses_read_a_partitioned_store(spark, sf0001):
    from pitwall import jobs

    store = fresh_dir(spark, "store")
    t = jobs.Tables(spark, sf0001)
    I.seed_store({n: t.get(n) for n in ["race_history", "lap_times", "race_results", "drivers", "lap_chart"]}, store)
    for name in ["race_trace", "cumulative_delta", "lap_positions", "with_driver_names"]:
        job = getattr(jobs, f"{name}_job")
        flat = sorted(map(tuple, job(spark, sf0001).collect()), key=str)
        # The store has no races/fuel tables; these analyses do not need them.
        stored = sorted(map(tuple, job(spark, store).collect()), key=str)
        assert stored == flat, name
