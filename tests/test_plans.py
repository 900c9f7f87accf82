"""Plan checks: analyses stay in the JVM (no Python evaluation), no
cartesian products, a race filter prunes partitions of a stored table, and
the lap windows are partitioned by race and car."""

import pytest

from pitwall import jobs
from pitwall.plans import ingest as I
from pitwall.session import fresh_dir
from pitwall.sources.tables import read_table

ANALYSES = [
    "race_trace", "lap_series", "fuel_adjusted_laps", "cumulative_delta", "lap_delta", "car_totals_hms",
    "lap_sum_check", "race_summary", "extract_lap_times", "extract_history", "extract_race_results",
    "check_keys", "check_parents", "doc_manifest", "read_schedule", "championship_standings",
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_and_no_cartesian(spark, sf0001, name):
    plan = plan_of(getattr(jobs, f"{name}_job")(spark, sf0001))
    for op in ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert op not in plan, op


def test_race_filter_prunes_partitions(spark, sf0001):
    store = fresh_dir(spark, "prune")
    I.seed_store({"lap_times": jobs.Tables(spark, sf0001).lap_times}, store)
    race = jobs.Tables(spark, sf0001).races.first().race_id
    df = read_table(spark, store, "lap_times", race_id=race, no=1)
    files = df.inputFiles()
    assert files and all(f"race_id={race}/" in f for f in files)
    assert df.columns == ["race_id", "session", "no", "lap", "pit", "time_ms", "time_of_day"]
    assert df.count() == jobs.Tables(spark, sf0001).lap_times.where(f"race_id = '{race}' and no = 1").count()


def test_running_sums_are_partitioned_by_race_and_car(spark, sf0001):
    plan = plan_of(jobs.race_trace_job(spark, sf0001))
    assert "windowspecdefinition(race_id" in plan and "SinglePartition" not in plan


def test_one_race_of_the_archive_is_a_pushed_filter(spark, sf0001):
    from pitwall.sources.sheets import read_sheets

    t = jobs.Tables(spark, sf0001)
    race = t.races.first().race_id
    df = read_sheets(t.sheets, race_id=race)
    code, season = race.split("-")
    assert f"StringStartsWith(path,{season}/{code}/)" in plan_of(df)
    assert {r.race_id for r in df.collect()} == {race}
    assert df.count() == jobs.read_sheets_job(spark, sf0001).where(f"race_id = '{race}'").count()
