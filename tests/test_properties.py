"""Properties: duration parsing inverts formatting, the race trace of a
winner whose laps sum to the official time ends at zero, and one race's
rows never change another race's results."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.functions.columns import duration_ms, format_duration
from pitwall.operators import laps as L
from pitwall.operators import pace as P
from pitwall.schemas import LAP_TIMES, RACE_HISTORY, RACE_RESULTS


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=99 * 3_600_000), min_size=1, max_size=200))
def test_duration_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ms long")
    back = df.select("ms", duration_ms(format_duration("ms")).alias("back")).collect()
    assert all(r.ms == r.back for r in back)


def test_short_forms(spark):
    df = spark.createDataFrame([("1:02:03.456",), ("12:03.456",), ("59.5",), (".5",), ("14:01:35",), ("x",)], "t string")
    assert [r.ms for r in df.select(duration_ms("t").alias("ms")).collect()] == [3723456, 723456, 59500, None, None, None]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=60_000, max_value=200_000), min_size=1, max_size=60))
def test_trace_of_exact_winner_ends_at_zero(spark, lap_ms):
    race = "prp-2031"
    hist = spark.createDataFrame([(race, 7, 1, False, lap_ms[0])], RACE_HISTORY)
    rest = [(race, "r", 7, i + 1, False, ms, None) for i, ms in enumerate(lap_ms) if i > 0]
    laps = L.race_laps(hist, spark.createDataFrame(rest, LAP_TIMES))
    res = spark.createDataFrame(
        [(race, 1, None, 7, "A. ALDER", "GBR", "Team", len(lap_ms), sum(lap_ms), None, None, None, None, None)],
        RACE_RESULTS,
    )
    last = P.race_trace(laps, res).orderBy(F.desc("idx")).first()
    assert last.idx == len(lap_ms) and abs(last.gap_secs) < 1e-9


def test_other_races_do_not_change_results(spark, sf0001, sf001):
    small = jobs.race_trace_job(spark, sf0001)
    ids = [r.race_id for r in small.select("race_id").distinct().collect()]
    t = jobs.Tables(spark, sf001)
    extra = L.race_laps(t.race_history, t.lap_times).where(~F.col("race_id").isin(ids))
    extra_results = t.race_results.where(~F.col("race_id").isin(ids))
    s = jobs.Tables(spark, sf0001)
    laps = L.race_laps(s.race_history, s.lap_times).unionByName(extra)
    combined = P.race_trace(laps, s.race_results.unionByName(extra_results)).where(F.col("race_id").isin(ids))
    assert sorted(map(tuple, combined.collect())) == sorted(map(tuple, small.collect()))


def test_running_sums_of_a_long_series(spark):
    import random

    rnd = random.Random(7)
    # Two made-up cars, one with very many laps; some laps are repeated and some have no time.
    rows = [("hot-2031", 1, lap, False, rnd.choice([None, rnd.randint(60000, 90000)])) for lap in range(1, 700) for _ in (0, 1)]
    rows += [("hot-2031", 2, lap, False, rnd.randint(60000, 90000)) for lap in range(1, 40)]
    laps = spark.createDataFrame(rows, "race_id string, no int, lap int, pit boolean, time_ms long")
    diffs = [(r.no, r.lap, r["diff"]) for r in L.lap_delta(laps).collect()]
    for no, lap, total in L.cumulative_delta(laps).select("no", "lap", "cum_diff").collect():
        known = [d for n, at, d in diffs if n == no and at <= lap and d is not None]
        assert (total is None) == (not known) and abs((total or 0) - sum(known)) < 1e-6
    result = (1, None, "A. ALDER", "GBR", "Team", 700, 50_000_000, None, None, None, None, None)
    series = P.lap_series(laps, spark.createDataFrame([("hot-2031", result[0], result[1], 1, *result[2:])], RACE_RESULTS)).collect()
    times = sorted((lap, ms) for _, no, lap, _, ms in rows if no == 1 and ms is not None)
    assert sorted((r.idx, r.lap, round(r.secs * 1000)) for r in series) == [(i, *x) for i, x in enumerate(times, 1)]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="0123456789:. PDNFSa", max_size=14), min_size=1, max_size=100))
def test_duration_parse_never_fails(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(duration_ms("t").alias("ms")).collect()
    assert all(r.ms is None or r.ms >= 0 for r in got)
