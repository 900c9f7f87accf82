"""Stints, intervals and driver seasons of a made-up race."""

from pitwall.operators import race_story as RS
from pitwall.schemas import RACE_RESULTS

LAPS = "race_id string, no int, lap int, pit boolean, time_ms long"


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stints_end_with_the_pit_lap(spark):
    laps = spark.createDataFrame(
        [("aaa-2031", 1, 1, False, 95_000), ("aaa-2031", 1, 2, False, 90_000), ("aaa-2031", 1, 2, False, 90_000),
         ("aaa-2031", 1, 3, True, 99_000), ("aaa-2031", 1, 5, False, None), ("aaa-2031", None, 2, True, 1)], LAPS)
    assert found(RS.race_stints(laps)) == [
        ("aaa-2031", 1, 1, 1, 3, 3, 284_000, 90_000, 90.0),
        ("aaa-2031", 1, 2, 5, 5, 1, None, None, None),
    ]


def test_intervals_need_every_lap_so_far(spark):
    laps = spark.createDataFrame(
        [("aaa-2031", 1, 1, False, 95_000), ("aaa-2031", 1, 2, False, 90_000), ("aaa-2031", 2, 1, False, 96_000),
         ("aaa-2031", 2, 2, False, 91_500), ("aaa-2031", 3, 2, False, 80_000)], LAPS)
    chart = spark.createDataFrame(
        [("aaa-2031", 2, 1, 1), ("aaa-2031", 2, 2, 2), ("aaa-2031", 2, 4, 3)], "race_id string, lap int, pos int, no int")
    assert found(RS.race_intervals(chart, laps)) == [
        ("aaa-2031", 2, 1, 1, 185_000, None, None, 0),
        ("aaa-2031", 2, 2, 2, 187_500, 1, 2_500, 2_500),
        ("aaa-2031", 2, 4, 3, None, 2, None, None),
    ]


def test_driver_season(spark):
    def row(race_id, pos, status, no, driver, laps, best):
        return (race_id, pos, status, no, driver, "GBR", "Team", laps, None, None, None, None, best, None)

    results = spark.createDataFrame(
        [row("aaa-2031", 1, None, 7, "A. ALDER", 50, 80_000), row("aaa-2031", None, "DNF", 5, "D. DAMSON", 12, 80_000),
         row("bbb-2031", None, "DNS", 7, "A. ALDER", 0, None), row("bbb-2031", 3, None, 5, "D. DAMSON", 40, 85_000)], RACE_RESULTS)
    chart = spark.createDataFrame(
        [("aaa-2031", 7, 1, 1), ("aaa-2031", 5, 2, 1), ("aaa-2031", 7, 3, 1), ("aaa-2031", 9, 4, 1), ("aaa-2031", 7, 2, 2)],
        "race_id string, no int, lap int, pos int")
    assert found(RS.driver_seasons(results, chart)) == [
        ("2031", "A. ALDER", 1, 1, 1, 0, 1, 50, 2, 1),
        ("2031", "D. DAMSON", 2, 0, 1, 1, 3, 52, 1, 2),
    ]
