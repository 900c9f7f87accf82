"""Sheet extraction on small hand-written sheets (all names, teams and times
are made up for the tests), plus a check against the stored tables of races
that were re-issued as sheets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.operators import extract as X
from pitwall.schemas import SHEETS
from pitwall.sources.sheets import read_sheets

T0 = dt.datetime(2031, 5, 1, 12, 0, 0)


def sheets_of(spark, *docs):
    rows = [(i, f"2031/tst/tst-{kind}.pdf", text, T0) for i, (kind, text) in enumerate(docs)]
    return read_sheets(spark.createDataFrame(rows, SHEETS))


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


LAP_SHEET = (
    " 7 A. ALDER                        13 B. DE BIRCH\n"
    "\n"
    "LAP      TIME   LAP      TIME      LAP      TIME   LAP      TIME\n"
    "  1  14:01:35     3  1:31.000        1  14:01:36     3  1:29.000\n"
    "  2  1:30.500                        2 P 1:52.750\n"
)


def test_lap_times_and_drivers(spark):
    s = sheets_of(spark, ("race-analysis", LAP_SHEET))
    laps = rows(X.extract_lap_times(s), "no", "lap", "pit", "time_ms", "time_of_day")
    assert laps == [
        (7, 1, False, None, "14:01:35"),
        (7, 2, False, 90500, None),
        (7, 3, False, 91000, None),
        (13, 1, False, None, "14:01:36"),
        (13, 2, True, 112750, None),
        (13, 3, False, 89000, None),
    ]
    assert rows(X.extract_drivers(s), "session", "no", "name") == [("r", 7, "A. ALDER"), ("r", 13, "B. DE BIRCH")]


def test_lap_times_wide_time_and_repeated_title(spark):
    text = (
        " 7 A. ALDER                        13 B. DE BIRCH\n\n"
        "LAP      TIME   LAP      TIME      LAP      TIME   LAP      TIME\n"
        "  1  1:02:03.456   3  12:03.456      1  14:01:36\n"
        "\f\n"
        " 7 A. ALDER                        13 B. DE BIRCH\n\n"
        "NO       TIME   NO       TIME      NO       TIME   NO       TIME\n"
        "                                     2  1:29.000\n"
    )
    s = sheets_of(spark, ("session1-times", text))
    laps = rows(X.extract_lap_times(s), "no", "lap", "time_ms", "time_of_day")
    assert laps == [(7, 1, 3723456, None), (7, 3, 723456, None), (13, 1, None, "14:01:36"), (13, 2, 89000, None)]
    assert rows(X.extract_drivers(s), "no", "name") == [(7, "A. ALDER"), (13, "B. DE BIRCH")]


HISTORY = (
    "LAP 1                    LAP 2\n"
    "\n"
    "NO     GAP      TIME     NO     GAP      TIME\n"
    " 5          1:34.000      5          1:30.000\n"
    " 7   1.000  1:35.000      7   1.500  1:30.500\n"
    "13   2.250  1:36.250     44   5.000  1:32.000\n"
    "44   3.000  1:37.000     13     PIT  1:52.750\n"
)


def test_history(spark):
    s = sheets_of(spark, ("race-history", HISTORY))
    got = rows(X.extract_history(s), "no", "lap", "pit", "time_ms")
    assert len(got) == 8
    assert (13, 2, True, 112750) in got and (5, 1, False, 94000) in got and (44, 2, False, 92000) in got


def test_history_fused_numbers(spark):
    text = (
        "LAP 9                    LAP 10\n\n"
        "NO     GAP      TIME     NO     GAP      TIME\n"
        "44101.250  1:40.000      44   1 LAP  1:40.000\n"
        "1011 LAPS  0:54.880       9 42.6851:04:36.806\n"
    )
    s = sheets_of(spark, ("race-history", text))
    got = rows(X.extract_history(s), "no", "lap", "time_ms")
    assert got == [(9, 10, 3876806), (10, 9, 54880), (44, 9, 100000), (44, 10, 100000)]


def test_lap_chart(spark):
    text = "GRID     5   7  13  44\nLAP 1    5   7  13  44\nLAP 2    5   7  44  13\nLAP 3    5   7  13            Page 1 of 1\n"
    got = rows(X.extract_lap_chart(sheets_of(spark, ("race-lap-chart", text))), "lap", "pos", "no")
    assert len(got) == 11 and (2, 4, 13) in got and (3, 3, 13) in got


def test_grid(spark):
    text = (
        " 1    5 D. DAMSON         1:25.100\n"
        "        Team North\n"
        "                                    7 A. ALDER *      1:25.300    2\n"
        "                                      Team South\n"
        " 3   13 B. DE BIRCH\n"
        "        Team South\n"
    )
    got = rows(X.extract_grid(sheets_of(spark, ("race-grid", text))), "pos", "no", "driver", "entrant", "time_ms")
    assert got == [
        (1, 5, "D. DAMSON", "Team North", 85100),
        (2, 7, "A. ALDER", "Team South", 85300),
        (3, 13, "B. DE BIRCH", "Team South", None),
    ]


def test_practice_results(spark):
    text = (
        " 1   7 A. ALDER       GBR   Team South    1:26.000   21            209.302   10:45:10\n"
        " 2  13 B. DE BIRCH    FRA   North-West Racing 1:26.450   18    0.450   208.213   11:02:33\n"
        " 3  44 C. O'CEDAR     IRL   Team North                2\n"
        " 4   6 F. LINRAN-GRIRANDOR TEKSTONLOMIR   Team West    1:27.000   9    1.000   200.000   11:00:00\n"
    )
    got = rows(
        X.extract_practice_results(sheets_of(spark, ("session2-classification", text))),
        "session", "pos", "no", "driver", "nat", "entrant", "time_ms", "laps", "gap_ms", "time_of_day",
    )
    assert got == [
        ("p2", 1, 7, "A. ALDER", "GBR", "Team South", 86000, 21, None, "10:45:10"),
        ("p2", 2, 13, "B. DE BIRCH", "FRA", "North-West Racing", 86450, 18, 450, "11:02:33"),
        ("p2", 3, 44, "C. O'CEDAR", "IRL", "Team North", None, 2, None, None),
        ("p2", 4, 6, "F. LINRAN-GRIRANDOR TEKSTONLO", "MIR", "Team West", 87000, 9, 1000, "11:00:00"),
    ]


def test_qualifying_results(spark):
    text = (
        " 1   5 D. DAMSON     Team North   1:26.900   6   100.000   14:10:02   1:25.800   5   14:35:40   1:25.100   4   14:58:59\n"
        " 2  13 B. DE BIRCH   Team South   1:28.638   7   102.000   14:12:45\n"
        "    44 C. O'CEDAR    Team North   DNF        1\n"
        "POLE POSITION LAP\n"
        "     5 D. DAMSON     Team North   1:25.100\n"
    )
    df = X.extract_qualifying_results(sheets_of(spark, ("qualifying-classification", text)))
    got = rows(df, "no", "pos", "q1_time_ms", "q1_status", "q1_laps", "q2_time_ms", "q3_time_ms", "q3_tod")
    assert got == [
        (5, 1, 86900, None, 6, 85800, 85100, "14:58:59"),
        (13, 2, 88638, None, 7, None, None, None),
        (44, None, None, "DNF", 1, None, None, None),
    ]


def test_race_results(spark):
    text = (
        " 1   7 A. ALDER        GBR   Team South   3   0:04:36.500            195.298   1:30.500   2\n"
        " 2  13 B. DE BIRCH *   FRA   Team South   3   0:04:58.000   21.500   181.208   1:29.000   3\n"
        "    44 C. O'CEDAR      IRL   Team North   2      3:09.000   DNF      190.476   1:32.000   2\n"
        "DQ   5 D. DAMSON       ESP   Team North   3   0:04:34.001            197.080   1:30.000   2\n"
        "     9 E. ELM          ITA   Team West    0                 DNS\n"
        " 3  11 G. GUM          ITA   Team West    1     25:13.456   2 LAPS   100.000\n"
        "FASTEST LAP\n"
        " 1   7 A. ALDER        GBR   Team South   3   0:04:36.500            195.298   1:30.500   2\n"
    )
    df = X.extract_race_results(sheets_of(spark, ("race-classification", text)))
    got = rows(df, "no", "pos", "status", "driver", "laps", "total_ms", "gap_ms", "gap_laps", "best_ms", "on_lap")
    assert got == [
        (5, None, "DQ", "D. DAMSON", 3, 274001, None, None, 90000, 2),
        (7, 1, None, "A. ALDER", 3, 276500, None, None, 90500, 2),
        (9, None, "DNS", "E. ELM", 0, None, None, None, None, None),
        (11, 3, None, "G. GUM", 1, 1513456, None, 2, None, None),
        (13, 2, None, "B. DE BIRCH", 3, 298000, 21500, None, 89000, 3),
        (44, None, "DNF", "C. O'CEDAR", 2, 189000, None, None, 92000, 2),
    ]


def test_one_line_layouts(spark):
    s = sheets_of(
        spark,
        ("race-summary", "13 B. DE BIRCH    Team South    2   14:03:25   1   22.150   22.150\n"
                         "31 L. STONTEKSTON-JORGRIGranite Racing   25   14:38:00   2    27.491  1:16.927\n"),
        ("race-trap", " 1    7 A. ALDER      318.4   14:02:50\n"),
        ("race-speeds", " 1    7 A. ALDER      290.1    13 B. DE BIRCH   301.7     5 D. DAMSON   310.0\n"
                        " 2   13 B. DE BIRCH   289.0                                 7 A. ALDER    309.0\n"),
        ("qualifying-sectors", " 1   13 B. DE BIRCH   28.100    5 D. DAMSON     31.250    7 A. ALDER    29.400\n"),
    )
    assert rows(X.extract_pit_stops(s), "no", "driver", "entrant", "lap", "stop", "duration_ms", "total_ms") == [
        (13, "B. DE BIRCH", "Team South", 2, 1, 22150, 22150),
        (31, "L. STONTEKSTON-JORGRI", "Granite Racing", 25, 2, 27491, 76927),
    ]
    assert rows(X.extract_speed_traps(s), "session", "pos", "no", "time_of_day") == [("r", 1, 7, "14:02:50")]
    speeds = rows(X.extract_max_speeds(s), "speedtrap", "pos", "no")
    assert speeds == [(1, 1, 7), (1, 2, 13), (2, 1, 13), (2, 2, 7), (3, 1, 5)]
    sectors = rows(X.extract_best_sectors(s), "session", "sector", "no", "time_ms")
    assert sectors == [("q", 1, 13, 28100), ("q", 2, 5, 31250), ("q", 3, 7, 29400)]


def test_sheet_lines_pages_and_numbering(spark):
    s = sheets_of(spark, ("race-grid", "a\n\nb\n\fc\n"), ("race-trap", ""))
    got = rows(X.sheet_lines(s), "kind", "page", "line_no", "line")
    assert got == [("race-grid", 1, 1, "a"), ("race-grid", 1, 2, ""), ("race-grid", 1, 3, "b"), ("race-grid", 2, 4, "c")]


def test_current_version_wins(spark):
    rows_in = [
        (1, "2031/tst/tst-race-trap.pdf", "old", T0),
        (2, "2031/tst/tst-race-trap.pdf", "new", T0 + dt.timedelta(hours=1)),
        (3, "2031/tst/tst-race-trap.pdf", "tie", T0 + dt.timedelta(hours=1)),
        (4, "2031/tst/tst-stewards-decision.pdf", "x", T0),
        (5, "2031/tst/abc-race-trap.pdf", "x", T0),
    ]
    cur = read_sheets(spark.createDataFrame(rows_in, SHEETS))
    assert rows(cur, "sheet_id", "race_id", "season", "kind", "session", "text") == [
        (3, "tst-2031", 2031, "race-trap", "r", "tie")
    ]


# Stored rows of a re-issued race are a provisional version: a few lap times
# and lap-chart places differ, and penalties (which move times, gaps and
# places) are missing, so results are compared on the columns they leave alone.
STABLE = {"race_results": ["race_id", "no", "driver", "nat", "entrant", "laps", "best_ms", "on_lap"]}


@pytest.mark.parametrize(
    "table, job, key",
    [
        ("drivers", jobs.extract_drivers_job, ["race_id", "session", "no"]),
        ("lap_times", jobs.extract_lap_times_job, ["race_id", "session", "no", "lap"]),
        ("lap_chart", jobs.extract_lap_chart_job, ["race_id", "lap", "pos"]),
        ("race_history", jobs.extract_history_job, ["race_id", "no", "lap"]),
        ("race_results", jobs.extract_race_results_job, ["race_id", "no"]),
    ],
)
def test_reissued_races_match_stored_keys(spark, sf001, table, job, key):
    """Races stored earlier and re-issued as sheets: the extracted rows have
    exactly the stored keys, and nearly all values agree."""
    ex = job(spark, sf001)
    stored = jobs.Tables(spark, sf001).get(table).dropDuplicates()
    unit = ["race_id", "session"] if "session" in ex.columns else ["race_id"]
    both = ex.select(*unit).distinct().join(stored.select(*unit).distinct(), unit)
    ex = ex.join(both, unit, "left_semi")
    stored = stored.join(both, unit, "left_semi").where(F.col("no").isNotNull() & F.col("lap" if "lap" in key else "no").isNotNull())
    assert ex.count() > 0
    assert stored.select(*key).subtract(ex.select(*key)).count() == 0
    if table != "race_history":
        assert ex.select(*key).subtract(stored.select(*key)).count() == 0
    cols = STABLE.get(table, ex.columns)
    same = ex.select(*cols).intersect(stored.select(*cols)).count()
    assert same >= 0.95 * ex.select(*cols).distinct().count()


def test_history_overflow_shifts_later_bands(spark):
    # An hour-long lap overflows its field and pushes the next band one column right.
    text = (
        "LAP 48                    LAP 49\n\n"
        "NO   GAP     TIME         NO   GAP     TIME\n"
        "84 64.401  1:12.066       84 66.284  1:12.779\n"
        "29104.6281:02:41.681       5511 LAPS  1:12.786\n"
        " 5366.0831:08:20.072        5 6 LAPS  1:12.940\n"
        "31    PIT  1:34.199       22  1 LAP  1:11.673\n"
    )
    got = rows(X.extract_history(sheets_of(spark, ("race-history", text))), "lap", "no", "pit", "time_ms")
    assert got == [
        (48, 5, False, 4100072), (48, 29, False, 3761681), (48, 31, True, 94199), (48, 84, False, 72066),
        (49, 5, False, 72940), (49, 22, False, 71673), (49, 55, False, 72786), (49, 84, False, 72779),
    ]
