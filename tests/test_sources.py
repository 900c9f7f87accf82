"""Sources against their plain-SQL statements: schedule feeds, dimension
loading and filtered table scans."""

import pytest

from conftest import assert_same, duck_rows
from pitwall import jobs
from pitwall.sql_text import sql_for

NAMES = ["read_schedule", "load_dimensions", "read_race_table"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    df = getattr(jobs, f"{name}_job")(spark, root)
    assert_same(df, duck_rows(root, sql_for(name)))


def test_filters_reach_the_scan(spark, sf001):
    plan = jobs.read_race_table_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(no), EqualTo(no,1)]" in plan


def test_schedule_feed_rules(spark):
    import datetime as dt

    from pitwall.schemas import SCHEDULE_FEED
    from pitwall.sources.schedule import read_schedule

    # Made-up feed documents: one season fetched twice, the later copy moves a date.
    def doc(date, time_xml):
        return (
            '<?xml version="1.0" encoding="utf-8"?><MRData><RaceTable season="2031">'
            '<Race season="2031" round="1" url="https://w.example/2031_Ölstad">'
            "<RaceName>Ölstad Grand Prix</RaceName>"
            '<Circuit circuitId="olstad" url="https://w.example/Olstad_Ring"><CircuitName>Ölstad Ring</CircuitName>'
            '<Location lat="1.5" long="-2.25"><Locality>Ölstad</Locality><Country>Nowhere</Country></Location></Circuit>'
            f"<Date>{date}</Date>{time_xml}</Race></RaceTable></MRData>"
        )

    feeds = spark.createDataFrame(
        [(1, "https://api.example/cal/2031", dt.datetime(2031, 1, 1), doc("2031-03-01", "<Time>13:00:00Z</Time>")),
         (2, "https://api.example/cal/2031", dt.datetime(2031, 2, 1), doc("2031-03-08", ""))],
        SCHEDULE_FEED,
    )
    [r] = read_schedule(feeds).collect()
    assert (r.feed_id, r.season, r.rd, str(r.date), r.start_time_gmt) == (2, 2031, 1, "2031-03-08", None)
    assert (r.gp, r.circuit_name, r.locality, r.lat, r.lon) == ("Ölstad Grand Prix", "Ölstad Ring", "Ölstad", 1.5, -2.25)


def test_dimension_rules(spark):
    import datetime as dt
    from decimal import Decimal

    from pitwall.schemas import FUEL, RACES
    from pitwall.sources.dimensions import load_dimensions

    d = dt.date(2031, 5, 1)
    # Made-up races: one good, one with a bad key, one missing its lap count.
    races = spark.createDataFrame(
        [("aaa-2031", 1, d, "A", "x", "14:00", "12:00", Decimal("4.5"), Decimal("2.8"), 50, None),
         ("AAA-2031", 2, d, "B", "x", "14:00", "12:00", Decimal("4.5"), Decimal("2.8"), 50, None),
         ("bbb-2031", 3, d, "C", "x", "14:00", "12:00", Decimal("4.5"), Decimal("2.8"), None, True)], RACES)
    f = (Decimal("2.50"), Decimal("0.30"), Decimal("100.0"))
    fuel = spark.createDataFrame(
        [("aaa-2031", *f), ("aaa-2031", *f),                      # a copy: counted once
         ("bbb-2031", *f),                                        # race not loaded
         ("ccc-2031", *f), ("ccc-2031", Decimal("2.40"), f[1], f[2])],  # differing rows
        FUEL)
    good_races, good_fuel, report = load_dimensions(races, fuel)
    assert [r.race_id for r in good_races.collect()] == ["aaa-2031"]
    assert [r.race_id for r in good_fuel.collect()] == ["aaa-2031"]
    assert sorted(map(tuple, report.collect())) == [("fuel", 5, 1, 3, 1), ("races", 3, 0, 2, 1)]
