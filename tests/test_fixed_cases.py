"""Cases in which values must come through unchanged or a rule must bite."""

import datetime as dt

from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions.columns import local_start
from pitwall.operators.extract import LAP_CELL_RE
from pitwall.operators.import_checks import broken_rules
from pitwall.plans.exports import write_csv


def test_csv_keeps_outer_spaces(spark, tmp_path):
    path = write_csv(spark.createDataFrame([(" Monaco ",)], "gp string"), str(tmp_path / "gp"))
    text = "".join(p.read_text() for p in (tmp_path / "gp").glob("part-*"))
    assert path and "\n Monaco \n" in text


def test_start_time_does_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        df = spark.createDataFrame([(dt.date(2020, 3, 29), "01:30")], "date date, gmt string")
        assert df.select(local_start("date", "gmt", "Europe/London")).first()[0] == "02:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_lap_without_a_time_leaves_the_next_lap_alone(spark):
    df = spark.createDataFrame([("2   3  1:20.500",)], "line string")
    assert df.select(F.regexp_extract_all("line", F.lit(LAP_CELL_RE), 1)).first()[0] == ["3"]


def test_repeated_speed_trap_position_is_reported(spark):
    columns = {f.name: f.dataType.simpleString() for f in schemas.TABLES["max_speeds"]}
    rows = spark.createDataFrame([("aaa-2031", "r", 1, 1, 7), ("aaa-2031", "r", 1, 2, 7), ("aaa-2031", "r", 4, 1, 100)],
                                 "race_id string, session string, speedtrap int, pos int, no int")
    assert {"speedtrap", "pos", "no"} < set(columns)
    assert sorted(tuple(r) for r in broken_rules("max_speeds", rows).collect()) == [
        ("max_speeds", "aaa-2031", "r", "key:speedtrap,no", 2),
        ("max_speeds", "aaa-2031", "r", "no_range", 1),
        ("max_speeds", "aaa-2031", "r", "part_range", 1),
    ]
