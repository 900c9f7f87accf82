"""Column functions, the text-archive reader and the sinks (made-up values)."""

import glob

from pyspark.sql import functions as F

from pitwall.functions import columns as C
from pitwall.plans import exports as EX
from pitwall.sources.sheets import read_sheet_files, read_sheets


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first().v


def test_race_key_parts(spark):
    assert one(spark, C.make_race_id(F.lit("TST"), F.lit(2031))) == "tst-2031"
    assert one(spark, C.race_code(F.lit("tst-2031"))) == "tst"
    assert one(spark, C.race_season(F.lit("tst-2031"))) == "2031"
    assert one(spark, C.surname(F.lit("F. VAN DER FIR"))) == "VAN DER FIR"


def test_document_urls(spark):
    assert one(spark, C.event_page_url("https://t.example", F.lit(2031), F.lit("Great Lakes "))) == (
        "https://t.example/2031/great-lakes-grand-prix-event-documents"
    )
    assert one(spark, C.doc_url("https://t.example", F.lit(2031), F.lit(5), F.lit("tst"), F.lit("R0_Timing_RaceLapChart_V01"))) == (
        "https://t.example/f1-2031/f1-2031-05/2031_05_TST_F1_R0_Timing_RaceLapChart_V01.pdf"
    )
    assert one(spark, C.doc_path(F.lit(2031), F.lit("TST"), F.lit("race-lap-chart"))) == "2031/tst/tst-race-lap-chart.pdf"


def test_format_and_round(spark):
    assert one(spark, C.format_duration(F.lit(90061001))) == "25:01:01.001"
    assert one(spark, C.format_duration(F.lit(None).cast("long"))) is None
    assert one(spark, C.round_half_up_div(F.lit(5), F.lit(2))) == 3
    assert one(spark, C.round_half_up_div(F.lit(274001), F.lit(3))) == 91334
    assert one(spark, C.seconds_ms(F.lit("101.25"))) == 101250


def test_read_sheet_files(spark, tmp_path):
    base = tmp_path / "archive" / "2031" / "tst"
    base.mkdir(parents=True)
    (base / "tst-race-trap.txt").write_text(" 1    7 A. ALDER      318.4   14:02:50\n")
    (base / "tst-race-grid.pdf.txt").write_text("\f")
    (base / "notes.txt").write_text("ignored")
    cur = read_sheets(read_sheet_files(spark, str(tmp_path / "archive")))
    assert sorted((r.race_id, r.kind, r.text) for r in cur.collect()) == [
        ("tst-2031", "race-grid", "\f"), ("tst-2031", "race-trap", " 1    7 A. ALDER      318.4   14:02:50\n")
    ]


def test_pipe_and_html_sinks(spark, tmp_path):
    df = spark.createDataFrame([("a<b", 1), ("c&d", None)], "name string, n int")
    EX.write_csv(df.orderBy("name"), str(tmp_path / "p"), sep="|")
    lines = [ln for f in sorted(glob.glob(str(tmp_path / "p" / "part-*"))) for ln in open(f).read().splitlines()]
    assert lines == ["name|n", "a<b|1", "c&d|"]
    EX.write_html_rows(df.orderBy("name"), str(tmp_path / "h"))
    html = [ln for f in sorted(glob.glob(str(tmp_path / "h" / "part-*"))) for ln in open(f).read().splitlines()]
    assert html == ["<tr><td>a&lt;b</td><td>1</td></tr>", "<tr><td>c&amp;d</td><td></td></tr>"]


def test_read_dimension_csv(spark, tmp_path):
    from pitwall.sources.dimensions import read_dimension

    # Made-up race rows.
    (tmp_path / "races.csv").write_text(
        "race_id,rd,date,gp,location,start_time_local,start_time_gmt,lap_km,lap_mi,laps,fta\n"
        "tst-2031,5,2031-05-11,Test,Somewhere,14:00,12:00,4.655,2.892,66,\n"
    )
    df = read_dimension(spark, "races", str(tmp_path / "races.csv"), fmt="csv")
    r = df.first()
    assert (r.race_id, r.rd, str(r.date), str(r.lap_km), r.fta) == ("tst-2031", 5, "2031-05-11", "4.655", None)


def test_write_export_formats(spark, tmp_path):
    df = spark.createDataFrame([("a", 1)], "name string, n int")
    for fmt in ["csv", "list", "html"]:
        assert EX.write_export(df, str(tmp_path / fmt), fmt)
    import pytest

    with pytest.raises(ValueError):
        EX.write_export(df, str(tmp_path / "x"), "xml")
