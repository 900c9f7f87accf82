"""PDF conversion with a caller's decoder, band unfolding, and the delta
crosstab against its long form."""

import datetime as dt

from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.operators import extract as X
from pitwall.operators import laps as L
from pitwall.schemas import SHEETS
from pitwall.sources.sheets import pdf_archive_text, read_sheets

T0 = dt.datetime(2031, 5, 1, 12, 0, 0)


def test_pdf_conversion_reports_errors(spark, tmp_path):
    def fake_decoder(content: bytes) -> str:
        # Made-up "PDF" bytes for the test: a marker line, then the text.
        head, _, body = content.partition(b"\n")
        if head != b"%FAKE-PDF":
            raise ValueError("not a test document")
        return body.decode("utf-8")

    arch = tmp_path / "pdf" / "2031" / "tst"
    arch.mkdir(parents=True)
    (arch / "tst-race-trap.pdf").write_bytes(b"%FAKE-PDF\n 1    7 A. ALDER      318.4   14:02:50\n")
    (arch / "tst-race-grid.pdf").write_bytes(b"garbage")
    rows = [(i, f"2031/tst/tst-{k}.pdf", "", T0) for i, k in enumerate(["race-trap", "race-grid", "race-laps"])]
    sheets = read_sheets(spark.createDataFrame(rows, SHEETS))
    got = {r.path: (r.text, r.error) for r in pdf_archive_text(spark, sheets, str(tmp_path / "pdf"), fake_decoder).collect()}
    assert got["2031/tst/tst-race-trap.pdf"] == (" 1    7 A. ALDER      318.4   14:02:50\n", None)
    assert got["2031/tst/tst-race-grid.pdf"][0] is None and "not a test document" in got["2031/tst/tst-race-grid.pdf"][1]
    assert got["2031/tst/tst-race-laps.pdf"] == (None, "file not found")
    converted = pdf_archive_text(spark, sheets, str(tmp_path / "pdf"), fake_decoder).where("error is null")
    again = read_sheets(converted.select("sheet_id", "path", "text", "modified_at"))
    assert [(r.race_id, r.kind) for r in again.collect()] == [("tst-2031", "race-trap")]


def test_pdf_job_without_archive(spark, sf0001):
    df = jobs.pdfs_to_sheets_job(spark, sf0001)
    assert df.count() == jobs.read_sheets_job(spark, sf0001).count()
    assert df.where(F.col("error") != "file not found").count() == 0


def test_sheet_bands_label_cells(spark):
    text = (
        " 7 A. ALDER                        13 B. DE BIRCH\n\n"
        "LAP      TIME   LAP      TIME      LAP      TIME   LAP      TIME\n"
        "  1  14:01:35     3  1:31.000        1  14:01:36     3  1:29.000\n"
        "\f"
        "LAP 1                    LAP 2\n\n"
        "NO     GAP      TIME     NO     GAP      TIME\n"
        " 5          1:34.000      5          1:30.000\n"
    )
    sheets = read_sheets(spark.createDataFrame([(1, "2031/tst/tst-race-analysis.pdf", text.split("\f")[0], T0),
                                                (2, "2031/tst/tst-race-history.pdf", text.split("\f")[1], T0)], SHEETS))
    got = sorted((r.kind, r.band, r.label, r.cell.strip()) for r in X.all_sheet_bands(sheets).collect())
    assert got == [
        ("race-analysis", 0, "7", "1  14:01:35     3  1:31.000"),
        ("race-analysis", 1, "13", "1  14:01:36     3  1:29.000"),
        ("race-history", 0, "1", "5          1:34.000"),
        ("race-history", 1, "2", "5          1:30.000"),
    ]


def test_delta_crosstab_is_the_pivoted_long_form(spark, sf0001):
    laps = L.race_laps(jobs.Tables(spark, sf0001).race_history, jobs.Tables(spark, sf0001).lap_times)
    wide = L.delta_crosstab(laps)
    long = L.cumulative_delta(laps).groupBy("race_id", "lap", "no").agg(F.max("cum_diff").alias("v"))
    expected = {(r.race_id, r.lap, str(r.no)): r.v for r in long.collect()}
    got = {}
    for r in wide.collect():
        d = r.asDict()
        for car, v in d.items():
            if car not in ("race_id", "lap") and v is not None:
                got[(d["race_id"], d["lap"], car)] = v
    assert got == {k: v for k, v in expected.items() if v is not None}


def test_sheet_bands_cover_grouped_layouts(spark):
    text = " 1   13 B. DE BIRCH   28.100    5 D. DAMSON     31.250    7 A. ALDER    29.400\n"
    sheets = read_sheets(spark.createDataFrame([(1, "2031/tst/tst-race-sectors.pdf", text, T0)], SHEETS))
    got = sorted((r.band, r.label, r.cell) for r in X.all_sheet_bands(sheets).collect())
    assert got == [(0, "1", "13 B. DE BIRCH   28.100"), (1, "2", "5 D. DAMSON     31.250"), (2, "3", "7 A. ALDER    29.400")]
