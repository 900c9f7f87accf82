"""Round trip: stored lap-chart rows are rendered to sheet text with Spark,
read back with the extraction job, and must come back unchanged."""

import datetime as dt

from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.operators.extract import extract_lap_chart
from pitwall.sources.sheets import read_sheets


def render_lap_charts(lap_chart):
    per_lap = lap_chart.groupBy("race_id", "lap").agg(
        F.sort_array(F.collect_list(F.struct("pos", "no"))).alias("cars")
    )
    lines = per_lap.select(
        "race_id", "lap",
        F.concat(
            F.rpad(F.concat(F.lit("LAP "), F.col("lap").cast("string")), 7, " "),
            F.concat_ws("  ", F.transform("cars", lambda c: F.lpad(c["no"].cast("string"), 2, " "))),
        ).alias("line"),
    )
    docs = lines.groupBy("race_id").agg(F.sort_array(F.collect_list(F.struct("lap", "line"))).alias("ls"))
    code, season = F.substring("race_id", 1, 3), F.substring("race_id", 5, 4)
    return docs.select(
        F.xxhash64("race_id").alias("sheet_id"),
        F.concat(season, F.lit("/"), code, F.lit("/"), code, F.lit("-race-lap-chart.pdf")).alias("path"),
        F.concat(F.lit("GRID     1  2\n"), F.concat_ws("\n", F.transform("ls", lambda x: x["line"])), F.lit("\nPage 1 of 1\n")).alias("text"),
        F.lit(dt.datetime(2031, 1, 1)).cast("timestamp_ntz").alias("modified_at"),
    )


def test_lap_chart_round_trip(spark, sf001):
    stored = jobs.Tables(spark, sf001).lap_chart.dropDuplicates(["race_id", "lap", "pos"])
    back = extract_lap_chart(read_sheets(render_lap_charts(stored))).select("race_id", "no", "lap", "pos")
    original = stored.select("race_id", "no", "lap", "pos")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, original.collect()))
