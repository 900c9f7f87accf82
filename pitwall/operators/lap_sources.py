"""Where the two printed sources of race laps disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAP = ["race_id", "no", "lap"]


def lap_source_check(lap_times: DataFrame, history: DataFrame) -> DataFrame:
    """Race laps on which the lap sheet and the history chart disagree.

    Returns ``race_id, no, lap, issue, sheet_ms, history_ms, diff_ms`` for
    races that both sources cover.  The first issue that applies is given:
    ``not in history``, ``not on sheet``, ``no time`` (on one of them),
    ``several times`` (the chart has different ones) or ``time differs``.
    ``history_ms`` is the smallest time of the chart.  Lap 1 is not compared,
    as the lap sheet shows a clock time there; chart rows without a car are
    left out.

    Both sources are laid on top of each other and combined by lap, so every
    row is shuffled once at most.
    """
    none = F.lit(None).cast("bigint")
    sheet = lap_times.where("session = 'r' and lap > 1")
    chart = history.where("lap > 1 and no is not null")
    both = sheet.select(*LAP, F.lit(True).alias("on_sheet"), F.col("time_ms").alias("sheet"), none.alias("chart")).union(
        chart.select(*LAP, F.lit(False), none, F.col("time_ms"))
    )
    laps = both.groupBy(*LAP).agg(
        F.max("on_sheet").alias("on_sheet"),
        (~F.min("on_sheet")).alias("in_history"),
        F.min("sheet").alias("sheet_ms"),
        F.min("chart").alias("history_ms"),
        F.max("chart").alias("most_ms"),
    )
    issue = (
        F.when(~F.col("in_history"), "not in history")
        .when(~F.col("on_sheet"), "not on sheet")
        .when(F.col("sheet_ms").isNull() | F.col("history_ms").isNull(), "no time")
        .when(F.col("history_ms") != F.col("most_ms"), "several times")
        .when(F.col("sheet_ms") != F.col("history_ms"), "time differs")
    )
    covered = sheet.select("race_id").distinct().join(chart.select("race_id").distinct(), "race_id")
    return (
        laps.select(*LAP, issue.alias("issue"), "sheet_ms", "history_ms", (F.col("sheet_ms") - F.col("history_ms")).alias("diff_ms"))
        .where("issue is not null")
        .join(covered, "race_id", "left_semi")
    )
