"""Named exports and CSV sinks.

There are 11 named datasets: the lap crosstab, the race laps, the five
session rosters and the four practice/qualifying lap sheets.  Each is a lazy
DataFrame (optionally for one race); ordering happens only at the sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import format_duration
from pitwall.operators.laps import lap_crosstab, race_laps

ROSTER_SESSIONS = {
    "race-drivers": "r",
    "qualifying-drivers": "q",
    "session1-drivers": "p1",
    "session2-drivers": "p2",
    "session3-drivers": "p3",
}
LAP_SESSIONS = {"qualifying-laps": "q", "session1-laps": "p1", "session2-laps": "p2", "session3-laps": "p3"}
DATASETS = ["race-laps-xtab", "race-laps", *ROSTER_SESSIONS, *LAP_SESSIONS]


def _pit_flag() -> Column:
    return F.when(F.col("pit"), F.lit("P")).alias("pit")


def race_laps_export(laps: DataFrame) -> DataFrame:
    """Race laps with ``pit`` as ``P``/NULL and ``time`` as ``hh:mm:ss.fff``."""
    return laps.select("race_id", "no", "lap", _pit_flag(), format_duration("time_ms").alias("time"))


def session_drivers_export(drivers: DataFrame, session: str) -> DataFrame:
    """One session's roster: ``race_id, no, name``."""
    return drivers.where(F.col("session") == session).select("race_id", "no", "name")


def session_laps_export(lap_times: DataFrame, session: str) -> DataFrame:
    """One session's lap-sheet rows; ``time`` is the formatted duration, or
    the clock time where the sheet printed one."""
    return lap_times.where(F.col("session") == session).select(
        "race_id", "no", "lap", _pit_flag(),
        F.coalesce(format_duration("time_ms"), F.col("time_of_day")).alias("time"),
    )


def export_dataset(tables: dict[str, DataFrame], name: str, race_id: str | None = None) -> DataFrame:
    """One named dataset, optionally for one race; an unknown name is an error."""
    if name not in DATASETS:
        raise ValueError(f"unknown dataset {name!r}; known: {', '.join(DATASETS)}")
    t = {k: (v.where(F.col("race_id") == race_id) if race_id is not None else v) for k, v in tables.items()}
    if name == "race-laps-xtab":
        return lap_crosstab(race_laps(t["race_history"], t["lap_times"]))
    if name == "race-laps":
        return race_laps_export(race_laps(t["race_history"], t["lap_times"]))
    if name in ROSTER_SESSIONS:
        return session_drivers_export(t["drivers"], ROSTER_SESSIONS[name])
    return session_laps_export(t["lap_times"], LAP_SESSIONS[name])


def ordered(df: DataFrame, name: str) -> DataFrame:
    """Output order of a dataset: crosstab by race and lap, rosters by race
    and car, laps by race, car and lap."""
    if name == "race-laps-xtab":
        return df.orderBy("race_id", "lap")
    if name in ROSTER_SESSIONS:
        return df.orderBy("race_id", "no")
    return df.orderBy("race_id", "no", "lap")


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",") -> str:
    """Write ``df`` as CSV with a header row (rows keep the DataFrame's order
    across the part files, and values their outer spaces)."""
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("overwrite").options(header=header, sep=sep, **spaces).csv(path)
    return path


def write_html_rows(df: DataFrame, path: str) -> str:
    """Write ``df`` as HTML table rows, one ``<tr>`` per row, values escaped."""

    def esc(c):
        s = F.coalesce(F.col(c).cast("string"), F.lit(""))
        for a, b in [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")]:
            s = F.replace(s, F.lit(a), F.lit(b))
        return F.concat(F.lit("<td>"), s, F.lit("</td>"))

    row = F.concat(F.lit("<tr>"), *[esc(c) for c in df.columns], F.lit("</tr>"))
    df.select(row.alias("value")).write.mode("overwrite").text(path)
    return path


def write_export(df: DataFrame, path: str, fmt: str = "csv", header: bool = True) -> str:
    """Write an export as ``csv`` (comma-separated, header by default),
    ``list`` (pipe-separated) or ``html`` (table rows)."""
    if fmt == "csv":
        return write_csv(df, path, header=header)
    if fmt == "list":
        return write_csv(df, path, header=header, sep="|")
    if fmt == "html":
        return write_html_rows(df, path)
    raise ValueError(f"unknown export format {fmt!r}; expected csv, list or html")


def written_rows(spark, path: str) -> int:
    """Data rows of a CSV folder written with a header."""
    return spark.read.option("header", True).csv(path).count()
