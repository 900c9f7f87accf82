"""Fetched season schedules (XML) flattened to one row per scheduled race.

A feed document is ``MRData > RaceTable > Race*``; each ``Race`` carries
``season``, ``round`` and ``url`` attributes, a ``RaceName``, a ``Circuit``
(with a ``Location``), a ``Date`` and an optional ``Time``.  The document is
parsed with Spark's ``from_xml`` and an explicit schema, so a time such as
``06:00:00Z`` stays text instead of being inferred as a timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEED_SCHEMA = (
    "RaceTable STRUCT<_season: STRING, Race: ARRAY<STRUCT<_season: INT, _round: INT, _url: STRING, "
    "RaceName: STRING, Circuit: STRUCT<_circuitId: STRING, _url: STRING, CircuitName: STRING, "
    "Location: STRUCT<_lat: DOUBLE, _long: DOUBLE, Locality: STRING, Country: STRING>>, "
    "Date: DATE, Time: STRING>>>"
)


def latest_feeds(feeds: DataFrame) -> DataFrame:
    """Per feed url, the document fetched last (ties: larger ``feed_id``)."""
    winners = feeds.groupBy("url").agg(
        F.max(F.struct("fetched_at", "feed_id")).getField("feed_id").alias("feed_id")
    )
    return feeds.join(winners.select("feed_id"), "feed_id", "left_semi")


def read_schedule(feeds: DataFrame) -> DataFrame:
    """One row per ``Race`` of the latest document of every feed url:
    ``feed_id, season, rd, url, gp, circuit_id, circuit_url, circuit_name,
    lat, lon, locality, country, date, start_time_gmt``."""
    parsed = latest_feeds(feeds).select("feed_id", F.from_xml("xml", FEED_SCHEMA, {"ignoreSurroundingSpaces": "false"}).alias("m"))
    races = parsed.select("feed_id", F.explode("m.RaceTable.Race").alias("r"))
    return races.select(
        "feed_id",
        F.col("r._season").alias("season"),
        F.col("r._round").alias("rd"),
        F.col("r._url").alias("url"),
        F.col("r.RaceName").alias("gp"),
        F.col("r.Circuit._circuitId").alias("circuit_id"),
        F.col("r.Circuit._url").alias("circuit_url"),
        F.col("r.Circuit.CircuitName").alias("circuit_name"),
        F.col("r.Circuit.Location._lat").alias("lat"),
        F.col("r.Circuit.Location._long").alias("lon"),
        F.col("r.Circuit.Location.Locality").alias("locality"),
        F.col("r.Circuit.Location.Country").alias("country"),
        F.col("r.Date").alias("date"),
        F.col("r.Time").alias("start_time_gmt"),
    )
