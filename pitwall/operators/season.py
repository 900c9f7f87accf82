"""Season views over the ``races`` dimension: key lookups, the calendar,
chart headers and the as-of lookup of the current race weekend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import local_start, race_code, race_season


def race_keys(races: DataFrame, season: str | None = None, code: str | None = None, rd: int | None = None) -> DataFrame:
    """Race keys split into venue code (``id``) and ``season``, with the
    round and event name (``page``).  Optional filters look a race up by
    season and code, or by season and round; every matching row is returned
    (rounds are not unique within a season)."""
    df = races.select(
        "race_id", "rd", race_code("race_id").alias("id"), race_season("race_id").alias("season"),
        F.col("gp").alias("page"),
    )
    if season is not None:
        df = df.where(F.col("season") == str(season))
    if code is not None:
        df = df.where(F.col("id") == code)
    if rd is not None:
        df = df.where(F.col("rd") == rd)
    return df


def season_calendar(races: DataFrame, season: int, tz: str) -> DataFrame:
    """One season's calendar, by the year of the race date: ``rd, date
    (dd-MM-yyyy), gp, start (HH:mm in the viewer's zone tz, or TBA), id,
    fta ('yes' or ''), season``.  Order by ``rd`` at the sink."""
    return races.where(F.year("date") == season).select(
        "rd",
        F.date_format("date", "dd-MM-yyyy").alias("date"),
        "gp",
        local_start("date", "start_time_gmt", tz).alias("start"),
        race_code("race_id").alias("id"),
        F.when(F.col("fta"), F.lit("yes")).otherwise(F.lit("")).alias("fta"),
        F.date_format("date", "yyyy").alias("season"),
    )


def race_info(races: DataFrame) -> DataFrame:
    """Chart header per race: round, date, epoch seconds of the date and the
    title ``<gp> Grand Prix <year>``."""
    return races.select(
        "race_id", "rd", "date", "gp", "laps",
        (F.unix_date("date").cast("long") * 86400).alias("epoch"),
        F.concat(F.col("gp"), F.lit(" Grand Prix "), F.date_format("date", "yyyy")).alias("title"),
    )


def weekend_start(races: DataFrame) -> DataFrame:
    """Adds ``weekend_start``: two days before the race, three for Monaco."""
    back = F.when(F.trim(F.col("gp")) == "Monaco", 3).otherwise(2)
    return races.withColumn("weekend_start", F.date_sub("date", back))


def as_of_dates(spark: SparkSession, dates: list[dt.date | str]) -> DataFrame:
    """A one-column DataFrame ``as_of`` of the given dates."""
    vals = [(d if isinstance(d, dt.date) else dt.date.fromisoformat(d),) for d in dates]
    return spark.createDataFrame(vals, "as_of date")


def current_race(races: DataFrame, as_of: list[dt.date | str]) -> DataFrame:
    """As-of lookup: for each date in ``as_of``, the races on the latest race
    date whose weekend has begun by then; before any weekend, the races on
    the earliest date.  Columns ``as_of, rd, id, season, page``.

    Races are first reduced to distinct (date, weekend start) pairs.  The
    lookup joins them to the dates on ``weekend_start <= as_of`` and takes
    the maximum per date: the dates are the caller's list (so their size is
    known) and are broadcast; the races side is scanned once.  The fallback
    is a scalar subquery.
    """
    dates = as_of_dates(races.sparkSession, as_of)
    r = weekend_start(races)
    starts = r.select("date", "weekend_start").distinct()
    latest = (
        starts.join(F.broadcast(dates.select("as_of")), F.col("weekend_start") <= F.col("as_of"))
        .groupBy("as_of")
        .agg(F.max("date").alias("d"))
    )
    first_date = r.agg(F.min("date")).scalar()
    chosen = (
        dates.select("as_of").distinct()
        .join(latest, "as_of", "left")
        .select("as_of", F.coalesce(F.col("d"), first_date).alias("date"))
    )
    return chosen.join(r, "date").select(
        "as_of", "rd", race_code("race_id").alias("id"), race_season("race_id").alias("season"),
        F.col("gp").alias("page"),
    )
