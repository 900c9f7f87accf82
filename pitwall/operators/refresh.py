"""Bringing stored races up to date with newly fetched season schedules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import race_season

REFRESHED = ["rd", "date", "start_time_gmt"]
EVENT = ["_season", "_event"]


def _race_events(races: DataFrame) -> DataFrame:
    """Races with the season and event name under which a schedule lists them."""
    return races.withColumns({"_season": race_season("race_id"), "_event": F.concat(F.trim("gp"), F.lit(" Grand Prix"))})


def _scheduled_events(schedule: DataFrame) -> DataFrame:
    return schedule.withColumns({"_season": F.col("season").cast("string"), "_event": F.trim("gp")})


def match_races(races: DataFrame, schedule: DataFrame) -> DataFrame:
    """Every stored race with the values that the schedules have for it.

    Adds ``status`` and, as ``new_rd``, ``new_date`` and
    ``new_start_time_gmt``, the values after a refresh.  A race is ``missing``
    if no scheduled race has its season and name, and ``ambiguous`` if several
    have, or if another stored race has the same; both stay as they are.  A
    value that the schedule lacks stays too.  Other races are ``changed`` or
    the ``same``.
    """
    start = F.nullif(F.left(F.trim("start_time_gmt"), F.lit(5)), F.lit(""))
    found = _scheduled_events(schedule).groupBy(*EVENT).agg(
        F.count("*").alias("_scheduled"),
        F.min(F.struct("rd", "date", start.alias("start_time_gmt"))).alias("_new"),
    )
    stored = _race_events(races)
    alike = stored.groupBy(*EVENT).agg(F.count("*").alias("_stored"))
    one = (F.col("_scheduled") == 1) & (F.col("_stored") == 1)

    def new(name: str) -> Column:
        return F.when(one, F.coalesce(F.col(f"_new.{name}"), name)).otherwise(F.col(name))

    changed = F.lit(False)
    for name in REFRESHED:
        changed |= ~new(name).eqNullSafe(F.col(name))
    status = F.when(F.col("_scheduled").isNull(), "missing").when(~one, "ambiguous").when(changed, "changed").otherwise("same")
    return (
        stored.join(found, EVENT, "left")
        .join(alike, EVENT, "left")
        .select(*races.columns, status.alias("status"), *(new(name).alias(f"new_{name}") for name in REFRESHED))
    )


def refreshed_races(matched: DataFrame) -> DataFrame:
    """The races with their new values, all other columns as stored."""
    own = [c for c in matched.columns if c != "status" and not c.startswith("new_")]
    return matched.select(*(F.col(f"new_{c}").alias(c) if c in REFRESHED else c for c in own))


def refresh_report(matched: DataFrame) -> DataFrame:
    """What the refresh does to each race: ``race_id, status``, then the new and the old values."""
    return matched.select(
        "race_id", "status", *(F.col(f"new_{c}").alias(c) for c in REFRESHED), *(F.col(c).alias(f"old_{c}") for c in REFRESHED)
    )


def unknown_events(races: DataFrame, schedule: DataFrame) -> DataFrame:
    """Scheduled races that no stored race matches."""
    return _scheduled_events(schedule).join(_race_events(races).select(*EVENT), EVENT, "left_anti").drop(*EVENT)
