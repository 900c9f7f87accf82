"""Lap records of every venue over the years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import race_code

#: Sessions whose laps can set a record, by kind of record.
RACE, ANY = "race", "any"
# One number orders by time, then by lap.  Unlike a pair of values, it lets
# the aggregate combine laps in place, without sorting them.
_PER_MS = 10**10


def best_laps(lap_times: DataFrame) -> DataFrame:
    """Every car's fastest lap of each session, the first of equally fast
    ones: ``race_id, session, no, lap, time_ms``."""
    packed = F.expr(f"cast(time_ms as decimal(19,0)) * {_PER_MS} + lap")
    best = lap_times.where("time_ms is not null").groupBy("race_id", "session", "no").agg(F.min(packed).alias("best"))
    return best.select(
        "race_id", "session", "no",
        F.expr(f"cast(best % {_PER_MS} as int)").alias("lap"),
        F.expr(f"cast(best div {_PER_MS} as bigint)").alias("time_ms"),
    )


def lap_records(races: DataFrame, lap_times: DataFrame, drivers: DataFrame) -> DataFrame:
    """Race weekends whose fastest lap beat all earlier ones at their venue.

    Returns ``venue, kind, race_id, date, session, no, name, lap, time_ms,
    previous_ms, days``: a record of kind ``race`` counts race laps only, one
    of kind ``any`` those of all sessions.  Equally fast laps rank by session,
    car and lap.  ``previous_ms`` is the record that was beaten, NULL for a
    venue's first; ``days`` is how long the new one stood, NULL while it does.
    """
    kinds = F.when(F.col("session") == "r", F.array(F.lit(RACE), F.lit(ANY))).otherwise(F.array(F.lit(ANY)))
    weekends = (
        best_laps(lap_times)
        .select("race_id", F.explode(kinds).alias("kind"), F.struct("time_ms", "session", "no", "lap").alias("best"))
        .groupBy("race_id", "kind")
        .agg(F.min("best").alias("best"))
        .join(races.select("race_id", "date").distinct(), "race_id")
        .select(race_code("race_id").alias("venue"), "kind", "race_id", "date", "best.*")
    )
    # A venue has one weekend a year or so.
    order = Window.partitionBy("venue", "kind").orderBy("date", "race_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    records = (
        weekends.select("*", F.min("time_ms").over(earlier).alias("previous_ms"))
        .where("previous_ms is null or time_ms < previous_ms")
        .select("*", F.date_diff(F.lead("date").over(order), "date").alias("days"))
    )
    names = drivers.groupBy("race_id", "session", "no").agg(F.min("name").alias("name"))
    return records.join(names, ["race_id", "session", "no"], "left").select(
        "venue", "kind", "race_id", "date", "session", "no", "name", "lap", "time_ms", "previous_ms", "days"
    )
