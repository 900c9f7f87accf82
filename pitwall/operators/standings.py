"""Championship standings from race classifications.

Every classified finisher scores by position; standings are kept for drivers
and for entrants (a team's drivers' points together), per season and round.
After each round, everyone who has started so far is ranked by points, then
by wins; equal records share a position.

A season has few rounds, so a competitor's scores fit in one small array, and
totals are sums over its first part.  Positions come from the number of
competitors per distinct record: no window holds all competitors of a season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import race_season

# Points for finishing positions 1 to 10 (the 2010-onwards scale).
POINTS = [25, 18, 15, 12, 10, 8, 6, 4, 2, 1]


def points_for(pos: Column, scale: list[int] = POINTS) -> Column:
    """Points for a finishing position; 0 outside the scoring places."""
    table = F.array(*[F.lit(p) for p in scale])
    scoring = pos.isNotNull() & (pos >= 1) & (pos <= len(scale))
    return F.when(scoring, F.get(table, pos - 1)).otherwise(F.lit(0))


def championship_standings(race_results: DataFrame, races: DataFrame, scale: list[int] = POINTS) -> DataFrame:
    """Standings after every round: ``season, rd, kind ('driver' or
    'entrant'), name, points (of this round), total_points, wins, position``.
    Results without a name, or of an unknown race or round, do not count."""
    rounds = races.where("rd is not null").select("race_id", "rd").distinct()
    named = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(k).alias("name")) for k in ("driver", "entrant"))))
    results = race_results.join(rounds, "race_id").select(
        race_season("race_id").alias("season"), "rd", "pos", named.alias("who")
    )
    scores = (
        results.where("who.name is not null")
        .groupBy("season", "rd", "who.kind", "who.name")
        .agg(F.sum(points_for(F.col("pos"), scale)).alias("points"), F.count_if(F.col("pos") == 1).alias("wins"))
    )
    records = scores.groupBy("season", "kind", "name").agg(F.collect_list(F.struct("rd", "points", "wins")).alias("scores"))
    calendar = scores.groupBy("season").agg(F.collect_set("rd").alias("calendar"))

    def total(field: str, scored: Column) -> Column:
        return F.aggregate(F.filter("scores", lambda s: scored(s["rd"])), F.lit(0).cast("bigint"), lambda a, s: a + s[field])

    after = (
        records.join(calendar, "season")
        .select("season", "kind", "name", "scores", F.explode("calendar").alias("rd"))
        .where(F.exists("scores", lambda s: s["rd"] <= F.col("rd")))
        .select(
            "season", "rd", "kind", "name",
            total("points", lambda r: r == F.col("rd")).alias("points"),
            total("points", lambda r: r <= F.col("rd")).alias("total_points"),
            total("wins", lambda r: r <= F.col("rd")).alias("wins"),
        )
    )
    table = ["season", "rd", "kind"]
    better = Window.partitionBy(*table).orderBy(F.desc("total_points"), F.desc("wins")).rowsBetween(Window.unboundedPreceding, -1)
    positions = after.groupBy(*table, "total_points", "wins").agg(F.count("*").alias("n"))
    positions = positions.select(
        *table, "total_points", "wins", (F.coalesce(F.sum("n").over(better), F.lit(0)) + 1).cast("int").alias("position")
    )
    return after.join(positions, [*table, "total_points", "wins"]).select(
        *table, "name", "points", "total_points", "wins", "position"
    )
