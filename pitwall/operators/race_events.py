"""What shaped a race: slow periods, pit stops, undercuts, places won and lost, and team mates.

``laps`` are race laps.  Where a car has several rows for a lap, its shortest
time counts; rows without a car are left out.  Typical times are medians that
occur in the data (the lower of two), so they stay whole milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import race_season
from pitwall.operators.race_story import elapsed_times, race_intervals

CAR = ["race_id", "no"]
#: The field is slow when its typical lap takes this many percent of the race's.
SLOW_PERCENT = 120
#: A stop answers the one of the car behind within this many laps.
ANSWER_LAPS = 5


def _median(column: str) -> Column:
    return F.expr(f"percentile_disc(0.5) within group (order by {column})")


def _car_laps(laps: DataFrame) -> DataFrame:
    return laps.where("no is not null").groupBy(*CAR, "lap").agg(
        F.min("time_ms").alias("ms"), F.coalesce(F.max("pit"), F.lit(False)).alias("pit")
    )


def slow_periods(laps: DataFrame, percent: int = SLOW_PERCENT) -> DataFrame:
    """Consecutive laps on which the whole field was slow, as behind a safety
    car, in heavy rain or after a red flag.

    Returns ``race_id, first_lap, last_lap, laps, usual_ms, lost_ms``.  The
    typical lap of all cars that did not stop is compared with its own median
    over the race, ``usual_ms``; ``lost_ms`` adds up what it was slower.  Lap 1
    does not count.
    """
    by_lap = _car_laps(laps).where("lap > 1 and not pit and ms is not null").groupBy("race_id", "lap").agg(_median("ms").alias("lap_ms"))
    usual = by_lap.groupBy("race_id").agg(_median("lap_ms").alias("usual_ms"))
    slow = by_lap.join(usual, "race_id").where(F.col("lap_ms") * 100 >= F.col("usual_ms") * percent)
    # Within a run of consecutive laps, the lap less its rank stays the same.
    run = F.col("lap") - F.row_number().over(Window.partitionBy("race_id").orderBy("lap"))
    return slow.select("*", run.alias("run")).groupBy("race_id", "usual_ms", "run").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count("*").alias("laps"),
        F.sum(F.col("lap_ms") - F.col("usual_ms")).alias("lost_ms"),
    ).select("race_id", "first_lap", "last_lap", "laps", "usual_ms", "lost_ms")


def stop_costs(laps: DataFrame) -> DataFrame:
    """Time that every pit stop cost on the road.

    Returns ``race_id, no, lap, in_ms, out_ms, usual_ms, lost_ms``: the lap
    into the pits and the one out of them, less twice the car's usual lap (its
    median without such laps and lap 1).  A stop whose next lap is missing has
    no cost.
    """
    order = Window.partitionBy(*CAR).orderBy("lap")
    following = F.when(F.lead("lap").over(order) == F.col("lap") + 1, F.lead("ms").over(order))
    run = _car_laps(laps).select("*", following.alias("out_ms"), F.lag("pit", 1, False).over(order).alias("leaves"))
    usual = run.where("lap > 1 and not pit and not leaves and ms is not null").groupBy(*CAR).agg(_median("ms").alias("usual_ms"))
    return run.where("pit").join(usual, CAR, "left").select(
        *CAR, "lap", F.col("ms").alias("in_ms"), "out_ms", "usual_ms",
        (F.col("ms") + F.col("out_ms") - 2 * F.col("usual_ms")).alias("lost_ms"),
    )


def undercuts(lap_chart: DataFrame, laps: DataFrame, within: int = ANSWER_LAPS) -> DataFrame:
    """Attempts to pass the car ahead by stopping before it does.

    A row for every stop that the car directly ahead on the lap before
    answered with its own 1 to ``within`` laps later: ``race_id, no, lap,
    rival_no, rival_lap, before_ms, after_ms, worked``.  The gaps to the rival
    are those on the lap before the stop and on the one after the answer;
    ``worked`` tells whether the car was then in front.  Gaps and outcome are
    NULL where a lap so far has no time.
    """
    stops = _car_laps(laps).where("pit").select(*CAR, "lap")
    ahead = race_intervals(lap_chart, laps).where("ahead_no is not null").select(
        *CAR, (F.col("lap") + 1).alias("lap"), F.col("ahead_no").alias("rival_no"), F.col("interval_ms").alias("before_ms")
    )
    answers = stops.select("race_id", F.col("no").alias("rival_no"), F.col("lap").alias("rival_lap"))
    answered = (
        stops.join(ahead, [*CAR, "lap"])
        .join(answers, ["race_id", "rival_no"])
        .where(F.col("rival_lap").between(F.col("lap"), F.col("lap") + within))
        .groupBy(*CAR, "lap", "rival_no", "before_ms")
        .agg(F.min("rival_lap").alias("rival_lap"))
        .where("rival_lap > lap")
    )
    since_start = elapsed_times(laps).select("race_id", "no", (F.col("lap") - 1).alias("rival_lap"), "elapsed_ms")
    own = since_start.withColumnRenamed("elapsed_ms", "own_ms")
    rival = since_start.withColumnsRenamed({"no": "rival_no", "elapsed_ms": "rival_ms"})
    after = F.col("own_ms") - F.col("rival_ms")
    return answered.join(own, [*CAR, "rival_lap"], "left").join(rival, ["race_id", "rival_no", "rival_lap"], "left").select(
        *CAR, "lap", "rival_no", "rival_lap", "before_ms", after.alias("after_ms"), (after < 0).alias("worked")
    )


def place_changes(lap_chart: DataFrame, laps: DataFrame) -> DataFrame:
    """How every car of a race won and lost places after its first lap.

    Returns ``race_id, no, first_pos, last_pos, won, lost, by_stops``.  Places
    won and lost on the lap into the pits and the one after it are summed up
    in ``by_stops``, so ``first_pos - last_pos = won - lost + by_stops``.
    Others' stops count as places won on the road.
    """
    chart = lap_chart.where("no is not null and pos is not null").groupBy(*CAR, "lap").agg(F.min("pos").alias("pos"))
    stops = _car_laps(laps).where("pit").select(*CAR, "lap", "pit")
    order = Window.partitionBy(*CAR).orderBy("lap")
    run = chart.join(stops, [*CAR, "lap"], "left").select(
        *CAR, "lap", "pos", (F.lag("pos").over(order) - F.col("pos")).alias("gain"),
        (F.col("pit").isNotNull() | F.lag("pit").over(order).isNotNull()).alias("stopped"),
    )
    gain, road = F.col("gain"), ~F.col("stopped")

    def total(condition: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    return run.groupBy(*CAR).agg(
        F.min_by("pos", "lap").alias("first_pos"),
        F.max_by("pos", "lap").alias("last_pos"),
        total(road & (gain > 0), gain).alias("won"),
        total(road & (gain < 0), -gain).alias("lost"),
        total(~road, gain).alias("by_stops"),
    )


def team_mates(race_results: DataFrame) -> DataFrame:
    """How often every driver finished as the first of the own team.

    Returns ``season, entrant, driver, races, ahead``.  Only races count in
    which a team mate was classified too.
    """
    cars = race_results.where("pos > 0").groupBy(*CAR).agg(F.min(F.struct("pos", "entrant", "driver")).alias("r")).select("race_id", "r.*")
    teams = cars.groupBy("race_id", "entrant").agg(F.min("pos").alias("best"), F.count("*").alias("cars")).where("cars > 1")
    return cars.join(teams, ["race_id", "entrant"]).groupBy(race_season("race_id").alias("season"), "entrant", "driver").agg(
        F.count("*").alias("races"), F.count_if(F.col("pos") == F.col("best")).alias("ahead")
    )
