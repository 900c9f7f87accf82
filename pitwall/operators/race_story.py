"""How races unfolded: stints, gaps on the road, and drivers' seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import race_season
from pitwall.operators.pace import fuel_factor

CAR = ["race_id", "no"]


def _stint_laps(laps: DataFrame) -> DataFrame:
    """One row per car and lap number with its ``stint``.

    Equal rows count once and rows without a car are left out.  ``starts``
    marks the first lap of a stint; ``paced`` and ``paced_ms`` count and sum
    the times of laps after the first that do not end in the pits.
    """
    paced = F.when((~F.col("pit")) & (F.col("lap") > 1), F.col("time_ms"))
    by_lap = laps.where("no is not null").select(*CAR, "lap", "pit", "time_ms").distinct().groupBy(*CAR, "lap").agg(
        F.coalesce(F.max("pit"), F.lit(False)).cast("int").alias("stops"),
        F.sum("time_ms").alias("total"),
        F.min("time_ms").alias("best"),
        F.sum(paced).alias("paced_ms"),
        F.count(paced).alias("paced"),
    )
    # One car's laps of one race: at most as many as a race is long.
    order = Window.partitionBy(*CAR).orderBy("lap")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    stint = (F.coalesce(F.sum("stops").over(earlier), F.lit(0)) + 1).cast("int").alias("stint")
    return by_lap.select("*", stint, (F.lag("stops", 1, 1).over(order) == 1).alias("starts"))


def race_stints(laps: DataFrame) -> DataFrame:
    """Stints of every car between its pit stops.

    ``laps`` are race laps; a lap with ``pit`` ends its stint.  Equal rows
    count once and rows without a car are left out.  Returns ``race_id, no,
    stint, first_lap, last_lap, laps, total_ms, best_ms, pace_secs``; the pace
    is the mean of laps after the first that do not end in the pits.
    """
    return _stint_laps(laps).groupBy(*CAR, "stint").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count("*").alias("laps"),
        F.sum("total").alias("total_ms"),
        F.min("best").alias("best_ms"),
        F.try_divide(F.sum("paced_ms") / 1000, F.sum("paced")).alias("pace_secs"),
    )


def stint_wear(laps: DataFrame, fuel: DataFrame) -> DataFrame:
    """How much slower a car gets with every lap of a stint: ``race_id, no,
    stint, laps, slope_secs, fuel_secs, wear_secs``.

    A straight line is fitted through the times of the stint's laps, without
    its first lap and laps that end in the pits.  Its slope plus the seconds
    that a car gains per lap by burning fuel is the wear of the tyres.  Stints
    with times at fewer than two laps are left out; a race without a fuel row
    has no fuel effect.  Sums are over whole milliseconds, so the slope is
    exact up to one division.
    """
    lap, n = F.col("lap").cast("long"), F.col("paced")
    sums = _stint_laps(laps).where("not starts and paced > 0").groupBy(*CAR, "stint").agg(
        F.count("*").alias("numbers"),
        F.sum(n).alias("laps"),
        F.sum(n * lap).alias("x"),
        F.sum(n * lap * lap).alias("xx"),
        F.sum("paced_ms").alias("y"),
        F.sum(F.col("paced_ms") * lap).alias("xy"),
    )
    slope = F.expr("(laps * xy - x * y) / (laps * xx - x * x) / 1000")
    gain = F.coalesce(F.col("eff_c") * F.col("cons_c"), F.lit(0)) / 100_000
    return (
        sums.where("numbers > 1")
        .join(fuel_factor(fuel), "race_id", "left")
        .select(
            *CAR, "stint", "laps", F.round(slope, 9).alias("slope_secs"), gain.alias("fuel_secs"),
            F.round(slope + gain, 9).alias("wear_secs"),
        )
    )


def elapsed_times(laps: DataFrame) -> DataFrame:
    """Time since the start for every car and lap: ``race_id, no, lap,
    elapsed_ms``, only where every lap so far has exactly one time."""
    times = laps.where("no is not null and lap >= 1").groupBy(*CAR, "lap").agg(F.min("time_ms").alias("ms"), F.max("time_ms").alias("most"))
    so_far = Window.partitionBy(*CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        times.where("ms = most")
        .select(*CAR, "lap", F.sum("ms").over(so_far).alias("elapsed_ms"), F.count("*").over(so_far).alias("known"))
        .where("known = lap")
        .drop("known")
    )


def race_intervals(lap_chart: DataFrame, laps: DataFrame) -> DataFrame:
    """Time behind the car ahead and behind the leader, for every row of the
    lap chart: ``race_id, lap, pos, no, elapsed_ms, ahead_no, interval_ms,
    gap_ms``.  Of cars that share a position, the smallest number counts."""
    chart = lap_chart.select("race_id", "lap", "pos", "no").join(elapsed_times(laps), ["race_id", "no", "lap"], "left")
    placed = F.when(F.col("pos").isNotNull(), F.struct("pos", (-F.col("no")).alias("minus_no"), "elapsed_ms"))
    leader = F.when(F.col("pos").isNotNull(), F.struct("pos", "no", "elapsed_ms"))
    lap = Window.partitionBy("race_id", "lap")
    smaller = lap.orderBy("pos").rangeBetween(Window.unboundedPreceding, -1)
    seen = chart.select("*", F.max(placed).over(smaller).alias("ahead"), F.min(leader).over(lap).alias("leader"))
    return seen.select(
        "race_id", "lap", "pos", "no", "elapsed_ms",
        (-F.col("ahead.minus_no")).alias("ahead_no"),
        (F.col("elapsed_ms") - F.col("ahead.elapsed_ms")).alias("interval_ms"),
        (F.col("elapsed_ms") - F.col("leader.elapsed_ms")).alias("gap_ms"),
    )


def driver_seasons(race_results: DataFrame, lap_chart: DataFrame) -> DataFrame:
    """Every driver's season: ``season, driver, starts, wins, podiums,
    retirements, best_pos, laps, laps_led, fastest_laps``."""
    results = race_results.withColumn("season", race_season("race_id"))
    fastest = results.groupBy("race_id").agg(F.min("best_ms").alias("fastest_ms"))
    pos = F.col("pos")
    record = results.join(fastest, "race_id", "left").groupBy("season", "driver").agg(
        F.count_if(F.coalesce(F.col("status") != "DNS", F.lit(True))).alias("starts"),
        F.count_if(pos == 1).alias("wins"),
        F.count_if(pos.between(1, 3)).alias("podiums"),
        F.count_if(F.col("status") == "DNF").alias("retirements"),
        F.min(F.when(pos > 0, pos)).alias("best_pos"),
        F.coalesce(F.sum("laps"), F.lit(0)).alias("laps"),
        F.count_if(F.col("best_ms") == F.col("fastest_ms")).alias("fastest_laps"),
    )
    led = lap_chart.where("pos = 1").groupBy(*CAR).agg(F.count("*").alias("n"))
    led = results.select("season", "driver", *CAR).distinct().join(led, CAR).groupBy("season", "driver").agg(F.sum("n").alias("laps_led"))
    led = led.select(F.col("season").alias("_season"), F.col("driver").alias("_driver"), "laps_led")
    same = record.season.eqNullSafe(led["_season"]) & record.driver.eqNullSafe(led["_driver"])
    return record.join(led, same, "left").select(
        "season", "driver", "starts", "wins", "podiums", "retirements", "best_pos", "laps",
        F.coalesce("laps_led", F.lit(0)).alias("laps_led"), "fastest_laps",
    )
