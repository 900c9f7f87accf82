"""Practice and qualifying: who led a session when, what pace was there, and who went out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import format_duration

CAR = ["race_id", "session", "no"]
SECTORS = 3
PRACTICE = ("p1", "p2", "p3")
#: Timed laps of a long run.
LONG_RUN = 5


def _clock_ms(clock: str) -> Column:
    """Milliseconds since midnight of an ``h:mm:ss`` text."""
    hours, minutes, seconds = (F.get(F.split(clock, ":"), F.lit(i)).try_cast("bigint") for i in range(3))
    return ((hours * 60 + minutes) * 60 + seconds) * 1000


def lap_clocks(lap_times: DataFrame) -> DataFrame:
    """``lap_times`` with ``clock_ms``, the time of day at which each lap ended.

    A lap sheet prints the time of day when a car leaves the pits, and lap
    times from then on.  After a lap with neither, the time of day is unknown
    (NULL) until the next one is printed.
    """
    # One car's laps of one session.
    order = Window.partitionBy(*CAR).orderBy("lap")
    driven = lap_times.withColumn("driven", F.coalesce(F.sum("time_ms").over(order), F.lit(0)))
    printed = F.col("time_of_day").isNotNull() | F.col("time_ms").isNull()
    start = F.when(printed, F.struct((_clock_ms("time_of_day") - F.col("driven")).alias("ms")))
    return driven.withColumn("clock_ms", F.last(start, ignorenulls=True).over(order)["ms"] + F.col("driven")).drop("driven")


def session_leaders(lap_times: DataFrame) -> DataFrame:
    """Every lap that was the fastest of its practice or qualifying session
    when it ended.

    Returns ``race_id, session, no, lap, clock, time_ms, gain_ms, held_ms``:
    the time of day, what the lap took off the best so far (NULL for the
    first), and how long it stayed the best (NULL for the last).  Of laps that
    end together, the faster counts, then the smaller car number.  Laps without
    a known time of day are left out, as are races.
    """
    laps = lap_clocks(lap_times.where("session != 'r' and no is not null")).where("time_ms is not null and clock_ms is not null")
    # One session of one race.
    order = Window.partitionBy("race_id", "session").orderBy("clock_ms", "time_ms", "no", "lap")
    best = F.min("time_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
    led = laps.withColumn("best", best).where("best is null or time_ms < best")
    return led.select(
        *CAR, "lap", format_duration("clock_ms").alias("clock"), "time_ms",
        (F.col("best") - F.col("time_ms")).alias("gain_ms"),
        (F.lead("clock_ms").over(order) - F.col("clock_ms")).alias("held_ms"),
    )


def ideal_laps(best_sectors: DataFrame, lap_times: DataFrame) -> DataFrame:
    """The lap that every car could have driven with its best sectors in a row.

    Returns ``race_id, session, no, ideal_ms, best_ms, lost_ms, ideal_pos,
    best_pos``: the sum of the best sectors, the best lap driven in that
    session and what it lost to the sum (negative where sector sheet and lap times
    disagree), and the car's rank by either.  A sheet
    lists a car once per sector, so its three times are those of the three
    sectors, even where a blank cell gave one the number of another.  Cars
    with fewer or more times are left out.  Without a timed lap, ``best_ms``,
    ``lost_ms`` and ``best_pos`` are NULL.
    """
    listed = best_sectors.where("no is not null and time_ms is not null").select(*CAR, "sector", "pos", "time_ms").distinct()
    ideal = listed.groupBy(*CAR).agg(F.sum("time_ms").alias("ideal_ms"), F.count("*").alias("times")).where(F.col("times") == SECTORS)
    best = lap_times.groupBy(*CAR).agg(F.min("time_ms").alias("best_ms"))
    session = Window.partitionBy("race_id", "session")
    return ideal.join(best, CAR, "left").select(
        *CAR, "ideal_ms", "best_ms", (F.col("best_ms") - F.col("ideal_ms")).alias("lost_ms"),
        F.rank().over(session.orderBy("ideal_ms")).alias("ideal_pos"),
        F.when(F.col("best_ms").isNotNull(), F.rank().over(session.orderBy(F.asc_nulls_last("best_ms")))).alias("best_pos"),
    )


def long_runs(lap_times: DataFrame, least: int = LONG_RUN) -> DataFrame:
    """Race simulations: practice runs of at least ``least`` timed laps.

    A run lasts from one visit to the pits to the next; the laps out of and
    into the pits do not count.  Returns ``race_id, session, no, first_lap,
    last_lap, laps, best_ms, usual_ms, slope_secs, pace_pos``: the run's median
    lap (the lower of two), how much slower every lap was than the one before
    by a straight line through them, and the run's rank in its session by
    median lap.  Of several times for a lap, the shortest counts.
    """
    laps = lap_times.where(F.col("session").isin(*PRACTICE) & F.col("no").isNotNull()).groupBy(*CAR, "lap").agg(
        F.min("time_ms").alias("ms"), F.coalesce(F.max("pit"), F.lit(False)).alias("pit")
    )
    # One car's laps of one session.
    order = Window.partitionBy(*CAR).orderBy("lap")
    leaves = F.col("ms").isNull() | F.lag("pit", 1, False).over(order)
    runs = laps.withColumn("leaves", leaves).withColumn("run", F.count_if("leaves").over(order)).where("ms is not null and not pit")
    x, y = F.col("lap").cast("long"), F.col("ms")
    measured = runs.groupBy(*CAR, "run").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count("*").alias("laps"),
        F.min("ms").alias("best_ms"),
        F.expr("percentile_disc(0.5) within group (order by ms)").alias("usual_ms"),
        F.sum(x).alias("x"), F.sum(x * x).alias("xx"), F.sum(y).alias("y"), F.sum(x * y).alias("xy"),
    ).where(F.col("laps") >= least)
    # Sums are whole numbers, so the slope is exact up to one division.
    slope = F.expr("try_divide(laps * xy - x * y, laps * xx - x * x) / 1000")
    return measured.select(
        *CAR, "first_lap", "last_lap", "laps", "best_ms", "usual_ms", F.round(slope, 9).alias("slope_secs"),
        F.rank().over(Window.partitionBy("race_id", "session").orderBy("usual_ms")).alias("pace_pos"),
    )


def qualifying_cuts(qualifying_results: DataFrame) -> DataFrame:
    """How close the first two parts of qualifying were where cars went out.

    Returns ``race_id, part, cars, through, last_no, last_ms, first_out_no,
    first_out_ms, margin_ms``: the slowest car that took part in the next part,
    the quickest that did not, and what it lacked (negative where a slower
    car went on).  Of equal times, the larger car number is the slower.  Cars
    without a time count in ``cars``; where nobody with a time went on or out,
    the columns for such a car and the margin are NULL.
    """

    def took_part(part: int) -> Column:
        return F.coalesce(*(F.col(f"q{part}_{c}").cast("string") for c in ("time_ms", "status", "laps"))).isNotNull()

    parts = F.array(*(
        F.struct(F.lit(n).alias("part"), took_part(n).alias("runs"), took_part(n + 1).alias("on"), F.col(f"q{n}_time_ms").alias("ms")) for n in (1, 2)
    ))
    cars = qualifying_results.where("no is not null").select("race_id", "no", F.inline(parts)).where("runs").distinct()
    timed = F.when(F.col("ms").isNotNull(), F.struct("ms", "no"))
    return cars.groupBy("race_id", "part").agg(
        F.count("*").alias("cars"),
        F.count_if("on").alias("through"),
        F.max(F.when(F.col("on"), timed)).alias("last"),
        F.min(F.when(~F.col("on"), timed)).alias("out"),
    ).select(
        "race_id", "part", "cars", "through", F.col("last.no").alias("last_no"), F.col("last.ms").alias("last_ms"),
        F.col("out.no").alias("first_out_no"), F.col("out.ms").alias("first_out_ms"), (F.col("out.ms") - F.col("last.ms")).alias("margin_ms"),
    )
