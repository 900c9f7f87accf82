"""Race-lap views: assembling laps, converting units, per-car totals,
lap deltas against the pace leader, crosstabs and running positions.

``laps`` everywhere below is the output of :func:`race_laps`: one row per
race lap with ``race_id, no, lap, pit, time_ms``.  Every aggregate works in
integer milliseconds and divides once at the end, so sums are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import format_duration, round_half_up_div

LAP_COLUMNS = ["race_id", "no", "lap", "pit", "time_ms"]
MS_PER_DAY = 86_400_000


def race_laps(history: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Every race lap: lap 1 from the history chart, later laps from the race
    lap sheet, whose first entry is a clock time rather than a duration.

    Repeated rows stay repeated and neither side fills holes in the other.
    """
    first = history.where(F.col("lap") == 1).select(*LAP_COLUMNS)
    rest = lap_times.where((F.col("session") == "r") & (F.col("lap") > 1)).select(*LAP_COLUMNS)
    return first.unionByName(rest)


def lap_seconds(laps: DataFrame) -> DataFrame:
    """Race laps with the time in seconds."""
    return laps.select("race_id", "no", "lap", "pit", (F.col("time_ms") / 1000).alias("secs"))


def lap_days(laps: DataFrame) -> DataFrame:
    """Race laps with the time as a fraction of a day."""
    return laps.select("race_id", "no", "lap", "pit", (F.col("time_ms") / MS_PER_DAY).alias("jtime"))


def car_aggregates(laps: DataFrame) -> DataFrame:
    """Per race and car: ``laps`` (all rows), ``total_ms`` (sum of known
    times), ``n`` (count of known times) and ``fastest_ms``.

    Cars with a NULL number are left out.  The aggregate is partial on the
    map side, so a car with very many rows never reaches one task whole.
    """
    return (
        laps.where(F.col("no").isNotNull())
        .groupBy("race_id", "no")
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.sum("time_ms").alias("total_ms"),
            F.count("time_ms").alias("n"),
            F.min("time_ms").alias("fastest_ms"),
        )
    )


def _totals(laps: DataFrame, unit: float) -> DataFrame:
    a = car_aggregates(laps)
    return a.select(
        "race_id",
        "no",
        "laps",
        (F.col("total_ms") / unit).alias("total"),
        (F.col("total_ms") / F.col("n") / unit).alias("avg"),
        (F.col("fastest_ms") / unit).alias("fastest"),
    )


def car_totals(laps: DataFrame) -> DataFrame:
    """Per race and car: lap count, total, mean and fastest lap in seconds.
    Pit laps and lap 1 count; the mean is not rounded."""
    return _totals(laps, 1000)


def car_totals_days(laps: DataFrame) -> DataFrame:
    """:func:`car_totals` as fractions of a day."""
    return _totals(laps, MS_PER_DAY)


def car_totals_hms(laps: DataFrame) -> DataFrame:
    """:func:`car_totals` as ``hh:mm:ss.fff`` durations; the mean is rounded
    half up to a whole millisecond first."""
    a = car_aggregates(laps)
    return a.select(
        "race_id",
        "no",
        "laps",
        format_duration("total_ms").alias("total"),
        format_duration(round_half_up_div("total_ms", "n")).alias("avg"),
        format_duration("fastest_ms").alias("fastest"),
    )


def scaled_totals(lap_times: DataFrame, divisor: int) -> DataFrame:
    """Race-sheet laps after lap 1, per race and car: their count, and their
    summed seconds divided by ``divisor``, rounded half up to 3 decimals.

    The rounding is done on the exact integer ``sum_ms / divisor``.
    """
    if not divisor or divisor <= 0:
        raise ValueError("divisor must be a positive integer")
    a = (
        lap_times.where((F.col("session") == "r") & (F.col("lap") > 1))
        .groupBy("race_id", "no")
        .agg(F.count(F.lit(1)).alias("laps"), F.sum("time_ms").alias("sum_ms"))
    )
    thousandths = round_half_up_div(F.col("sum_ms"), F.lit(divisor))
    return a.select("race_id", "no", "laps", (thousandths / 1000).alias("total"))


def pace_leader(laps: DataFrame) -> DataFrame:
    """Per race, the car with most laps in least lap time (ignoring the
    official result), ties by car number, with its mean lap rounded half up
    to a whole millisecond."""
    a = car_aggregates(laps)
    order_key = F.struct(
        (-F.col("laps")).alias("k1"),
        F.coalesce(F.col("total_ms"), F.lit(2**62).cast("long")).alias("k2"),
        F.col("no").alias("k3"),
    )
    best = a.groupBy("race_id").agg(
        F.min_by(F.struct("no", "laps", "total_ms", "n"), order_key).alias("b")
    )
    return best.select(
        "race_id",
        F.col("b.no").alias("no"),
        F.col("b.laps").alias("laps"),
        F.col("b.total_ms").alias("total_ms"),
        round_half_up_div(F.col("b.total_ms"), F.col("b.n")).alias("avg_ms"),
    )


def _delta_ms(laps: DataFrame) -> DataFrame:
    leader = pace_leader(laps).select("race_id", "avg_ms")
    return laps.where(F.col("no").isNotNull()).join(leader, "race_id", "left").select(
        "race_id", "no", "lap", (F.col("avg_ms") - F.col("time_ms")).alias("diff_ms")
    )


def lap_delta(laps: DataFrame) -> DataFrame:
    """For every race lap, the pace leader's rounded mean lap minus the lap
    time, in seconds; positive means faster than the leader's mean."""
    return _delta_ms(laps).select("race_id", "no", "lap", (F.col("diff_ms") / 1000).alias("diff"))


def cumulative_delta(laps: DataFrame) -> DataFrame:
    """Running sum of :func:`lap_delta` per car over laps ``<=`` this one
    (laps repeated at the same number are peers), in seconds to 3 decimals.

    The sum is taken over integer milliseconds, so it is exact.  A window
    holds the laps of one car in one race.
    """
    so_far = Window.partitionBy("race_id", "no").orderBy("lap").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return _delta_ms(laps).select("race_id", "no", "lap", (F.sum("diff_ms").over(so_far) / 1000).alias("cum_diff"))


def _crosstab(values: DataFrame, value: str, cars: list[int] | None, fmt) -> DataFrame:
    g = values.where(F.col("no").isNotNull()).groupBy("race_id", "lap")
    p = g.pivot("no", cars) if cars is not None else g.pivot("no")
    wide = p.agg(F.max(value))
    cols = [c for c in wide.columns if c not in ("race_id", "lap")]
    return wide.select("race_id", "lap", *[fmt(F.col(c)).alias(c) for c in cols])


def lap_crosstab(laps: DataFrame, cars: list[int] | None = None) -> DataFrame:
    """One row per race and lap, one column per car holding the formatted
    lap time; NULL when absent, the largest when a lap is repeated.

    Passing ``cars`` fixes the columns and avoids a discovery job.
    """
    return _crosstab(laps, "time_ms", cars, format_duration)


def delta_crosstab(laps: DataFrame, cars: list[int] | None = None) -> DataFrame:
    """:func:`cumulative_delta` in :func:`lap_crosstab`'s shape."""
    return _crosstab(cumulative_delta(laps), "cum_diff", cars, lambda c: c)


def lap_positions(history: DataFrame, lap_chart: DataFrame) -> DataFrame:
    """Each history lap time next to the car's running position at the end of
    that lap (inner match on race, car and lap)."""
    h = history.select("race_id", "no", "lap", "time_ms")
    c = lap_chart.select("race_id", "no", "lap", "pos")
    return h.join(c, ["race_id", "no", "lap"], "inner").select("race_id", "no", "lap", "time_ms", "pos")


def with_driver_names(df: DataFrame, drivers: DataFrame, session: str = "r") -> DataFrame:
    """Adds ``name``: the driver of each car in that race's ``session``
    roster (NULL when the car is not on it).  One name per car is kept."""
    roster = (
        drivers.where(F.col("session") == session)
        .groupBy("race_id", "no")
        .agg(F.min("name").alias("name"))
    )
    return df.join(roster, ["race_id", "no"], "left")


def lap_sum_check(laps: DataFrame, race_results: DataFrame) -> DataFrame:
    """Reconcile each car's official race time with the sum of its recorded
    lap times; penalties, missing laps and repeated rows show as a nonzero
    ``diff_ms``."""
    sums = (
        laps.where(F.col("no").isNotNull())
        .groupBy("race_id", "no")
        .agg(
            F.count(F.lit(1)).alias("found_laps"),
            (F.count(F.lit(1)) - F.count("time_ms")).alias("null_times"),
            F.sum("time_ms").alias("lap_sum_ms"),
        )
    )
    res = race_results.where(F.col("total_ms").isNotNull()).select(
        "race_id", "no", "status", F.col("laps").alias("official_laps"), "total_ms"
    )
    j = res.join(sums, ["race_id", "no"], "left")
    return j.select(
        "race_id",
        "no",
        "status",
        "official_laps",
        F.coalesce("found_laps", F.lit(0).cast("long")).alias("found_laps"),
        F.coalesce("null_times", F.lit(0).cast("long")).alias("null_times"),
        "lap_sum_ms",
        "total_ms",
        (F.col("total_ms") - F.col("lap_sum_ms")).alias("diff_ms"),
    )

