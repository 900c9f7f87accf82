"""Official-result analyses: classified finishers, the top ten, the
winner's pace, and the chart series built on them (lap series, fuel-adjusted
laps and the race trace)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import surname

RESULT_COLUMNS = ["race_id", "pos", "no", "driver", "total_ms", "laps"]


def classified(race_results: DataFrame) -> DataFrame:
    """Rows with a truthy position: DQ, DNF and DNS (NULL position) drop out."""
    return race_results.where(F.col("pos") > 0).select(*RESULT_COLUMNS)


def ranked_finishers(race_results: DataFrame, n: int, *more: Column) -> DataFrame:
    """The first ``n`` classified finishers of every race with their rank
    ``rn`` (by position, ties by car number) and ``more`` columns over that order.

    ``row_number() <= n`` is planned as a window group limit, which also
    trims each race map-side before the shuffle.
    """
    w = Window.partitionBy("race_id").orderBy("pos", "no")
    return classified(race_results).select("*", F.row_number().over(w).alias("rn"), *more).where(F.col("rn") <= n)


def top_finishers(race_results: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` classified finishers of every race by position, ties by
    car number; fewer when fewer are classified."""
    return ranked_finishers(race_results, n).drop("rn")


def winner_pace(race_results: DataFrame) -> DataFrame:
    """The official winner of every race (smallest position, ties by car
    number) and the winner's average lap in seconds."""
    w = (
        classified(race_results)
        .groupBy("race_id")
        .agg(F.min_by(F.struct("no", "total_ms", "laps"), F.struct("pos", "no")).alias("w"))
    )
    laps = F.col("w.laps")
    return w.select(
        "race_id",
        F.col("w.no").alias("no"),
        F.col("w.total_ms").alias("total_ms"),
        laps.alias("laps"),
        F.when(laps != 0, F.col("w.total_ms") / laps / 1000).alias("avg_secs"),
    )


def _series(laps: DataFrame, cars: DataFrame) -> DataFrame:
    """Known lap times of the chosen cars, numbered 1.. in lap order (ties
    by time) as ``idx``, with the running total of milliseconds ``cum_ms``.

    ``cars`` holds ``race_id, no, pos, label`` and any per-race constants.
    """
    timed = laps.where(F.col("time_ms").isNotNull()).select("race_id", "no", "lap", "time_ms")
    w = Window.partitionBy("race_id", "no").orderBy("lap", "time_ms")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return timed.join(cars, ["race_id", "no"], "inner").select(
        "*", F.row_number().over(w).alias("idx"), F.sum("time_ms").over(so_far).alias("cum_ms")
    )


def _chart_cars(race_results: DataFrame, n: int) -> DataFrame:
    """The chart's cars with the official winner's time and laps per race,
    both from one ranking of the classification."""
    w = Window.partitionBy("race_id").orderBy("pos", "no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    winner = [F.first("total_ms").over(w).alias("win_ms"), F.first("laps").over(w).alias("win_laps")]
    return ranked_finishers(race_results, n, *winner).select(
        "race_id", "no", "pos", surname("driver").alias("label"), "win_ms", "win_laps"
    )


def lap_series(laps: DataFrame, race_results: DataFrame, n: int = 10) -> DataFrame:
    """Lap times in seconds of each race's top ``n`` classified cars, labelled
    by surname.  ``idx`` is the 1-based ordinal in lap order; a missing lap
    does not shift ``lap``."""
    s = _series(laps, _chart_cars(race_results, n))
    return s.select(
        "race_id", "pos", "no", "label", "lap", F.col("idx").cast("int").alias("idx"),
        (F.col("time_ms") / 1000).alias("secs"),
    )


def race_trace(laps: DataFrame, race_results: DataFrame, n: int = 10) -> DataFrame:
    """The race trace: for each top-``n`` car, the running gap in seconds to
    the official winner's average lap, ``sum(T / L - secs)`` over laps so far,
    where ``T`` and ``L`` are the winner's official time and laps.

    Computed as ``(idx * T - L * cum_ms) / (1000 * L)`` with an exact integer
    numerator.  A race whose winner has no time or no laps gives no rows.
    """
    cars = _chart_cars(race_results, n).where(
        F.col("win_ms").isNotNull() & F.col("win_laps").isNotNull() & (F.col("win_laps") != 0)
    )
    s = _series(laps, cars)
    num = F.col("idx").cast("long") * F.col("win_ms") - F.col("win_laps").cast("long") * F.col("cum_ms")
    return s.select(
        "race_id", "pos", "no", "label", "lap", F.col("idx").cast("int").alias("idx"),
        (F.col("time_ms") / 1000).alias("secs"),
        (num.cast("double") / (F.col("win_laps").cast("double") * 1000)).alias("gap_secs"),
    )


def fuel_factor(fuel: DataFrame) -> DataFrame:
    """Per race, the fuel row used for corrections: the smallest consumption,
    then the smallest effect, as integer hundredths."""
    chosen = fuel.groupBy("race_id").agg(
        F.min(F.struct("fuel_consumption_kg", "fuel_effect_10kg")).alias("f")
    )
    return chosen.select(
        "race_id",
        (F.col("f.fuel_consumption_kg") * 100).cast("long").alias("cons_c"),
        (F.col("f.fuel_effect_10kg") * 100).cast("long").alias("eff_c"),
    )


def fuel_adjusted_laps(laps: DataFrame, race_results: DataFrame, fuel: DataFrame, n: int = 10) -> DataFrame:
    """Top-``n`` lap times corrected for the fuel still on board:
    ``secs - k * (L - idx)``, with ``k = fuel_effect_10kg / 10 *
    fuel_consumption_kg`` seconds per lap and ``L`` the winner's laps.
    A race without a fuel row is not corrected (``k = 0``).

    In exact arithmetic, ``k * (L - idx)`` is ``eff_c * cons_c * (L - idx)``
    hundred-thousandths of a second.
    """
    cars = _chart_cars(race_results, n).join(fuel_factor(fuel), "race_id", "left")
    s = _series(laps, cars)
    corr = F.coalesce(F.col("eff_c") * F.col("cons_c"), F.lit(0)) * (F.col("win_laps") - F.col("idx"))
    return s.select(
        "race_id", "pos", "no", "label", "lap", F.col("idx").cast("int").alias("idx"),
        (F.col("time_ms") / 1000).alias("secs"),
        ((F.col("time_ms") * 100 - corr).cast("double") / 100000).alias("adj_secs"),
    )


def race_summary(race_results: DataFrame, races: DataFrame) -> DataFrame:
    """One line per race with a classified finisher: winner, race time,
    second and third, and the fastest lap among all result rows."""
    w = Window.partitionBy("race_id").orderBy("pos", "no")
    podium = (
        classified(race_results)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= 3)
        .groupBy("race_id")
        .agg(
            F.max(F.when(F.col("_rn") == 1, F.struct("no", "driver", "total_ms"))).alias("p1"),
            F.max(F.when(F.col("_rn") == 2, F.col("no"))).alias("second_no"),
            F.max(F.when(F.col("_rn") == 3, F.col("no"))).alias("third_no"),
        )
    )
    fastest = (
        race_results.where(F.col("best_ms").isNotNull())
        .groupBy("race_id")
        .agg(F.min_by(F.struct("no", "best_ms", "on_lap"), F.struct("best_ms", "no")).alias("f"))
    )
    return (
        races.select("race_id", "gp", "date")
        .join(podium, "race_id", "inner")
        .join(fastest, "race_id", "left")
        .select(
            "race_id", "gp", "date",
            F.col("p1.no").alias("winner_no"), F.col("p1.driver").alias("winner"),
            F.col("p1.total_ms").alias("race_ms"), "second_no", "third_no",
            F.col("f.no").alias("fastest_no"), F.col("f.best_ms").alias("fastest_ms"),
            F.col("f.on_lap").alias("fastest_lap"),
        )
    )
