"""The end of a race: lapped cars, and what was decided after the flag.

``laps`` are race laps.  Rows without a car are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.race_story import elapsed_times

CAR = ["race_id", "no"]


def lappings(laps: DataFrame) -> DataFrame:
    """Every time that a car fell another lap behind the leader.

    Returns ``race_id, no, lap, laps_down``: when the car ended ``lap``, some
    car had ended ``laps_down`` laps more, and that was more than ever before.
    Only laps count up to which a car has exactly one time each.
    """
    # One race: the most laps that any car had done when this one crossed the line.
    race = Window.partitionBy("race_id").orderBy("elapsed_ms")
    behind = elapsed_times(laps).select(*CAR, "lap", (F.max("lap").over(race) - F.col("lap")).alias("laps_down"))
    so_far = Window.partitionBy(*CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    most = F.coalesce(F.max("laps_down").over(so_far), F.lit(0))
    return behind.withColumn("most", most).where("laps_down > most").drop("most")


def result_changes(race_results: DataFrame, lap_chart: DataFrame, laps: DataFrame) -> DataFrame:
    """Places that penalties and disqualifications changed after the flag.

    Returns ``race_id, no, driver, status, road_pos, pos, gained,
    penalty_ms`` for every classified or disqualified car.  ``road_pos`` is
    its place among them by the lap chart: more laps first, then the position
    on the last one.  ``penalty_ms`` is the official time less the sum of the
    laps, and NULL where a lap has no time.  Disqualified cars have no ``pos``
    and gain nothing.  Cars that the chart lacks are left out.
    """
    results = race_results.where("no is not null and (pos is not null or status = 'DQ')").select(
        *CAR, "driver", "status", "pos", "laps", "total_ms"
    ).distinct()
    last = lap_chart.where("pos is not null").groupBy(*CAR).agg(F.max(F.struct("lap", (-F.col("pos")).alias("minus_pos"))).alias("last"))
    finish = Window.partitionBy("race_id").orderBy(F.desc("last.lap"), F.desc("last.minus_pos"))
    driven = elapsed_times(laps).withColumnRenamed("lap", "laps")
    return results.join(last, CAR).withColumn("road_pos", F.rank().over(finish)).join(driven, [*CAR, "laps"], "left").select(
        *CAR, "driver", "status", "road_pos", "pos",
        (F.col("road_pos") - F.col("pos")).alias("gained"),
        (F.col("total_ms") - F.col("elapsed_ms")).alias("penalty_ms"),
    )
