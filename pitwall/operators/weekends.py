"""One row per car and race weekend, put together from all sheets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tables whose cars get a row; the others only add to it.
ENTRY_TABLES = ["practice_results", "qualifying_results", "grid", "race_results"]
WEEKEND_TABLES = [*ENTRY_TABLES, "pit_stops", "speed_traps"]
_RESULT = "struct<pos: int, status: string, laps: int, best_ms: bigint, driver: string, entrant: string>"
_GRID = "struct<pos: int, driver: string, entrant: string>"
_QUALIFYING = "struct<pos: int, ms: bigint>"


def _parts(tables: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """What each table says about a car."""
    one = F.lit(1).cast("bigint")
    quickest = F.least("q1_time_ms", "q2_time_ms", "q3_time_ms")
    said = {
        "practice_results": {"practice_ms": F.col("time_ms"), "practice_laps": F.col("laps").cast("bigint")},
        "qualifying_results": {"qualifying": F.struct("pos", quickest.alias("ms"))},
        "grid": {"grid": F.struct("pos", "driver", "entrant")},
        "race_results": {"result": F.struct("pos", "status", "laps", "best_ms", "driver", "entrant")},
        "pit_stops": {"stops": one, "stop_ms": F.col("duration_ms")},
        "speed_traps": {"top_kph": F.when(F.col("session") == "r", F.col("kph"))},
    }
    return {name: (tables[name].where("no is not null"), columns) for name, columns in said.items()}


_TYPES = {
    "practice_ms": "bigint", "practice_laps": "bigint", "qualifying": _QUALIFYING, "grid": _GRID, "result": _RESULT,
    "stops": "bigint", "stop_ms": "bigint", "top_kph": "decimal(4,1)",
}


def car_weekends(tables: dict[str, DataFrame]) -> DataFrame:
    """Practice, qualifying, grid, result, pit stops and top speed of every
    car of every race weekend.

    ``tables`` has the tables named in ``WEEKEND_TABLES``.  A car has a row if
    a classification or the grid lists it; what a missing sheet would have
    told is NULL.  A car without a stop has 0 stops, but NULL if its race has
    no pit stops at all.  Of repeated rows, the smallest counts.

    The tables are laid on top of each other and combined by car, which
    shuffles each once instead of joining them one by one.
    """
    rows = reduce(
        DataFrame.unionByName,
        (
            df.select(
                "race_id", "no", F.lit(name in ENTRY_TABLES).alias("entered"),
                *(said.get(c, F.lit(None)).cast(t).alias(c) for c, t in _TYPES.items()),
            )
            for name, (df, said) in _parts(tables).items()
        ),
    )
    smallest, summed = ["practice_ms", "qualifying", "grid", "result"], ["practice_laps", "stops", "stop_ms"]
    cars = rows.groupBy("race_id", "no").agg(
        F.max("entered").alias("entered"),
        F.max("top_kph").alias("top_kph"),
        *(F.min(c).alias(c) for c in smallest),
        *(F.sum(c).alias(c) for c in summed),
    )
    # The cars of one race.
    seen = F.sum("stops").over(Window.partitionBy("race_id")) > 0
    none = F.when(F.col("race_stops"), F.lit(0).cast("bigint"))
    return cars.select("*", seen.alias("race_stops")).where("entered").select(
        "race_id",
        "no",
        F.coalesce("result.driver", "grid.driver").alias("driver"),
        F.coalesce("result.entrant", "grid.entrant").alias("entrant"),
        "practice_ms",
        "practice_laps",
        F.col("qualifying.pos").alias("quali_pos"),
        F.col("qualifying.ms").alias("quali_ms"),
        F.col("grid.pos").alias("grid_pos"),
        F.col("result.pos").alias("finish_pos"),
        "result.status",
        "result.laps",
        "result.best_ms",
        (F.col("grid.pos") - F.col("result.pos")).alias("gained"),
        F.coalesce("stops", none).alias("stops"),
        F.when(F.col("stops").isNull(), none).otherwise(F.col("stop_ms")).alias("stop_ms"),
        "top_kph",
    )
