"""Keys and value ranges of rows extracted for the typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall import schemas

CARS = (1, 99)
PARTS = (1, 3)
CHART_POSITIONS = (1, 26)
POSITIONS = (0, 25)
OPEN_POSITIONS = (0, 99)
RANKED = ["practice_results", "grid", "fastest_laps", "speed_traps", "max_speeds", "best_sectors"]


def _outside(column: Column | str, limits: tuple[int, int]) -> Column:
    return ~(F.col(column) if isinstance(column, str) else column).between(*limits)


def range_rules(name: str) -> dict[str, Column]:
    """Conditions that a row of a table must not meet, by rule."""
    columns = schemas.TABLES[name].fieldNames()
    rules = {"no_range": _outside("no", CARS)}
    if name == "lap_chart":
        rules["pos_range"] = _outside("pos", CHART_POSITIONS)
    elif name == "practice_results":
        # The third session's sheet may rank more cars.
        rules["pos_range"] = F.when(F.col("session") == "p3", _outside("pos", OPEN_POSITIONS)).otherwise(_outside("pos", POSITIONS))
    elif name in RANKED:
        rules["pos_range"] = _outside("pos", POSITIONS)
    for part in ("speedtrap", "sector"):
        if part in columns:
            rules["part_range"] = _outside(part, PARTS)
    return rules


def broken_rules(name: str, rows: DataFrame) -> DataFrame:
    """Rows of one table that break a rule, counted by race and session:
    ``table, race_id, session, rule, n``.  A NULL breaks no rule."""
    unit = ["race_id", "session"]
    rules = range_rules(name)
    counts = rows.groupBy(*unit).agg(*(F.count_if(c).alias(r) for r, c in rules.items()))
    parts = [counts.select(*unit, F.lit(r).alias("rule"), F.col(r).alias("n")) for r in rules]
    for key in schemas.KEYS[name]:
        own = [c for c in key if c not in unit]
        filled = rows.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in own]))
        shared = filled.groupBy(*unit, *own).agg(F.count("*").alias("n")).where("n > 1")
        parts.append(shared.groupBy(*unit, F.lit("key:" + ",".join(own)).alias("rule")).agg(F.sum("n").alias("n")))
    found = reduce(DataFrame.union, parts).where("n > 0")
    return found.select(F.lit(name).alias("table"), *unit, "rule", "n")
