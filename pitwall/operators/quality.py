"""Data-quality checks over typed tables, and cascading deletes and re-keys.

Each check takes a ``{table name: DataFrame}`` mapping and returns one
violations DataFrame covering every table, so a whole store is checked with
one Spark job per rule family.  All checks are aggregates with a map-side
partial step, so a race or key holding a large share of the rows is
combined before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import race_season

# Columns that must not be NULL, per table.
REQUIRED = {
    "drivers": ["race_id", "session", "no", "name"],
    "lap_times": ["race_id", "session", "no", "lap", "pit"],
    "race_history": [],
    "lap_chart": ["race_id", "no", "lap", "pos"],
    "race_results": ["race_id", "no", "driver", "nat", "entrant", "laps"],
}
# Car numbers run 1-99; lap-chart positions 1-26.
NO_RANGE = (1, 99)
POS_RANGE = {"lap_chart": (1, 26)}

# Keys checked for duplicates, per table; races are also unique by season and
# round (the season being characters 5-8 of the race key).
CHECKED_KEYS = {
    "races": [["race_id"], ["season", "rd"]],
    "fuel": [["race_id"]],
    "drivers": [["race_id", "session", "no"], ["race_id", "session", "name"]],
    "lap_times": [["race_id", "session", "no", "lap"]],
    "lap_chart": [["race_id", "lap", "pos"], ["race_id", "no", "lap"]],
    "race_results": [["race_id", "no"], ["race_id", "pos"]],
}



def _session(df: DataFrame) -> Column:
    return F.col("session") if "session" in df.columns else F.lit(None).cast("string")


def row_rules(name: str, df: DataFrame) -> list[tuple[str, Column]]:
    """(rule, offending-row condition) pairs for one table.  A NULL passes
    every range rule.  Tables without declared rules have none."""
    if name not in REQUIRED:
        return []
    rules = [(f"required:{c}", F.col(c).isNull()) for c in REQUIRED[name]]
    if "no" in df.columns:
        lo, hi = NO_RANGE
        rules.append(("no_range", F.coalesce((F.col("no") < lo) | (F.col("no") > hi), F.lit(False))))
    if name in POS_RANGE:
        lo, hi = POS_RANGE[name]
        rules.append(("pos_range", F.coalesce((F.col("pos") < lo) | (F.col("pos") > hi), F.lit(False))))
    if name == "lap_times":
        rules.append(("one_time", F.col("time_ms").isNull() == F.col("time_of_day").isNull()))
    return rules


def check_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking required-column or range rules: one row per table,
    race, session and rule, with the number of offending rows ``n``.

    Each table is scanned once: the broken rules of a row are collected into
    an array and exploded, then counted.
    """
    parts = []
    for name, df in tables.items():
        rules = row_rules(name, df)
        if not rules:
            continue
        broken = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules]))
        parts.append(
            df.select(F.lit(name).alias("table"), "race_id", _session(df).alias("session"), F.explode(broken).alias("rule"))
            .groupBy("table", "race_id", "session", "rule")
            .agg(F.count(F.lit(1)).alias("n"))
        )
    return reduce(DataFrame.unionByName, parts)


def _with_season(df: DataFrame) -> DataFrame:
    return df.withColumn("season", race_season("race_id")) if "season" not in df.columns else df


def check_keys(tables: dict[str, DataFrame], keys: dict[str, list[list[str]]] | None = None) -> DataFrame:
    """Key values held by more than one row: ``table, key, value, n``.

    ``key`` is the column names joined by ``,``; ``value`` the values as text
    joined by ``|``.  A key value containing NULL never collides.
    """
    keys = CHECKED_KEYS if keys is None else keys
    parts = []
    for name, df in tables.items():
        for key in keys.get(name, []):
            d = _with_season(df) if "season" in key else df
            if not all(c in d.columns for c in key):
                continue
            not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
            parts.append(
                d.where(not_null)
                .groupBy(*key)
                .agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1)
                .select(
                    F.lit(name).alias("table"),
                    F.lit(",".join(key)).alias("key"),
                    F.concat_ws("|", *[F.col(c).cast("string") for c in key]).alias("value"),
                    "n",
                )
            )
    return reduce(DataFrame.unionByName, parts)


def check_parents(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose race is not in ``races`` (rule ``race``), and lap rows whose
    car is missing from the roster (rule ``roster``): lap_times against the
    same session's roster, history and lap chart against the race roster.
    Rows with NULL in the compared columns are skipped."""
    races = tables["races"].select("race_id").distinct()
    parts = []
    for name in ["fuel", "drivers", "lap_times", "race_history", "lap_chart", "race_results"]:
        if name not in tables:
            continue
        df = tables[name]
        orphan = df.where(F.col("race_id").isNotNull()).join(races, "race_id", "left_anti")
        parts.append(
            orphan.groupBy(F.lit(name).alias("table"), F.lit("race").alias("rule"), "race_id",
                           _session(df).alias("session"), F.lit(None).cast("int").alias("no"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
    if "drivers" in tables:
        roster = tables["drivers"].select("race_id", "session", "no").where(
            F.col("race_id").isNotNull() & F.col("session").isNotNull() & F.col("no").isNotNull()
        ).distinct()
        race_roster = roster.where(F.col("session") == "r").select("race_id", "no").distinct()
        checks = [("lap_times", roster, ["race_id", "session", "no"]),
                  ("race_history", race_roster, ["race_id", "no"]),
                  ("lap_chart", race_roster, ["race_id", "no"])]
        for name, parent, key in checks:
            if name not in tables:
                continue
            df = tables[name]
            cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
            # Counted per car first, so that the join sees cars, not laps.
            cars = df.where(cond).groupBy("race_id", _session(df).alias("session"), "no").agg(F.count(F.lit(1)).alias("n"))
            parts.append(
                cars.join(parent, key, "left_anti").select(
                    F.lit(name).alias("table"), F.lit("roster").alias("rule"), "race_id", "session", "no", "n"
                )
            )
    return reduce(DataFrame.unionByName, parts)


def drop_races(df: DataFrame, races: DataFrame | Column) -> DataFrame:
    """``df`` without the rows of the given races (a DataFrame of
    ``race_id``, or a condition on ``race_id``)."""
    if isinstance(races, Column):
        return df.where(~F.coalesce(races, F.lit(False)))
    return df.join(races.select("race_id").distinct(), "race_id", "left_anti")


def rekey_races(df: DataFrame, new_id: Column) -> DataFrame:
    """``df`` with ``race_id`` replaced by ``new_id`` where that is not NULL.
    Column order is kept."""
    return df.withColumn("race_id", F.coalesce(new_id, "race_id"))
