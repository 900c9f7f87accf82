"""Loading the race and fuel dimensions with validation.

``races`` rows need every column but ``fta`` and a key of three lower-case
letters, a hyphen and four digits.  ``fuel`` rows are de-duplicated (exact
copies count once); a fuel row is rejected when its race was not loaded or
when its race has differing fuel rows (then all of them are rejected), so
the loaded fuel table has one row per race.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall import schemas

RACE_ID_RE = r"^[a-z]{3}-\d{4}$"


def valid_races(races: DataFrame) -> DataFrame:
    required = [c for c in schemas.RACES.fieldNames() if c != "fta"]
    ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required]) & F.col("race_id").rlike(RACE_ID_RE)
    return races.where(F.coalesce(ok, F.lit(False)))


def valid_fuel(fuel: DataFrame, loaded_races: DataFrame) -> DataFrame:
    distinct = fuel.distinct()
    single = distinct.groupBy("race_id").agg(F.count(F.lit(1)).alias("_n")).where("_n = 1").select("race_id")
    return (
        distinct.join(single, "race_id", "left_semi")
        .join(loaded_races.select("race_id").distinct(), "race_id", "left_semi")
    )


def load_dimensions(races: DataFrame, fuel: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validated ``races`` and ``fuel``, and the report ``table, rows_read,
    duplicates, rows_rejected, rows_loaded``."""
    good_races = valid_races(races.distinct())
    good_fuel = valid_fuel(fuel, good_races)

    def counts(name: str, raw: DataFrame, good: DataFrame) -> DataFrame:
        read = raw.agg(F.count(F.lit(1))).scalar()
        uniq = raw.distinct().agg(F.count(F.lit(1))).scalar()
        loaded = good.agg(F.count(F.lit(1))).scalar()
        return raw.sparkSession.range(1).select(
            F.lit(name).alias("table"),
            read.alias("rows_read"),
            (read - uniq).alias("duplicates"),
            (uniq - loaded).alias("rows_rejected"),
            loaded.alias("rows_loaded"),
        )

    report = counts("races", races, good_races).unionByName(counts("fuel", fuel, good_fuel))
    return good_races, good_fuel, report


def read_dimension(spark, name: str, path: str, fmt: str = "parquet", header: bool = True) -> DataFrame:
    """Read the ``races`` or ``fuel`` dimension from Parquet or CSV with its
    declared schema (no inference, so a date or decimal column is never
    guessed from the data)."""
    if name not in ("races", "fuel"):
        raise ValueError(f"unknown dimension {name!r}; expected 'races' or 'fuel'")
    reader = spark.read.schema(schemas.TABLES[name])
    if fmt == "csv":
        return reader.option("header", header).option("mode", "PERMISSIVE").csv(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unknown format {fmt!r}; expected 'csv' or 'parquet'")
