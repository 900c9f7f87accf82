"""Cascading deletes and re-keys across the stored tables.

Parquet has no row-level delete, so both write every table to a new
location; the originals stay as they are until the caller switches over.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.quality import check_keys, drop_races, rekey_races
from pitwall.plans.concurrency import per_table
from pitwall.sources.tables import table_path


def _count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def drop_cascade(tables: dict[str, DataFrame], races: DataFrame | Column, out_root: str) -> DataFrame:
    """Write every table without the rows of ``races`` (a DataFrame of
    ``race_id`` or a condition) to ``out_root``; report ``table, removed,
    kept``."""
    spark = next(iter(tables.values())).sparkSession

    def one(item: tuple[str, DataFrame]) -> tuple[str, int, int]:
        name, df = item
        path = table_path(out_root, name)
        drop_races(df, races).write.mode("overwrite").parquet(path)
        kept = _count(spark, path)
        return name, df.count() - kept, kept

    report = per_table(one, list(tables.items()))
    return spark.createDataFrame(report, "table string, removed long, kept long")


def rekey_cascade(tables: dict[str, DataFrame], new_id: Column, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Write every table with ``race_id`` replaced by ``new_id``, an
    expression of the old one that is NULL for races that keep theirs, to
    ``out_root``; report ``table, rekeyed, rows`` and the key check of the
    result (a re-key must not merge two races)."""
    spark = next(iter(tables.values())).sparkSession

    def one(item: tuple[str, DataFrame]) -> tuple[str, int, DataFrame]:
        name, df = item
        path = table_path(out_root, name)
        rekey_races(df, new_id).write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        rekeyed = df.where(new_id.isNotNull()).count()
        return name, rekeyed, written

    done = per_table(one, list(tables.items()))
    report = [(name, rekeyed, written.count()) for name, rekeyed, written in done]
    keys = check_keys({name: written for name, _, written in done})
    return spark.createDataFrame(report, "table string, rekeyed long, rows long"), keys


def _session(df: DataFrame) -> Column:
    """The session of a row; tables of the race alone have none."""
    return F.col("session") if "session" in df.columns else F.lit(None).cast("string")


def drop_cars(tables: dict[str, DataFrame], cars: DataFrame, out_root: str) -> DataFrame:
    """Write every table without the race rows of ``cars`` (``race_id, no``)
    to ``out_root``; report ``table, race_id, removed, kept``.

    Other sessions of the same cars stay, as do rows without a car number.
    """
    listed = cars.select("race_id", "no", F.lit(True).alias("_listed")).distinct()

    def one(item: tuple[str, DataFrame]) -> DataFrame:
        name, df = item
        in_race = F.col("session") == "r" if "session" in df.columns else F.lit(True)
        dropped = F.coalesce(F.col("_listed") & in_race, F.lit(False))
        marked = df.join(listed, ["race_id", "no"], "left").withColumn("_dropped", dropped)
        marked.where("not _dropped").select(df.columns).write.parquet(table_path(out_root, name))
        return marked.groupBy(F.lit(name).alias("table"), "race_id").agg(
            F.count_if("_dropped").alias("removed"), F.count_if(~F.col("_dropped")).alias("kept")
        )

    return reduce(DataFrame.unionByName, per_table(one, list(tables.items())))


def rekey_cars(tables: dict[str, DataFrame], new_no: Column, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Write every table with the car number ``no`` replaced by ``new_no``, an
    expression that is NULL for cars that keep theirs, to ``out_root``; report
    ``table, race_id, session, old_no, new_no, n`` and the key check of the
    result.  All numbers change at once, so cars can swap theirs."""
    spark = next(iter(tables.values())).sparkSession

    def one(item: tuple[str, DataFrame]) -> tuple[str, DataFrame, DataFrame]:
        name, df = item
        path = table_path(out_root, name)
        df.withColumn("no", F.coalesce(new_no, "no")).write.parquet(path)
        changed = df.where(new_no.isNotNull()).groupBy(
            F.lit(name).alias("table"), "race_id", _session(df).alias("session"),
            F.col("no").alias("old_no"), new_no.alias("new_no"),
        )
        return name, changed.agg(F.count("*").alias("n")), spark.read.parquet(path)

    done = per_table(one, list(tables.items()))
    keys = check_keys({name: written for name, _, written in done})
    return reduce(DataFrame.unionByName, (changed for _, changed, _ in done)), keys
