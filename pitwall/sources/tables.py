"""Reading and writing stored tables.

A stored table ``name`` under a root folder is the Parquet dataset
``<root>/<name>.parquet`` (a single file or a folder partitioned by
``race_id`` and, where present, ``session``).  Tables are read with their
declared schema, so a missing or mistyped column fails at the scan instead
of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    race_id: str | None = None,
    no: int | None = None,
) -> DataFrame:
    """Scan a stored table, optionally keeping one race and/or one car.

    The equality filters reach the Parquet scan as pushed filters (and as
    partition pruning on a table partitioned by race).  Columns come back
    in declared order, also from a partitioned table.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(root, name))
    if schema is not None:
        df = df.select(*schema.fieldNames())
    cond: Column | None = None
    if race_id is not None:
        cond = F.col("race_id") == race_id
    if no is not None:
        c = F.col("no") == no
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


class Tables:
    """Lazy accessor for the stored tables under one root: ``t.lap_times``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
