"""Intermediate results kept in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitwall.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to a new shared folder and read back.

    This cuts the lineage, survives lost executors, and tells the optimizer
    the true size before it chooses a join.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
