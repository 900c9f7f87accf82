"""Loading sheets as they arrive, with Structured Streaming.

During a race weekend sheets land in the archive one by one, in any order,
and a corrected sheet may be re-issued.  The stream reads new archive rows,
and every micro-batch (``foreachBatch``):

1. keeps the catalogued rows and, per path, the latest version within the
   batch;
2. compares them with the versions already accepted (an append-only
   ``versions`` table partitioned by batch) and keeps only those newer than
   the accepted one, so an older version arriving late changes nothing;
3. imports those sheets with :func:`pitwall.plans.ingest.ingest`, which
   replaces the affected (table, race, session) units in the store;
4. appends the batch's load report, partitioned by batch.

Source offsets are tracked in the checkpoint location; a batch that is
replayed after a failure recomputes the same "newer" set (its own earlier
output is excluded) and overwrites its own partitions, so restarts and
replays leave the tables and the report unchanged.  The final report is the
latest report row of every unit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.catalog import catalog_df
from pitwall.plans import ingest as I
from pitwall.sources.sheets import current_versions, parse_paths

VERSIONS_SCHEMA = "path string, sheet_id long, modified_at timestamp_ntz, batch_id long"
REPORT_SCHEMA = "table string, race_id string, session string, rows long, status string, batch_id long"


def _init(spark: SparkSession, path: str, schema: str) -> None:
    spark.createDataFrame([], schema).write.mode("append").partitionBy("batch_id").parquet(path)


def _write_batch(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def newer_sheets(batch: DataFrame, versions: DataFrame, batch_id: int) -> DataFrame:
    """Catalogued sheets of the batch that are newer than every version of
    the same path accepted by earlier batches."""
    cat = F.broadcast(catalog_df(batch.sparkSession).select("kind", "session"))
    incoming = current_versions(parse_paths(batch).join(cat, "kind", "inner"))
    accepted = (
        versions.where(F.col("batch_id") != batch_id)
        .groupBy("path")
        .agg(F.max(F.struct("modified_at", "sheet_id")).alias("_accepted"))
    )
    return (
        incoming.join(accepted, "path", "left")
        .where(F.col("_accepted").isNull() | (F.struct("modified_at", "sheet_id") > F.col("_accepted")))
        .drop("_accepted")
    )


def start_sheet_stream(
    stream: DataFrame,
    races: Callable[[], DataFrame],
    store_root: str,
    state_root: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start loading an archive stream (``sheet_id, path, text,
    modified_at``) into the typed tables under ``store_root``.  ``races``
    reads the race table; it is called for every batch, so that races added
    while the stream runs are known."""
    spark = stream.sparkSession
    versions_path, reports_path = f"{state_root}/versions", f"{state_root}/reports"
    _init(spark, versions_path, VERSIONS_SCHEMA)
    _init(spark, reports_path, REPORT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        versions = s.read.schema(VERSIONS_SCHEMA).parquet(versions_path)
        newer = newer_sheets(batch, versions, batch_id)
        report = I.ingest(newer, races(), store_root, f"{state_root}/batch-reports/batch={batch_id}")
        _write_batch(report.withColumn("batch_id", F.lit(batch_id).cast("long")), reports_path)
        accepted = newer.select("path", "sheet_id", "modified_at", F.lit(batch_id).cast("long").alias("batch_id"))
        _write_batch(accepted, versions_path)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def final_report(spark: SparkSession, state_root: str) -> DataFrame:
    """The latest report row of every (table, race, session) unit."""
    reports = spark.read.schema(REPORT_SCHEMA).parquet(f"{state_root}/reports")
    latest = reports.groupBy("table", "race_id", "session").agg(
        F.max_by(F.struct("rows", "status"), "batch_id").alias("r")
    )
    return latest.select("table", "race_id", "session", F.col("r.rows").alias("rows"), F.col("r.status").alias("status"))
