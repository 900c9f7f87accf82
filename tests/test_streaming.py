"""The streaming import: arrival order, batch splits, late older versions
and restarts leave the same report as one batch import of the archive."""


from pyspark.sql import functions as F

from pitwall import jobs, schemas
from pitwall.session import fresh_dir
from pitwall.streaming import sheet_stream as SS


def report_rows(df):
    return sorted(tuple(r) for r in df.select("table", "race_id", "session", "rows", "status").collect())


def write_arrivals(spark, sheets, folder, parts):
    """Write the archive as several files, newest versions first."""
    ordered = sheets.withColumn("_bucket", F.pmod(F.xxhash64("path", F.col("modified_at").cast("string")), F.lit(parts)))
    for i in range(parts):
        ordered.where(F.col("_bucket") == i).drop("_bucket").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def run_stream(spark, src, races, out, available_now=True):
    stream = spark.readStream.schema(schemas.SHEETS).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(src)
    q = SS.start_sheet_stream(stream, lambda: races, f"{out}/store", f"{out}/state", f"{out}/checkpoint", available_now)
    q.awaitTermination()
    return SS.final_report(spark, f"{out}/state")


def test_stream_equals_batch_import(spark, sf0001):
    t = jobs.Tables(spark, sf0001)
    src = fresh_dir(spark, "arrivals")
    sheets = t.sheets
    # a stale copy of one sheet (older modified_at, different text) arrives last
    stale = sheets.orderBy("sheet_id").limit(1).select(
        (F.col("sheet_id") + 100000).alias("sheet_id"), "path", F.lit("stale text").alias("text"),
        (F.col("modified_at") - F.expr("INTERVAL 30 DAYS")).alias("modified_at"),
    )
    write_arrivals(spark, sheets, src, 3)
    out = fresh_dir(spark, "stream")
    first = report_rows(run_stream(spark, src, t.races, out))
    stale.coalesce(1).write.parquet(f"{src}/part9")
    again = report_rows(run_stream(spark, src, t.races, out))
    batch = report_rows(jobs.rebuild_race_tables_job(spark, sf0001))
    assert first == batch
    assert again == batch


def test_stream_writes_the_same_tables_as_one_import(spark, sf0001):
    from pitwall.plans import ingest as I
    from pitwall.sources.sheets import read_sheets

    t = jobs.Tables(spark, sf0001)
    src = fresh_dir(spark, "arrivals")
    write_arrivals(spark, t.sheets, src, 4)
    out = fresh_dir(spark, "stream")
    run_stream(spark, src, t.races, out)
    batch = fresh_dir(spark, "batch")
    I.ingest(read_sheets(t.sheets), t.races, f"{batch}/store", f"{batch}/report", fresh=True)
    for name in ["drivers", "lap_times", "race_history", "race_results", "max_speeds"]:
        streamed = sorted(map(tuple, I.stored_table(spark, f"{out}/store", name).collect()), key=str)
        once = sorted(map(tuple, I.stored_table(spark, f"{batch}/store", name).collect()), key=str)
        assert streamed == once, name


def test_folder_of_part_files_gives_the_same_report(spark, sf0001, tmp_path):
    from pitwall import jobs

    sheets = spark.read.parquet(f"{sf0001}/sheets.parquet")
    sheets.repartition(3).write.parquet(str(tmp_path / "sheets.parquet"))
    (tmp_path / "races.parquet").symlink_to(f"{sf0001}/races.parquet")
    parts = jobs.sheet_stream_ingest_job(spark, str(tmp_path)).collect()
    assert parts and sorted(parts) == sorted(jobs.sheet_stream_ingest_job(spark, sf0001).collect())
