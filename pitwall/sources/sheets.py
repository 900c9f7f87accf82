"""The sheet archive: one row per timing-sheet document.

A sheet's archive path is ``<season>/<code>/<code>-<kind>.pdf``; race,
season, kind and (through the catalog) session come from it.  When a path
was archived more than once, the copy with the latest ``modified_at`` (ties:
larger ``sheet_id``) is the current one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pitwall.catalog import catalog_df, sessions_of
from pitwall.session import fresh_dir

# <season>/<code>/<code>-<kind>.pdf, the code being the same twice.
PATH_RE = r"^(\d{4})/([a-z]{3})/([a-z]{3})-([a-z0-9-]+)\.pdf$"


def parse_paths(sheets: DataFrame) -> DataFrame:
    """Adds ``season, code, kind, race_id`` parsed from ``path``; rows whose
    path does not have the archive form are dropped."""
    p = F.col("path")
    parsed = sheets.select(
        "*",
        F.regexp_extract(p, PATH_RE, 1).alias("_season"),
        F.regexp_extract(p, PATH_RE, 2).alias("_code"),
        F.regexp_extract(p, PATH_RE, 3).alias("_code2"),
        F.regexp_extract(p, PATH_RE, 4).alias("kind"),
    )
    ok = p.rlike(PATH_RE) & (F.col("_code") == F.col("_code2"))
    return parsed.where(ok).select(
        *[c for c in sheets.columns],
        F.concat_ws("-", F.col("_code"), F.col("_season")).alias("race_id"),
        F.col("_season").cast("int").alias("season"),
        "kind",
    )


def spread(sheets: DataFrame) -> DataFrame:
    """Deal an archive of fewer parts than the cluster has cores over all of
    them, since parsing is slow for its size.  Larger archives stay as they lie."""
    cores = sheets.sparkSession.sparkContext.defaultParallelism
    return sheets.repartition(cores, "sheet_id") if sheets.rdd.getNumPartitions() < cores else sheets


def current_versions(sheets: DataFrame, key: str = "path") -> DataFrame:
    """Keep the current copy of every ``key``: latest ``modified_at``, ties
    by larger ``sheet_id``.

    The copies are compared on the small columns only, and the ids of the
    replaced ones are written first.  They are few, so the optimizer, which
    then knows their size, sends them to the documents; the texts are
    shuffled only if there are too many for that.
    """
    winners = sheets.groupBy(key).agg(
        F.max(F.struct("modified_at", "sheet_id")).getField("sheet_id").alias("sheet_id")
    )
    replaced = sheets.select("sheet_id").join(winners, "sheet_id", "left_anti").distinct()
    path = fresh_dir(sheets.sparkSession, "replaced-sheets")
    replaced.write.parquet(path)
    return sheets.where("sheet_id is not null").join(sheets.sparkSession.read.parquet(path), "sheet_id", "left_anti")


def read_sheets(sheets: DataFrame, race_id: str | None = None) -> DataFrame:
    """The current catalogued sheets: ``sheet_id, race_id, season, kind,
    session, path, text, modified_at``.  Uncatalogued kinds and malformed
    paths are dropped; empty texts are kept (they are reported, not lost).

    With ``race_id`` only that race's sheets are read: the filter is a
    prefix of the archive path, which reaches the Parquet scan as a pushed
    filter instead of being applied after parsing every path.
    """
    spark = sheets.sparkSession
    if race_id is not None:
        code, _, season = race_id.partition("-")
        sheets = sheets.where(F.col("path").startswith(f"{season}/{code}/"))
    cat = F.broadcast(catalog_df(spark).select("kind", "session"))
    parsed = parse_paths(sheets).join(cat, "kind", "inner")
    cur = current_versions(parsed)
    return cur.select("sheet_id", "race_id", "season", "kind", "session", "path", "text", "modified_at")


def select_sheets(
    sheets: DataFrame,
    race_id: str | None = None,
    group: str | None = None,
    kind: str | list[str] | None = None,
) -> DataFrame:
    """Keep one race, one session group (``p1``, ``p``, ``q``, ``sat``, ...)
    and/or one or more kinds of a :func:`read_sheets` result."""
    df = sheets
    if race_id is not None:
        df = df.where(F.col("race_id") == race_id)
    if group is not None:
        df = df.where(F.col("session").isin(sessions_of(group)))
    if kind is not None:
        kinds = [kind] if isinstance(kind, str) else list(kind)
        df = df.where(F.col("kind").isin(kinds))
    return df


def read_sheet_files(spark: SparkSession, root: str) -> DataFrame:
    """Scan a folder tree of sheet texts (``<season>/<code>/<code>-<kind>.txt``
    or ``.pdf.txt``) into the archive form ``sheet_id, path, text,
    modified_at``; ``path`` is the archive path of the PDF."""
    raw = (
        spark.read.text(root, wholetext=True, recursiveFileLookup=True)
        .select(
            F.col("value").alias("text"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_modification_time").alias("_mtime"),
        )
    )
    rel = F.regexp_extract("_file", r"(\d{4}/[a-z]{3}/[a-z]{3}-[a-z0-9-]+)(?:\.pdf)?\.txt$", 1)
    return raw.where(rel != "").select(
        F.xxhash64("_file").alias("sheet_id"),
        F.concat(rel, F.lit(".pdf")).alias("path"),
        "text",
        F.col("_mtime").cast("timestamp_ntz").alias("modified_at"),
    )


PDF_TEXT_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("text", StringType()),
        StructField("error", StringType()),
        StructField("bytes", LongType()),
    ]
)


def pdfs_to_sheets(pdfs: DataFrame, convert) -> DataFrame:
    """Convert PDF files to layout-preserving text in parallel.

    ``pdfs`` is ``spark.read.format('binaryFile')`` output (``path,
    content``) or any DataFrame with those columns; ``convert(bytes) -> str``
    is the caller's decoder, run inside the tasks one file at a time.  A
    file that fails gives a row with NULL ``text`` and the ``error``.
    Select the wanted files before calling: filters do not pass through the
    Python stage.
    """

    def run(batches):
        import pandas as pd

        for b in batches:
            texts, errors = [], []
            for content in b["content"]:
                try:
                    texts.append(convert(bytes(content)))
                    errors.append(None)
                except Exception as e:  # one bad file must not fail the job
                    texts.append(None)
                    errors.append(f"{type(e).__name__}: {e}")
            yield pd.DataFrame(
                {
                    "path": b["path"],
                    "text": texts,
                    "error": errors,
                    "bytes": [len(c) for c in b["content"]],
                }
            )

    return pdfs.select("path", "content").mapInPandas(run, PDF_TEXT_SCHEMA)


def pdf_archive_text(spark: SparkSession, sheets: DataFrame, archive_root: str, convert) -> DataFrame:
    """Convert the PDF behind every current catalogued sheet path.

    ``archive_root`` holds the PDFs at their archive paths; a sheet whose
    file is missing gets the error ``file not found``.  Returns ``sheet_id,
    path, text, modified_at, error`` (the file's time and a hash of path and
    time as id), so converted rows without an error are archive rows that
    :func:`read_sheets` takes as they are.  The archive folder is listed
    once; only files whose path is wanted reach the converter.
    """
    wanted = sheets.select("path").distinct()
    root = archive_root.rstrip("/")
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.pdf")
            .load(root)
            .select(
                F.regexp_replace("path", r"^.*?" + root.replace("/", r"\/") + "/", "").alias("path"),
                "content",
                F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
            )
        )
    except AnalysisException as e:
        # An absent archive folder means no file is there.
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        files = spark.createDataFrame([], "path string, content binary, modified_at timestamp_ntz")
    present = files.join(wanted, "path", "left_semi")
    times = present.select("path", "modified_at")
    converted = (
        pdfs_to_sheets(present, convert)
        .join(times, "path", "left")
        .select(
            F.xxhash64("path", F.col("modified_at").cast("string")).alias("sheet_id"),
            "path", "text", "modified_at", "error",
        )
    )
    missing = wanted.join(files.select("path"), "path", "left_anti").select(
        F.lit(None).cast("long").alias("sheet_id"), "path", F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("timestamp_ntz").alias("modified_at"), F.lit("file not found").alias("error"),
    )
    return converted.unionByName(missing)
