"""Importing sheets into the typed tables.

The unit of replacement is one (table, race, session).  An import

1. extracts each table fed by the kinds of the given sheets and writes the
   rows to a staging folder (one Spark job per table, a few tables side by
   side; the write also cuts the lineage, so validation and loading never
   re-run the extraction),
2. validates each unit: its race must be known and its rows must pass the
   row rules and key checks of :mod:`pitwall.operators.quality` (computed
   per table right after staging),
3. replaces the loaded units in the store with a dynamic partition
   overwrite, rosters before laps.  Empty and rejected units keep their
   old rows, nothing cascades, and a rejected unit never stops the others.

The store is a folder of Parquet tables partitioned by ``race_id`` (and
``session`` where the table has one).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.catalog import KIND_TABLE, LAP_SHEET_KINDS
from pitwall.operators import extract as X
from pitwall.operators import quality as Q
from pitwall.plans.concurrency import per_table
from pitwall.session import scratch_dir
from pitwall.sources.tables import read_table, table_path

EXTRACTORS = {
    "drivers": X.extract_drivers,
    "lap_times": X.extract_lap_times,
    "race_history": X.extract_history,
    "lap_chart": X.extract_lap_chart,
    "grid": X.extract_grid,
    "practice_results": X.extract_practice_results,
    "fastest_laps": X.extract_fastest_laps,
    "qualifying_results": X.extract_qualifying_results,
    "race_results": X.extract_race_results,
    "pit_stops": X.extract_pit_stops,
    "speed_traps": X.extract_speed_traps,
    "max_speeds": X.extract_max_speeds,
    "best_sectors": X.extract_best_sectors,
}

# Kind -> table routes; a lap-time sheet feeds the roster and the laps.
ROUTES = sorted({(k, t) for k, t in KIND_TABLE.items()} | {(k, "drivers") for k in LAP_SHEET_KINDS})
REPORT_COLUMNS = ["table", "race_id", "session", "rows", "status"]
STATS_SCHEMA = "table string, race_id string, session string, rows long, bad boolean"


def _routes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ROUTES, "kind string, table string")


def touched_units(sheets: DataFrame) -> DataFrame:
    """(table, race_id, session) of every unit the current sheets feed."""
    routes = F.broadcast(_routes(sheets.sparkSession))
    return sheets.select("race_id", "session", "kind").join(routes, "kind").select(
        "table", "race_id", "session"
    ).distinct()


def staged_columns(name: str) -> list[str]:
    cols = schemas.TABLES[name].fieldNames()
    return cols if "session" in cols else cols + ["session"]


def stage(sheets: DataFrame, staging_root: str, tables: list[str] | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Extract each table from the current sheets, write it to
    ``staging_root`` and compute its per-unit row counts and validity.

    Returns the staged tables (with ``session``) and the unit statistics
    ``table, race_id, session, rows, bad``.  Tables are handled side by side
    by a few driver threads; each thread's jobs read only its staged table.
    """
    spark = sheets.sparkSession

    def one(name: str) -> tuple[str, DataFrame, DataFrame]:
        rows = EXTRACTORS[name](sheets).select(*staged_columns(name))
        path = table_path(staging_root, name)
        rows.write.mode("overwrite").parquet(path)
        staged = spark.read.parquet(path)
        stats_path = table_path(staging_root, f"_units_{name}")
        unit_stats(name, staged).write.mode("overwrite").parquet(stats_path)
        return name, staged, spark.read.parquet(stats_path)

    done = per_table(one, tables or schemas.TYPED_TABLES)
    return {n: df for n, df, _ in done}, reduce(DataFrame.unionByName, [s for _, _, s in done])


def unit_stats(name: str, staged: DataFrame) -> DataFrame:
    """Rows per unit of one staged table and whether the unit breaks a row
    rule or a key."""
    counts = staged.groupBy("race_id", "session").agg(F.count(F.lit(1)).alias("rows"))
    bad = bad_units({name: staged}).select("race_id", "session", F.lit(True).alias("_bad"))
    return counts.join(bad, ["race_id", "session"], "left").select(
        F.lit(name).alias("table"), "race_id", "session", "rows",
        F.coalesce(F.col("_bad"), F.lit(False)).alias("bad"),
    )


def bad_units(staged: dict[str, DataFrame], keys: dict[str, list[list[str]]] | None = None) -> DataFrame:
    """Units with at least one broken row rule of
    :func:`pitwall.operators.quality.check_rows`, or rows that share a key of
    their table."""
    keys = schemas.KEYS if keys is None else keys
    spark = next(iter(staged.values())).sparkSession
    parts = [spark.createDataFrame([], "table string, race_id string, session string")]
    ruled = {n: df for n, df in staged.items() if Q.row_rules(n, df)}
    if ruled:
        parts.append(Q.check_rows(ruled).select("table", "race_id", "session"))
    for name, df in staged.items():
        for key in keys.get(name, []):
            unit_key = key if "session" in key else ["race_id", "session"] + key[1:]
            nn = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in unit_key])
            dup = df.where(nn).groupBy(*unit_key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            parts.append(dup.select(F.lit(name).alias("table"), "race_id", "session"))
    return reduce(DataFrame.unionByName, parts).distinct()


def unit_report(units: DataFrame, stats: DataFrame, races: DataFrame) -> DataFrame:
    """One row per touched unit: extracted ``rows`` and ``status``:
    ``rejected`` (unknown race, or a broken row rule or key), ``empty`` (no
    rows) or ``loaded``."""
    known = races.select("race_id").distinct().withColumn("_known", F.lit(True))
    j = units.join(stats, ["table", "race_id", "session"], "left").join(known, "race_id", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("_known").isNull() | F.coalesce(F.col("bad"), F.lit(False)), F.lit("rejected"))
        .when(rows == 0, F.lit("empty"))
        .otherwise(F.lit("loaded"))
    )
    return j.select("table", "race_id", "session", rows.alias("rows"), status.alias("status"))


def write_units(rows: DataFrame, store_root: str, name: str, fresh: bool = False) -> None:
    """Replace the partitions of ``rows`` in the stored table, leaving all
    other partitions as they are (dynamic partition overwrite).  With
    ``fresh`` the table is new and is written in one plain pass.

    The rebalance hint lets adaptive execution split a very large race over
    several writers and pack small races together.
    """
    parts = schemas.partition_columns(name)
    out = rows.select(*schemas.TABLES[name].fieldNames()).hint("rebalance", *parts)
    writer = out.write.mode("overwrite").partitionBy(*parts)
    if not fresh:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(table_path(store_root, name))


def load(staged: dict[str, DataFrame], report: DataFrame, store_root: str, fresh: bool = False) -> None:
    """Write the rows of every loaded unit: rosters first, then the other
    tables side by side."""
    loaded = report.where(F.col("status") == "loaded").select("table", "race_id", "session")

    def one(name: str) -> None:
        units = loaded.where(F.col("table") == name).drop("table")
        write_units(staged[name].join(units, ["race_id", "session"], "left_semi"), store_root, name, fresh)

    names = [n for n in schemas.TYPED_TABLES if n in staged]
    if "drivers" in names:
        one("drivers")
    per_table(one, [n for n in names if n != "drivers"])


def seed_store(tables: dict[str, DataFrame], store_root: str) -> None:
    """Copy existing tables into a new partitioned store (one-time migration
    of unpartitioned tables; later imports only touch the units they load)."""
    per_table(lambda item: write_units(item[1], store_root, item[0], fresh=True), list(tables.items()))


def by_kind(sheets: DataFrame, path: str) -> DataFrame:
    """The sheets written to ``path`` and read back, each file sorted by kind.

    A job that asks for a few kinds then skips the pages of all others, and
    no text is shuffled.
    """
    sheets.sortWithinPartitions("kind").write.parquet(path)
    return sheets.sparkSession.read.schema(sheets.schema).parquet(path)


def ingest(
    sheets: DataFrame,
    races: DataFrame,
    store_root: str,
    report_path: str,
    tables: list[str] | None = None,
    fresh: bool = False,
) -> DataFrame:
    """Import current sheets into the store and return the load report, which
    is written to ``report_path``.  ``fresh`` means the store holds none of
    the tables yet.  Staged rows are removed at the end."""
    spark = sheets.sparkSession
    wanted = tables or schemas.TYPED_TABLES
    with scratch_dir(spark, "import") as staging:
        sheets = by_kind(sheets, f"{staging}/_sheets")
        # Only tables fed by the kinds present are extracted (at most 21
        # distinct kinds come back to the driver).
        kinds = {r.kind for r in sheets.select("kind").distinct().collect()}
        fed = {t for k, t in ROUTES if k in kinds}
        names = [n for n in wanted if n in fed]
        if names:
            staged, stats = stage(sheets, staging, names)
            units = touched_units(sheets).where(F.col("table").isin(names))
        else:
            staged, stats = {}, spark.createDataFrame([], STATS_SCHEMA)
            units = spark.createDataFrame([], "table string, race_id string, session string")
        unit_report(units, stats, races).write.mode("overwrite").parquet(report_path)
        report = spark.read.parquet(report_path)
        load(staged, report, store_root, fresh)
    if fresh:
        for name in wanted:
            if name not in staged:
                write_units(spark.createDataFrame([], schemas.TABLES[name]), store_root, name, fresh=True)
    return report.select(*REPORT_COLUMNS)


def stored_table(spark: SparkSession, store_root: str, name: str) -> DataFrame:
    """A table of the store, columns in declared order."""
    return read_table(spark, store_root, name).select(*schemas.TABLES[name].fieldNames())


def unparsed_sheets(sheets: DataFrame) -> DataFrame:
    """Current catalogued sheets whose extraction yields no row:
    ``sheet_id, race_id, kind, reason`` with reason ``empty`` for a blank
    text and ``no rows`` otherwise (a scan, or a layout the jobs do not
    read)."""
    producing = [
        fn(sheets).select("sheet_id")
        for name, fn in EXTRACTORS.items()
        if name != "drivers"
    ]
    counted = reduce(DataFrame.unionByName, producing).groupBy("sheet_id").agg(F.count(F.lit(1)).alias("n"))
    blank = F.trim(F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), r"\s+", "")) == ""
    return (
        sheets.join(counted, "sheet_id", "left_anti")
        .select("sheet_id", "race_id", "kind", F.when(blank, "empty").otherwise("no rows").alias("reason"))
    )
