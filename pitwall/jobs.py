"""Ready-to-run jobs over a folder of stored tables.

Each job takes ``(spark, root)``: ``root`` is the folder holding the tables
(``races.parquet``, ``lap_times.parquet``, ...).  Jobs that only read
return a lazy DataFrame; jobs that write put their output in a fresh folder
under the session's shared work folder (``spark.checkpoint.dir``) and
return their report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions.columns import race_code, race_season
from pitwall.operators import extract as X
from pitwall.operators import finish as FI
from pitwall.operators import import_checks as IC
from pitwall.operators import lap_sources as LS
from pitwall.operators import laps as L
from pitwall.operators import pace as P
from pitwall.operators import quality as Q
from pitwall.operators import race_events as RE
from pitwall.operators import race_story as RS
from pitwall.operators import records as RC
from pitwall.operators import refresh as RF
from pitwall.operators import reissues as RI
from pitwall.operators import season as SN
from pitwall.operators import sessions as SE
from pitwall.operators import standings as ST
from pitwall.operators import weekends as W
from pitwall.plans import cascade as CA
from pitwall.plans import exports as EX
from pitwall.plans import ingest as I
from pitwall.plans.concurrency import per_table
from pitwall.session import fresh_dir, scratch_dir
from pitwall.sources import dimensions as DIM
from pitwall.sources import documents as D
from pitwall.sources import schedule as SC
from pitwall.sources import sheets as S
from pitwall.sources.tables import Tables, read_table
from pitwall.streaming import sheet_stream as SS

# Divisor of the scaled-total view (one race's lap count in the original view).
SCALED_TOTAL_DIVISOR = 58
TOP_N = 10


def _race_laps(t: Tables) -> DataFrame:
    return L.race_laps(t.race_history, t.lap_times)


# --- lap views -------------------------------------------------------------


def race_laps_job(spark: SparkSession, root: str) -> DataFrame:
    """Every race lap: lap 1 from the history chart, later laps from the race lap sheet."""
    return _race_laps(Tables(spark, root))


def lap_seconds_job(spark: SparkSession, root: str) -> DataFrame:
    """Every race lap with its time in seconds."""
    return L.lap_seconds(_race_laps(Tables(spark, root)))


def lap_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Every race lap with its time as a fraction of a day."""
    return L.lap_days(_race_laps(Tables(spark, root)))


def car_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Per race and car: lap count, total, mean and fastest lap in seconds."""
    return L.car_totals(_race_laps(Tables(spark, root)))


def car_totals_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-car totals as fractions of a day."""
    return L.car_totals_days(_race_laps(Tables(spark, root)))


def car_totals_hms_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-car totals as hh:mm:ss.fff text."""
    return L.car_totals_hms(_race_laps(Tables(spark, root)))


def scaled_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Per race and car, race-sheet laps after lap 1 and their summed seconds over a constant."""
    return L.scaled_totals(Tables(spark, root).lap_times, SCALED_TOTAL_DIVISOR)


def pace_leader_job(spark: SparkSession, root: str) -> DataFrame:
    """Per race, the car with most laps in least lap time, with its rounded mean lap."""
    return L.pace_leader(_race_laps(Tables(spark, root)))


def lap_delta_job(spark: SparkSession, root: str) -> DataFrame:
    """Every race lap against the pace leader's mean lap, in seconds (positive is faster)."""
    return L.lap_delta(_race_laps(Tables(spark, root)))


def cumulative_delta_job(spark: SparkSession, root: str) -> DataFrame:
    """Running lap delta per car, lap by lap."""
    return L.cumulative_delta(_race_laps(Tables(spark, root)))


def lap_positions_job(spark: SparkSession, root: str) -> DataFrame:
    """History lap times next to the running position at the end of each lap."""
    t = Tables(spark, root)
    return L.lap_positions(t.race_history, t.lap_chart)


def with_driver_names_job(spark: SparkSession, root: str) -> DataFrame:
    """The running order with each car's race-roster driver name."""
    t = Tables(spark, root)
    return L.with_driver_names(t.lap_chart.select("race_id", "no", "lap", "pos"), t.drivers)


def lap_sum_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Official race time of each car against the sum of its recorded laps."""
    t = Tables(spark, root)
    return L.lap_sum_check(_race_laps(t), t.race_results)


# --- official-result analyses ---------------------------------------------


def classified_job(spark: SparkSession, root: str) -> DataFrame:
    """The classified finishers of every race."""
    return P.classified(Tables(spark, root).race_results)


def top_finishers_job(spark: SparkSession, root: str) -> DataFrame:
    """The first ten classified finishers of every race."""
    return P.top_finishers(Tables(spark, root).race_results, TOP_N)


def winner_pace_job(spark: SparkSession, root: str) -> DataFrame:
    """The official winner of every race and the winner's average lap."""
    return P.winner_pace(Tables(spark, root).race_results)


def lap_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Lap times of each race's top ten, labelled by surname, for charts."""
    t = Tables(spark, root)
    return P.lap_series(_race_laps(t), t.race_results, TOP_N)


def race_trace_job(spark: SparkSession, root: str) -> DataFrame:
    """The race trace: each top-ten car's running gap to the winner's average lap."""
    t = Tables(spark, root)
    return P.race_trace(_race_laps(t), t.race_results, TOP_N)


def fuel_adjusted_laps_job(spark: SparkSession, root: str) -> DataFrame:
    """Top-ten lap times corrected for the fuel still on board."""
    t = Tables(spark, root)
    return P.fuel_adjusted_laps(_race_laps(t), t.race_results, t.fuel, TOP_N)


def race_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """One line per race: winner, race time, podium and fastest lap."""
    t = Tables(spark, root)
    return P.race_summary(t.race_results, t.races)


# --- sheet archive and extraction ------------------------------------------

SHEET_GROUP = "sat"


def _current_sheets(spark: SparkSession, root: str) -> DataFrame:
    return S.read_sheets(S.spread(Tables(spark, root).sheets))


def read_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    """The current catalogued sheets of the archive."""
    return _current_sheets(spark, root)


def select_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    """Current sheets of the third-practice and qualifying group."""
    cur = S.select_sheets(_current_sheets(spark, root), group=SHEET_GROUP)
    return cur.select("sheet_id", "race_id", "kind", "session", "path")


def sheet_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Every current sheet split into numbered pages and lines."""
    return X.sheet_lines(_current_sheets(spark, root)).select("race_id", "kind", "page", "line_no", "line")


EXTRACT_COLUMNS = {
    "lap_times": ["race_id", "session", "no", "lap", "pit", "time_ms", "time_of_day"],
    "drivers": ["race_id", "session", "no", "name"],
    "race_history": ["race_id", "no", "lap", "pit", "time_ms"],
    "lap_chart": ["race_id", "no", "lap", "pos"],
    "grid": ["race_id", "pos", "no", "driver", "entrant", "time_ms"],
    "practice_results": [
        "race_id", "session", "pos", "no", "driver", "nat", "entrant", "time_ms", "laps", "gap_ms", "kph",
        "time_of_day",
    ],
    "fastest_laps": [
        "race_id", "pos", "no", "driver", "nat", "entrant", "time_ms", "on_lap", "gap_ms", "kph", "time_of_day",
    ],
    "qualifying_results": ["race_id", "pos", "no", "percent"]
    + [f"q{n}_{f}" for n in (1, 2, 3) for f in ("time_ms", "status", "laps", "tod")],
    "race_results": [
        "race_id", "pos", "status", "no", "driver", "nat", "entrant", "laps", "total_ms", "gap_ms", "gap_laps",
        "kph", "best_ms", "on_lap",
    ],
    "pit_stops": ["race_id", "no", "driver", "entrant", "lap", "time_of_day", "stop", "duration_ms", "total_ms"],
    "speed_traps": ["race_id", "session", "pos", "no", "driver", "kph", "time_of_day"],
    "max_speeds": ["race_id", "session", "speedtrap", "pos", "no", "driver", "kph"],
    "best_sectors": ["race_id", "session", "sector", "pos", "no", "driver", "time_ms"],
}


def _extract(spark: SparkSession, root: str, fn, table: str) -> DataFrame:
    return fn(_current_sheets(spark, root)).select(*EXTRACT_COLUMNS[table])


def extract_lap_times_job(spark: SparkSession, root: str) -> DataFrame:
    """Lap rows of every lap-time sheet."""
    return _extract(spark, root, X.extract_lap_times, "lap_times")


def extract_drivers_job(spark: SparkSession, root: str) -> DataFrame:
    """Session rosters from the title lines of every lap-time sheet."""
    return _extract(spark, root, X.extract_drivers, "drivers")


def extract_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Lap rows of every race history chart."""
    return _extract(spark, root, X.extract_history, "race_history")


def extract_lap_chart_job(spark: SparkSession, root: str) -> DataFrame:
    """Running positions of every race lap chart."""
    return _extract(spark, root, X.extract_lap_chart, "lap_chart")


def extract_grid_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every provisional starting grid."""
    return _extract(spark, root, X.extract_grid, "grid")


def extract_practice_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every practice classification."""
    return _extract(spark, root, X.extract_practice_results, "practice_results")


def extract_fastest_laps_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every race fastest-laps sheet."""
    return _extract(spark, root, X.extract_fastest_laps, "fastest_laps")


def extract_qualifying_results_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per car of every qualifying classification."""
    return _extract(spark, root, X.extract_qualifying_results, "qualifying_results")


def extract_race_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every race classification."""
    return _extract(spark, root, X.extract_race_results, "race_results")


def extract_pit_stops_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per stop of every pit stop summary."""
    return _extract(spark, root, X.extract_pit_stops, "pit_stops")


def extract_speed_traps_job(spark: SparkSession, root: str) -> DataFrame:
    """Ranked rows of every speed-trap sheet."""
    return _extract(spark, root, X.extract_speed_traps, "speed_traps")


def extract_max_speeds_job(spark: SparkSession, root: str) -> DataFrame:
    """Every maximum-speeds sheet, one row per trap, position and car."""
    return _extract(spark, root, X.extract_max_speeds, "max_speeds")


def extract_best_sectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Every best-sector sheet, one row per sector, position and car."""
    return _extract(spark, root, X.extract_best_sectors, "best_sectors")


# --- data quality ------------------------------------------------------------

STORED_TABLES = ["races", "fuel", "drivers", "lap_times", "race_history", "lap_chart", "race_results"]


def _stored(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return {n: t.get(n) for n in names}


def check_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows that break required-column or range rules."""
    return Q.check_rows(_stored(spark, root, ["drivers", "lap_times", "race_history", "lap_chart", "race_results"]))


def check_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate primary and unique keys of the stored tables."""
    return Q.check_keys(_stored(spark, root, ["races", "fuel", "drivers", "lap_times", "lap_chart", "race_results"]))


def check_parents_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of unknown races and lap rows of cars missing from the roster."""
    return Q.check_parents(_stored(spark, root, STORED_TABLES))


def lap_source_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Race laps on which the lap sheet and the history chart disagree."""
    t = Tables(spark, root)
    return LS.lap_source_check(t.lap_times, t.race_history)


def check_imports_job(spark: SparkSession, root: str) -> DataFrame:
    """Broken keys and value ranges of what the archive yields for each typed
    table.  Each table is extracted once and written before it is checked."""
    sheets, out = _current_sheets(spark, root), fresh_dir(spark, "check-imports")

    def one(name: str) -> DataFrame:
        I.EXTRACTORS[name](sheets).select(*I.staged_columns(name)).write.parquet(f"{out}/{name}")
        return IC.broken_rules(name, spark.read.parquet(f"{out}/{name}"))

    return reduce(DataFrame.unionByName, per_table(one, schemas.TYPED_TABLES))


# --- imports -----------------------------------------------------------------

# Stored tables an archive import may replace units of.
STORED_TYPED = ["drivers", "lap_times", "race_history", "lap_chart", "race_results"]


def _import(spark: SparkSession, root: str, name: str, seed: list[str], group: str | None = None):
    t = Tables(spark, root)
    out = fresh_dir(spark, name)
    store, report = f"{out}/store", f"{out}/report"
    I.seed_store({n: t.get(n) for n in seed}, store)
    sheets = _current_sheets(spark, root)
    if group is not None:
        sheets = S.select_sheets(sheets, group=group)
    return I.ingest(sheets, t.races, store, report, fresh=not seed), store


def ingest_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    """Import the archive into a copy of the stored tables; the load report."""
    return _import(spark, root, "ingest", STORED_TYPED)[0]


def rebuild_race_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Recreate all 13 typed tables from the archive alone; the load report."""
    return _import(spark, root, "rebuild", [])[0]


def ingest_selected_job(spark: SparkSession, root: str) -> DataFrame:
    """Import only the third-practice and qualifying sheets; the load report."""
    return _import(spark, root, "ingest-sat", ["drivers", "lap_times"], group=SHEET_GROUP)[0]


def replace_races_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace lap_times unit by unit with newly extracted laps; the table."""
    t = Tables(spark, root)
    out = fresh_dir(spark, "replace-laps")
    store, report = f"{out}/store", f"{out}/report"
    I.seed_store({"lap_times": t.lap_times}, store)
    I.ingest(_current_sheets(spark, root), t.races, store, report, tables=["lap_times"])
    return I.stored_table(spark, store, "lap_times")


def unparsed_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    """Current sheets that yield no rows.  They are stored by kind first, so
    that each of the twelve extractions reads only its own."""
    out = fresh_dir(spark, "unparsed")
    with scratch_dir(spark, "sheets-by-kind") as path:
        I.unparsed_sheets(I.by_kind(_current_sheets(spark, root), path)).write.parquet(out)
    return spark.read.parquet(out)


# --- how races unfolded --------------------------------------------------------


def race_stints_job(spark: SparkSession, root: str) -> DataFrame:
    """Stints between pit stops of every car in every race."""
    return RS.race_stints(_race_laps(Tables(spark, root)))


def race_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    """Gaps to the car ahead and to the leader at the end of every race lap."""
    t = Tables(spark, root)
    return RS.race_intervals(t.lap_chart, _race_laps(t))


def stint_wear_job(spark: SparkSession, root: str) -> DataFrame:
    """How much every stint's laps slow down per lap, without the effect of fuel."""
    t = Tables(spark, root)
    return RS.stint_wear(_race_laps(t), t.fuel)


def slow_periods_job(spark: SparkSession, root: str) -> DataFrame:
    """Laps on which the whole field was slow, as behind a safety car."""
    return RE.slow_periods(_race_laps(Tables(spark, root)))


def stop_costs_job(spark: SparkSession, root: str) -> DataFrame:
    """Time that every pit stop cost on the road."""
    return RE.stop_costs(_race_laps(Tables(spark, root)))


def undercuts_job(spark: SparkSession, root: str) -> DataFrame:
    """Attempts to pass the car ahead by stopping before it does."""
    t = Tables(spark, root)
    return RE.undercuts(t.lap_chart, _race_laps(t))


def session_leaders_job(spark: SparkSession, root: str) -> DataFrame:
    """Laps that led a practice or qualifying session, by time of day."""
    return SE.session_leaders(Tables(spark, root).lap_times)


def ideal_laps_job(spark: SparkSession, root: str) -> DataFrame:
    """Every car's best sectors put together, next to its best lap."""
    return SE.ideal_laps(extract_best_sectors_job(spark, root), Tables(spark, root).lap_times)


def long_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """Race simulations in practice, with their pace and how it fell."""
    return SE.long_runs(Tables(spark, root).lap_times)


def qualifying_cuts_job(spark: SparkSession, root: str) -> DataFrame:
    """How close every part of qualifying was where cars went out, from the sheets."""
    return SE.qualifying_cuts(extract_qualifying_results_job(spark, root))


def lappings_job(spark: SparkSession, root: str) -> DataFrame:
    """Every time that a car fell another lap behind the leader."""
    return FI.lappings(_race_laps(Tables(spark, root)))


def result_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Places that penalties and disqualifications changed after the flag."""
    t = Tables(spark, root)
    return FI.result_changes(t.race_results, t.lap_chart, _race_laps(t))


def place_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Places that every car won and lost, on the road and by its stops."""
    t = Tables(spark, root)
    return RE.place_changes(t.lap_chart, _race_laps(t))


def team_mates_job(spark: SparkSession, root: str) -> DataFrame:
    """How often every driver finished ahead of the team mates, by season."""
    return RE.team_mates(Tables(spark, root).race_results)


def lap_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Lap record history of every venue."""
    t = Tables(spark, root)
    return RC.lap_records(t.races, t.lap_times, t.drivers)


def car_weekends_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per car and race weekend from the sheet archive.  Sheets are
    stored by kind first, so that each of the six extractions reads its own."""
    out = fresh_dir(spark, "car-weekends")
    with scratch_dir(spark, "sheets-by-kind") as path:
        sheets = I.by_kind(_current_sheets(spark, root), path)
        W.car_weekends({n: I.EXTRACTORS[n](sheets) for n in W.WEEKEND_TABLES}).write.parquet(out)
    return spark.read.parquet(out)


def driver_seasons_job(spark: SparkSession, root: str) -> DataFrame:
    """Starts, wins, podiums, laps and more of every driver's season."""
    t = Tables(spark, root)
    return RS.driver_seasons(t.race_results, t.lap_chart)


# --- season ------------------------------------------------------------------

CALENDAR_SEASON = 2020
CALENDAR_ZONE = "Europe/London"
AS_OF_DATES = ["2015-01-01", "2020-06-15", "2030-12-31"]


def race_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Race keys split into venue code and season, with round and event name."""
    return SN.race_keys(Tables(spark, root).races)


def season_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2020 calendar with start times shown in Europe/London, by round."""
    return SN.season_calendar(Tables(spark, root).races, CALENDAR_SEASON, CALENDAR_ZONE).orderBy("rd")


def race_info_job(spark: SparkSession, root: str) -> DataFrame:
    """Chart header per race: round, date, epoch seconds and title."""
    return SN.race_info(Tables(spark, root).races)


def current_race_job(spark: SparkSession, root: str) -> DataFrame:
    """The race whose weekend is current on each of three dates."""
    return SN.current_race(Tables(spark, root).races, AS_OF_DATES)


# --- sources -----------------------------------------------------------------

READ_TABLE_NAME = "lap_times"
READ_TABLE_CAR = 1


def read_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    """Fetched season schedules flattened to one row per race."""
    return SC.read_schedule(Tables(spark, root).schedule_feed)


def refresh_races_job(spark: SparkSession, root: str) -> DataFrame:
    """Update rounds, dates and start times of the races from the newest
    schedules; writes the refreshed races and the scheduled races that are
    not stored, and returns what changes."""
    t = Tables(spark, root)
    schedule = SC.read_schedule(t.schedule_feed)
    matched = RF.match_races(t.races, schedule)
    out = fresh_dir(spark, "refresh")
    RF.refreshed_races(matched).write.parquet(f"{out}/races.parquet")
    RF.unknown_events(t.races, schedule).write.parquet(f"{out}/_unknown_events.parquet")
    return RF.refresh_report(matched)


def load_dimensions_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate races and fuel, write them to a fresh folder, report counts."""
    t = Tables(spark, root)
    races, fuel, report = DIM.load_dimensions(t.races, t.fuel)
    out = fresh_dir(spark, "dimensions")
    races.write.mode("overwrite").parquet(f"{out}/races.parquet")
    fuel.write.mode("overwrite").parquet(f"{out}/fuel.parquet")
    report.write.mode("overwrite").parquet(f"{out}/_report.parquet")
    return spark.read.parquet(f"{out}/_report.parquet")


def read_race_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The lap-sheet rows of car 1 in every race."""
    return read_table(spark, root, READ_TABLE_NAME, no=READ_TABLE_CAR)


# --- exports and cascades ----------------------------------------------------

EXPORT_DRIVERS_SESSION = "q"
EXPORT_LAPS_SESSION = "p1"
DROP_SEASON = "2011"
CAR_TABLES = ["drivers", "lap_times", "race_history", "lap_chart"]
SWAPPED_CARS = (1, 99)
REKEY_FROM, REKEY_TO = "2011", "2041"


def _export(spark: SparkSession, df: DataFrame, name: str, dataset: str) -> DataFrame:
    out = fresh_dir(spark, name)
    EX.write_csv(EX.ordered(df, dataset), f"{out}/{dataset}")
    return df


def export_race_laps_job(spark: SparkSession, root: str) -> DataFrame:
    """Every race lap as CSV (pit flag and formatted time); returns the rows."""
    return _export(spark, EX.race_laps_export(_race_laps(Tables(spark, root))), "export-race-laps", "race-laps")


def export_session_drivers_job(spark: SparkSession, root: str) -> DataFrame:
    """The qualifying rosters as CSV; returns the rows."""
    df = EX.session_drivers_export(Tables(spark, root).drivers, EXPORT_DRIVERS_SESSION)
    return _export(spark, df, "export-drivers", "qualifying-drivers")


def export_session_laps_job(spark: SparkSession, root: str) -> DataFrame:
    """First-practice lap-sheet rows as CSV; returns the rows."""
    df = EX.session_laps_export(Tables(spark, root).lap_times, EXPORT_LAPS_SESSION)
    return _export(spark, df, "export-laps", "session1-laps")


def export_all_datasets_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all 11 named exports as CSV; report the data rows of each."""
    tables = _stored(spark, root, ["race_history", "lap_times", "drivers"])
    out = fresh_dir(spark, "exports")

    def one(name: str) -> tuple[str, int]:
        path = EX.write_csv(EX.ordered(EX.export_dataset(tables, name), name), f"{out}/{name}")
        return name, EX.written_rows(spark, path)

    return spark.createDataFrame(per_table(one, EX.DATASETS), "dataset string, rows long")


def dump_tables_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Dump every stored table to CSV with a header; report row counts."""
    out = fresh_dir(spark, "dump")

    def one(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        return name, EX.written_rows(spark, EX.write_csv(df, f"{out}/{name}"))

    return spark.createDataFrame(per_table(one, list(_stored(spark, root, STORED_TABLES).items())), "table string, rows long")


def lap_crosstab_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per race and lap, one formatted lap-time column per car."""
    return EX.export_dataset(_stored(spark, root, ["race_history", "lap_times", "drivers"]), "race-laps-xtab")


def delta_crosstab_job(spark: SparkSession, root: str) -> DataFrame:
    """The running lap delta in crosstab shape, one column per car."""
    return L.delta_crosstab(_race_laps(Tables(spark, root)))


def drop_cars_job(spark: SparkSession, root: str) -> DataFrame:
    """Remove disqualified cars from the race rosters and all rows that depend on them."""
    disqualified = Tables(spark, root).race_results.where("status = 'DQ'")
    return CA.drop_cars(_stored(spark, root, CAR_TABLES), disqualified, fresh_dir(spark, "drop-cars"))


def rekey_cars_job(spark: SparkSession, root: str) -> DataFrame:
    """Swap two car numbers in the rosters and in all rows that depend on them."""
    first, second = SWAPPED_CARS
    new_no = F.when(F.col("no") == first, second).when(F.col("no") == second, first)
    out = fresh_dir(spark, "rekey-cars")
    report, keys = CA.rekey_cars(_stored(spark, root, CAR_TABLES), new_no, out)
    keys.write.parquet(f"{out}/_key_check.parquet")
    return report


def reissue_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """What re-issued sheets change in the stored tables, value by value."""
    sheets = _current_sheets(spark, root)
    stored = _stored(spark, root, list(RI.MATCHED_ON))
    return reduce(DataFrame.unionByName, (RI.changes(n, df, I.EXTRACTORS[n](sheets)) for n, df in stored.items()))


def drop_cascade_job(spark: SparkSession, root: str) -> DataFrame:
    """Remove every race of one season from all stored tables."""
    cond = race_season(F.col("race_id")) == DROP_SEASON
    return CA.drop_cascade(_stored(spark, root, STORED_TABLES), cond, fresh_dir(spark, "drop"))


def rekey_cascade_job(spark: SparkSession, root: str) -> DataFrame:
    """Move every race of one season to another season's key in all tables."""
    tables = _stored(spark, root, STORED_TABLES)
    moved = F.when(race_season("race_id") == REKEY_FROM, F.concat(race_code("race_id"), F.lit("-" + REKEY_TO)))
    out = fresh_dir(spark, "rekey")
    report, keys = CA.rekey_cascade(tables, moved, out)
    keys.write.mode("overwrite").parquet(f"{out}/_key_check.parquet")
    return report


# --- event documents ---------------------------------------------------------


def doc_links_job(spark: SparkSession, root: str) -> DataFrame:
    """Timing-document names linked from the crawled event pages."""
    return D.doc_links(Tables(spark, root).event_pages)


def doc_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    """Catalogued documents to fetch per race, newest version, with URL and archive path."""
    t = Tables(spark, root)
    return D.doc_manifest(t.event_pages, t.races)


def pending_docs_job(spark: SparkSession, root: str) -> DataFrame:
    """Manifest documents not yet in the sheet archive."""
    t = Tables(spark, root)
    return D.pending_docs(D.doc_manifest(t.event_pages, t.races), t.sheets)


def event_page_worklist_job(spark: SparkSession, root: str) -> DataFrame:
    """Address of every race's event page and how often it was crawled; also
    writes the addresses still to be crawled, each once."""
    t = Tables(spark, root)
    pages = D.event_page_worklist(t.races, t.event_pages)
    pages.where("pages = 0").select("path").distinct().write.text(fresh_dir(spark, "pages-to-crawl"))
    return pages


# --- standings, layouts, conversion and streaming ---------------------------

PDF_FOLDER = "pdf"


def championship_standings_job(spark: SparkSession, root: str) -> DataFrame:
    """Driver and entrant standings after every round of each season."""
    t = Tables(spark, root)
    return ST.championship_standings(t.race_results, t.races)


def sheet_bands_job(spark: SparkSession, root: str) -> DataFrame:
    """Side-by-side blocks of every lap-time sheet and history chart."""
    return X.all_sheet_bands(_current_sheets(spark, root)).select(
        "race_id", "kind", "page", "block", "row", "band", "label", "cell"
    )


def pdfs_to_sheets_job(spark: SparkSession, root: str, convert=None) -> DataFrame:
    """Convert the PDF behind every current catalogued sheet path found under
    ``<root>/pdf``; missing files and failed conversions carry an error.
    Without a ``convert`` function every present file reports that no
    decoder is configured."""

    def no_decoder(content: bytes) -> str:
        raise RuntimeError("no PDF decoder configured")

    folder = f"{root.rstrip('/')}/{PDF_FOLDER}"
    return S.pdf_archive_text(spark, _current_sheets(spark, root), folder, convert or no_decoder)


def sheet_stream_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the sheet archive into fresh typed tables; the final report."""
    out = fresh_dir(spark, "stream-ingest")
    # A pattern, since a stream takes a folder of part files by its path but
    # not a single file.
    stream = spark.readStream.schema(schemas.SHEETS).parquet(f"{root}/sheets.parque[t]")
    q = SS.start_sheet_stream(
        stream, lambda: Tables(spark, root).races, f"{out}/store", f"{out}/state", f"{out}/checkpoint", available_now=True
    )
    q.awaitTermination()
    return SS.final_report(spark, f"{out}/state")
