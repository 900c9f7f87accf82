"""Declared schemas of the stored tables, with their keys and partitioning.

Tables that differ only by session carry a ``session`` column
(``p1``, ``p2``, ``p3``, ``q``, ``r``).  Durations are ``*_ms`` longs;
clock times are ``h:mm:ss`` text.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, L, B = StringType(), IntegerType(), LongType(), BooleanType()

RACES = _s(
    ("race_id", S), ("rd", I), ("date", DateType()), ("gp", S), ("location", S),
    ("start_time_local", S), ("start_time_gmt", S), ("lap_km", DecimalType(4, 3)),
    ("lap_mi", DecimalType(4, 3)), ("laps", I), ("fta", B),
)
FUEL = _s(
    ("race_id", S), ("fuel_consumption_kg", DecimalType(3, 2)),
    ("fuel_effect_10kg", DecimalType(3, 2)), ("fuel_total_kg", DecimalType(4, 1)),
)
SHEETS = _s(("sheet_id", L), ("path", S), ("text", S), ("modified_at", TimestampNTZType()))
EVENT_PAGES = _s(("page_id", L), ("url", S), ("html", S))
SCHEDULE_FEED = _s(("feed_id", L), ("url", S), ("fetched_at", TimestampNTZType()), ("xml", S))

DRIVERS = _s(("race_id", S), ("session", S), ("no", I), ("name", S))
LAP_TIMES = _s(
    ("race_id", S), ("session", S), ("no", I), ("lap", I), ("pit", B),
    ("time_ms", L), ("time_of_day", S),
)
RACE_HISTORY = _s(("race_id", S), ("no", I), ("lap", I), ("pit", B), ("time_ms", L))
LAP_CHART = _s(("race_id", S), ("no", I), ("lap", I), ("pos", I))
RACE_RESULTS = _s(
    ("race_id", S), ("pos", I), ("status", S), ("no", I), ("driver", S), ("nat", S),
    ("entrant", S), ("laps", I), ("total_ms", L), ("gap_ms", L), ("gap_laps", I),
    ("kph", DecimalType(6, 3)), ("best_ms", L), ("on_lap", I),
)
GRID = _s(("race_id", S), ("pos", I), ("no", I), ("driver", S), ("entrant", S), ("time_ms", L))
PRACTICE_RESULTS = _s(
    ("race_id", S), ("session", S), ("pos", I), ("no", I), ("driver", S), ("nat", S),
    ("entrant", S), ("time_ms", L), ("laps", I), ("gap_ms", L), ("kph", DecimalType(6, 3)),
    ("time_of_day", S),
)
FASTEST_LAPS = _s(
    ("race_id", S), ("pos", I), ("no", I), ("driver", S), ("nat", S), ("entrant", S),
    ("time_ms", L), ("on_lap", I), ("gap_ms", L), ("kph", DecimalType(6, 3)), ("time_of_day", S),
)
QUALIFYING_RESULTS = _s(
    ("race_id", S), ("pos", I), ("no", I), ("percent", DecimalType(6, 3)),
    *[
        f
        for n in (1, 2, 3)
        for f in (
            (f"q{n}_time_ms", L), (f"q{n}_status", S), (f"q{n}_laps", I), (f"q{n}_tod", S),
        )
    ],
)
PIT_STOPS = _s(
    ("race_id", S), ("no", I), ("driver", S), ("entrant", S), ("lap", I),
    ("time_of_day", S), ("stop", I), ("duration_ms", L), ("total_ms", L),
)
SPEED_TRAPS = _s(
    ("race_id", S), ("session", S), ("pos", I), ("no", I), ("driver", S),
    ("kph", DecimalType(4, 1)), ("time_of_day", S),
)
MAX_SPEEDS = _s(
    ("race_id", S), ("session", S), ("speedtrap", I), ("pos", I), ("no", I), ("driver", S),
    ("kph", DecimalType(4, 1)),
)
BEST_SECTORS = _s(
    ("race_id", S), ("session", S), ("sector", I), ("pos", I), ("no", I), ("driver", S),
    ("time_ms", L),
)
SCHEDULE = _s(
    ("feed_id", L), ("season", I), ("rd", I), ("url", S), ("gp", S), ("circuit_id", S),
    ("circuit_url", S), ("circuit_name", S), ("lat", DoubleType()), ("lon", DoubleType()),
    ("locality", S), ("country", S), ("date", DateType()), ("start_time_gmt", S),
)

# Stored tables by name.
TABLES = {
    "races": RACES,
    "fuel": FUEL,
    "sheets": SHEETS,
    "event_pages": EVENT_PAGES,
    "schedule_feed": SCHEDULE_FEED,
    "drivers": DRIVERS,
    "lap_times": LAP_TIMES,
    "race_history": RACE_HISTORY,
    "lap_chart": LAP_CHART,
    "race_results": RACE_RESULTS,
    "grid": GRID,
    "practice_results": PRACTICE_RESULTS,
    "fastest_laps": FASTEST_LAPS,
    "qualifying_results": QUALIFYING_RESULTS,
    "pit_stops": PIT_STOPS,
    "speed_traps": SPEED_TRAPS,
    "max_speeds": MAX_SPEEDS,
    "best_sectors": BEST_SECTORS,
}

# The 13 typed tables an import writes, in load order: rosters before laps.
TYPED_TABLES = [
    "drivers",
    "lap_times",
    "race_history",
    "lap_chart",
    "grid",
    "practice_results",
    "fastest_laps",
    "qualifying_results",
    "race_results",
    "pit_stops",
    "speed_traps",
    "max_speeds",
    "best_sectors",
]

# Primary key first, then any other unique key (race_id leads every key).
KEYS = {
    "races": [["race_id"], ["season", "rd"]],
    "fuel": [["race_id"]],
    "drivers": [["race_id", "session", "no"], ["race_id", "session", "name"]],
    "lap_times": [["race_id", "session", "no", "lap"]],
    "race_history": [],
    "lap_chart": [["race_id", "lap", "pos"], ["race_id", "no", "lap"]],
    "grid": [["race_id", "pos"], ["race_id", "no"]],
    "practice_results": [["race_id", "session", "pos"], ["race_id", "session", "no"]],
    "qualifying_results": [["race_id", "pos"], ["race_id", "no"]],
    "race_results": [["race_id", "no"], ["race_id", "pos"]],
    "fastest_laps": [["race_id", "pos"], ["race_id", "no"]],
    "pit_stops": [["race_id", "no", "stop"], ["race_id", "no", "lap"]],
    "speed_traps": [["race_id", "session", "pos"], ["race_id", "session", "no"]],
    "max_speeds": [
        ["race_id", "session", "speedtrap", "pos"],
        ["race_id", "session", "speedtrap", "no"],
    ],
    "best_sectors": [["race_id", "session", "sector", "pos"], ["race_id", "session", "sector", "no"]],
}


def has_session(name: str) -> bool:
    """Whether a stored table carries a session column."""
    return "session" in TABLES[name].fieldNames()


def partition_columns(name: str) -> list[str]:
    """A typed table is replaced race by race (and session by session)."""
    return ["race_id", "session"] if has_session(name) else ["race_id"]
