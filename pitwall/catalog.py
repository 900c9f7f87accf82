"""The sheet catalog and session groups.

Each of the 21 timing-sheet kinds has a session, a link name on the event
page (``<prefix>_Timing_<stem>``), and the typed table its extraction
feeds.  Lap-time sheets feed two tables: the roster (``drivers``) and the
laps (``lap_times``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# The 21 sheet kinds: (kind, session, link prefix, link stem, target table).
SHEET_KINDS = [
    ("session1-classification", "p1", "P1", "FirstPracticeSessionClassification", "practice_results"),
    ("session1-times", "p1", "P1", "FirstPracticeSessionLapTimes", "lap_times"),
    ("session2-classification", "p2", "P2", "SecondPracticeSessionClassification", "practice_results"),
    ("session2-times", "p2", "P2", "SecondPracticeSessionLapTimes", "lap_times"),
    ("session3-classification", "p3", "P3", "ThirdPracticeSessionClassification", "practice_results"),
    ("session3-times", "p3", "P3", "ThirdPracticeSessionLapTimes", "lap_times"),
    ("qualifying-sectors", "q", "Q0", "QualifyingSessionBestSectorTimes", "best_sectors"),
    ("qualifying-speeds", "q", "Q0", "QualifyingSessionMaximumSpeeds", "max_speeds"),
    ("qualifying-times", "q", "Q0", "QualifyingSessionLapTimes", "lap_times"),
    ("qualifying-trap", "q", "Q0", "QualifyingSessionSpeedTrap", "speed_traps"),
    ("qualifying-classification", "q", "Q0", "QualifyingSessionPreliminaryClassification", "qualifying_results"),
    ("race-analysis", "r", "R0", "RaceLapAnalysis", "lap_times"),
    ("race-grid", "r", "Q0", "ProvisionalStartingGrid", "grid"),
    ("race-history", "r", "R0", "RaceHistoryChart", "race_history"),
    ("race-laps", "r", "R0", "RaceFastestLaps", "fastest_laps"),
    ("race-sectors", "r", "R0", "RaceBestSectorTimes", "best_sectors"),
    ("race-speeds", "r", "R0", "RaceMaximumSpeeds", "max_speeds"),
    ("race-summary", "r", "R0", "RacePitStopSummary", "pit_stops"),
    ("race-trap", "r", "R0", "RaceSpeedTrap", "speed_traps"),
    ("race-classification", "r", "R0", "RacePreliminaryClassification", "race_results"),
    ("race-lap-chart", "r", "R0", "RaceLapChart", "lap_chart"),
]

KIND_TABLE = {k: t for k, _, _, _, t in SHEET_KINDS}
LAP_SHEET_KINDS = [k for k, _, _, _, t in SHEET_KINDS if t == "lap_times"]

# Session groups a user may select: single sessions, all practice, and the
# day-of-weekend aliases.
SESSION_GROUPS = {
    "p1": ["p1"],
    "p2": ["p2"],
    "p3": ["p3"],
    "p": ["p1", "p2", "p3"],
    "q": ["q"],
    "r": ["r"],
    "race": ["r"],
    "sun": ["r"],
    "thu": ["p1", "p2"],
    "fri": ["p1", "p2"],
    "sat": ["p3", "q"],
}

CATALOG_SCHEMA = StructType(
    [
        StructField("kind", StringType(), False),
        StructField("session", StringType(), False),
        StructField("prefix", StringType(), False),
        StructField("stem", StringType(), False),
        StructField("table", StringType(), False),
    ]
)


def sessions_of(group: str) -> list[str]:
    """Sessions of a group name; an unknown group is an error."""
    try:
        return SESSION_GROUPS[group.lower()]
    except KeyError:
        raise ValueError(f"unknown session group {group!r}; known: {sorted(SESSION_GROUPS)}") from None


def catalog_df(spark: SparkSession) -> DataFrame:
    """The catalog as a 21-row DataFrame (a fixed-size broadcast side)."""
    return spark.createDataFrame(SHEET_KINDS, CATALOG_SCHEMA)
