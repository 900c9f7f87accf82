"""Sheet extraction: timing-sheet texts to typed rows, as Spark jobs over the
whole archive.

Every job takes the current sheets (:func:`pitwall.sources.sheets.read_sheets`),
keeps the kinds it understands, splits the texts into lines with
:func:`sheet_lines` and reads fields with built-in regular-expression
functions.  Lines that do not have the expected layout are skipped.  Every
result carries ``sheet_id`` so a caller can tell which document produced
which rows (and which produced none).

Side-by-side layouts (lap-time sheets and the history chart) are split into
blocks by :func:`band_lines`: a title line labels the bands and the heading
line below it fixes their widths.  Each cell is located by its own text (its
lap number or its lap time) and assigned to the band it starts in, because a
wide red-flag time shifts the rest of its line.  Everything happens inside
the row of the document, so no text or line is shuffled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.catalog import LAP_SHEET_KINDS
from pitwall.functions.columns import duration_ms, is_clock, nonempty, seconds_ms
from pitwall.functions.patterns import (
    CLOCK,
    DRIVER,
    KPH,
    LAP_TIME,
    LAPS,
    NAT,
    NUM,
    RACE_TIME,
    SECONDS,
    SHORT_TIME,
    TIME_TOKEN,
)

FF = "\x0c"
DOC_COLUMNS = ["sheet_id", "race_id", "kind", "session"]


# --- lines -------------------------------------------------------------------


def _cut_at(text: Column, stop: str) -> Column:
    """Drop the first line matching ``stop`` and everything after it."""
    return F.regexp_replace(text, rf"(?s)(^|\n)[^\n]*(?:{stop}).*$", "$1")


def sheet_lines(sheets: DataFrame, stop: str | None = None, with_next: bool = False) -> DataFrame:
    """Split documents into ordered pages and lines.

    Pages are the pieces between form feeds, numbered from 1; lines are the
    pieces between newlines (a final empty piece after a page's last newline
    is not a line); ``line_no`` counts lines through the whole document.
    Lines keep every space.  With ``with_next`` each line also carries
    ``next_line``, the following line of the document (NULL for the last).
    With ``stop`` (a regex), the first line matching it and everything after
    are dropped.

    The split happens inside each row with array functions, so it needs no
    shuffle; the output keeps the partitioning of ``sheets``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    if stop:
        text = _cut_at(text, stop)
    page_lines = F.transform(F.split(text, FF, -1), lambda p: F.split(p, "\n", -1))

    def page_rows(ls: Column, i: Column) -> Column:
        keep = F.size(ls) - F.when(F.element_at(ls, -1) == "", 1).otherwise(0)
        return F.transform(
            F.slice(ls, F.lit(1), keep),
            lambda line: F.struct((i + 1).alias("page"), line.alias("line")),
        )

    flat = F.flatten(F.transform(page_lines, page_rows))
    docs = sheets.select(*DOC_COLUMNS, flat.alias("_lines"))
    items = F.col("_lines")
    if with_next:
        items = F.transform(
            F.col("_lines"),
            lambda x, j: F.struct(
                x["page"].alias("page"), x["line"].alias("line"),
                F.get(F.col("_lines"), j + 1)["line"].alias("next_line"),
            ),
        )
    lines = docs.select(*DOC_COLUMNS, F.posexplode(items).alias("_pos", "_l"))
    return lines.select(
        *DOC_COLUMNS,
        F.col("_l.page").cast("int").alias("page"),
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.col("_l.line").alias("line"),
        *([F.col("_l.next_line").alias("next_line")] if with_next else []),
    )


def _lines(sheets: DataFrame, kinds: list[str], stop: str | None = None, with_next: bool = False) -> DataFrame:
    return sheet_lines(sheets.where(F.col("kind").isin(kinds)), stop, with_next)


def _g(pattern: str, i: int, col: str = "line") -> Column:
    return nonempty(F.regexp_extract(F.col(col), pattern, i))


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _dec(c: Column, p: int, s: int) -> Column:
    return c.try_cast(f"decimal({p},{s})")


# --- bands -------------------------------------------------------------------


def _with_ends(texts: Column) -> Column:
    """Consecutive pieces of a line as ``struct(end, text)``: ``end`` is the
    number of characters up to and including the piece."""
    return F.aggregate(
        texts,
        F.expr("cast(array() as array<struct<end: int, text: string>>)"),
        lambda done, t: F.array_append(
            done,
            F.named_struct(
                F.lit("end"), F.coalesce(F.get(done, F.size(done) - 1)["end"], F.lit(0)) + F.length(t), F.lit("text"), t
            ),
        ),
    )


def band_lines(sheets: DataFrame, kinds: list[str], title: str, label: str, heading: str, band: str, cell: str) -> DataFrame:
    """Data lines of side-by-side blocks with the context that lays them out.

    A block runs from a line that starts with ``title`` to the next one or the
    end of the page.  The matches of ``label`` in the title line name its
    bands; those of ``band`` in the line that starts with ``heading`` are as
    wide as the bands.  Each non-blank line below comes with its ``page``,
    ``block`` and ``row`` (all from 1), ``_labels``, ``_ends`` (where each
    band ends) and ``_cells``: the matches of ``cell``, each with the text
    before it, as ``struct(end, text)``.
    """
    text = F.coalesce("text", F.lit(""))
    pages = sheets.where(F.col("kind").isin(kinds)).select(
        *DOC_COLUMNS, F.posexplode(F.split(text, FF, -1)).alias("page", "_page")
    )
    blocks = pages.select(
        *DOC_COLUMNS, "page", F.posexplode(F.split("_page", rf"(?md)(?=^\h*{title})", -1)).alias("block", "_block")
    ).where(F.col("_block").rlike(rf"^\h*{title}"))
    heading_line = F.regexp_extract("_block", rf"(?md)^\h*{heading}.*$", 0)
    below = F.regexp_extract("_block", rf"(?mds)^\h*{heading}[^\n]*\n(.*)", 1)
    lines = blocks.select(
        *DOC_COLUMNS, "page", "block",
        F.regexp_extract_all(F.substring_index("_block", "\n", 1), F.lit(label), 1).alias("_labels"),
        _with_ends(F.regexp_extract_all(F.concat(heading_line, F.lit(" ")), F.lit(band), 0))["end"].alias("_ends"),
        F.posexplode(F.split(below, "\n", -1)).alias("row", "line"),
    )
    return lines.where(F.trim("line") != "").select(
        *DOC_COLUMNS,
        *((F.col(c) + 1).cast("int").alias(c) for c in ("page", "block", "row")),
        "line", "_labels", "_ends",
        _with_ends(F.regexp_extract_all("line", F.lit(f".*?(?:{cell})"), 0)).alias("_cells"),
    )


def _band_of(offset: Column) -> Column:
    """The band (from 0) that holds a 0-based offset; the last one is open.
    The offset is handed to the fold, so it is worked out once."""
    return F.aggregate(
        F.slice("_ends", F.lit(1), F.greatest(F.size("_ends") - 1, F.lit(0))),
        F.named_struct(F.lit("at"), offset, F.lit("band"), F.lit(0)),
        lambda seen, end: F.named_struct(
            F.lit("at"), seen["at"], F.lit("band"), seen["band"] + F.when(end <= seen["at"], 1).otherwise(0)
        ),
        lambda seen: seen["band"],
    )


def sheet_bands(lines: DataFrame) -> DataFrame:
    """One row per data line and band of :func:`band_lines`: ``band`` (from
    0), ``label`` and ``cell``, the text of the band's cells.

    A cell belongs to the band in which its text starts, so a wide time that
    pushes the rest of its line to the right is neither cut nor moved.
    """
    banded = F.transform(
        "_cells", lambda c: F.struct(_band_of(c["end"] - F.length(F.ltrim(c["text"]))).alias("band"), c["text"].alias("text"))
    )
    placed = lines.withColumn("_banded", banded)
    exploded = placed.select(*DOC_COLUMNS, "page", "block", "row", "_banded", F.posexplode("_labels").alias("band", "label"))
    own = F.filter("_banded", lambda c: c["band"] == F.col("band"))
    return exploded.select(
        *DOC_COLUMNS, "page", "block", "row", F.col("band").cast("int").alias("band"), "label",
        F.trim(F.array_join(own["text"], "")).alias("cell"),
    )


# --- lap-time sheets ---------------------------------------------------------

CAR_TITLE = rf"{NUM} {DRIVER}"
TITLE_RE = rf"^\s*{CAR_TITLE}"
TITLE_CAR_RE = rf"({NUM}) ({DRIVER})"
# A time has a colon or a dot; a bare number is the next cell's lap.
LAP_CELL_RE = rf"(?<![\d:.])(\d{{1,3}})(?:\s+(P))?\s+(?=\d+[:.])({TIME_TOKEN})(?![\d:.])"
LAP_LAYOUT = {
    "title": CAR_TITLE,
    "label": TITLE_CAR_RE,
    "heading": r"(?:LAP|NO)\h+TIME\b",
    # A band is two LAP/NO TIME pairs; the cut falls one character after the second TIME.
    "band": r".*?TIME.*?TIME.",
    "cell": LAP_CELL_RE,
}


def extract_lap_times(sheets: DataFrame) -> DataFrame:
    """Lap rows of every lap-time sheet: ``sheet_id, race_id, session, no,
    lap, pit, time_ms, time_of_day``.

    Each band belongs to one car of the title line and holds up to two
    ``lap [P] time`` cells per line.  A cell belongs to the band in which its
    lap number starts, so a wide (hour-long) time that pushes the rest of
    the line to the right does not move cells across bands.  A time with a
    fraction is a duration (``time_ms``); one without is a clock
    (``time_of_day``, as printed).
    """
    lines = band_lines(sheets, LAP_SHEET_KINDS, **LAP_LAYOUT)
    cells = lines.select("sheet_id", "race_id", "session", "_labels", "_ends", F.explode("_cells").alias("c"))
    cell = partial(F.regexp_extract, "c.text", LAP_CELL_RE + "$")
    read = cells.select(
        "sheet_id", "race_id", "session",
        F.get("_labels", _band_of(F.col("c.end") - F.length(cell(0)))).alias("no"),
        cell(1).alias("lap"), cell(2).alias("pit"), cell(3).alias("time"),
    )
    ms = duration_ms(F.col("time"))
    return read.select(
        "sheet_id", "race_id", "session",
        _int(F.col("no")).alias("no"),
        _int(F.col("lap")).alias("lap"),
        (F.col("pit") == "P").alias("pit"),
        ms.alias("time_ms"),
        F.when(ms.isNull() & is_clock(F.col("time")), F.col("time")).alias("time_of_day"),
    ).where(F.col("no").isNotNull() & (F.col("time_ms").isNotNull() | F.col("time_of_day").isNotNull()))


def extract_drivers(sheets: DataFrame) -> DataFrame:
    """Session rosters from the title lines of every lap-time sheet:
    ``race_id, session, no, name``.  A title repeated on a later page gives
    the car once."""
    lines = _lines(sheets, LAP_SHEET_KINDS)
    titles = lines.where(F.col("line").rlike(TITLE_RE))
    pairs = titles.select(
        "sheet_id", "race_id", "session",
        F.explode(
            F.arrays_zip(
                F.regexp_extract_all("line", F.lit(TITLE_CAR_RE), 1).alias("no"),
                F.regexp_extract_all("line", F.lit(TITLE_CAR_RE), 2).alias("name"),
            )
        ).alias("p"),
    )
    return (
        pairs.select("sheet_id", "race_id", "session", _int(F.col("p.no")).alias("no"), F.col("p.name").alias("name"))
        .groupBy("race_id", "session", "no")
        .agg(F.min("name").alias("name"), F.min("sheet_id").alias("sheet_id"))
        .select("sheet_id", "race_id", "session", "no", "name")
    )


# --- history chart -----------------------------------------------------------

# A history cell is three right-aligned fields: car (2 characters), gap
# (7: empty, PIT, "k LAP(S)" or seconds) and lap time (10).  A gap of 100 s or
# more fills its field and touches the car number; an hour-long lap time
# (h:mm:ss.fff) overflows its field, touches the gap and pushes the rest of
# the line one column right.  Cells are therefore anchored on their lap time:
# the nine characters before the time field are the car and the gap.  A sheet
# printed with other field widths is read token by token instead, from the
# band start to the lap time.
HISTORY_TIME_RE = r"\d:\d\d:\d\d\.\d{3}|\d{1,2}:\d\d\.\d{3}"
CAR_WIDTH, GAP_WIDTH, TIME_WIDTH = 2, 7, 10
HISTORY_GAP_RE = r"^(?:PIT|\d+ LAPS?|\d+\.\d{3})?$"
HISTORY_HEAD_RE = r"^(\d{1,2})(?:\s+(PIT|\d+ LAPS?|\d+\.\d{3}))?$"
HISTORY_FUSED_HEAD_RE = r"^(\d{1,2})(\d{3}\.\d{3})$"
HISTORY_LAYOUT = {
    "title": r"LAP\h+\d+",
    "label": r"LAP\s+(\d+)",
    "heading": r"NO\h+GAP\h+TIME",
    # Each band starts at its NO heading; the first also takes any leading spaces.
    "band": r"(?:^\s*)?NO\b.*?(?=\bNO\b|$)",
    "cell": HISTORY_TIME_RE,
}


def extract_history(sheets: DataFrame) -> DataFrame:
    """Lap rows of every race history chart: ``sheet_id, race_id, session,
    no, lap, pit, time_ms``.  The printed gap is read and discarded, except
    that a ``PIT`` gap marks a pit lap.  A cell belongs to the band (lap) in
    which its car field starts."""
    lines = band_lines(sheets, ["race-history"], **HISTORY_LAYOUT)
    cells = lines.select("sheet_id", "race_id", "session", "line", "_labels", "_ends", F.explode("_cells").alias("c"))
    time = F.regexp_extract("c.text", f"(?:{HISTORY_TIME_RE})$", 0)
    times = cells.select(
        "sheet_id", "race_id", "session", "line", "_labels", "_ends",
        F.struct(time.alias("text"), (F.col("c.end") - F.length(time)).alias("start")).alias("t"),
    )
    # Fixed-width reading.
    time_len = F.length("t.text")
    field_start = F.col("t.start") + time_len - F.greatest(time_len, F.lit(TIME_WIDTH))
    car_start = field_start - (CAR_WIDTH + GAP_WIDTH)
    car_field = F.col("line").substr(car_start + 1, F.lit(CAR_WIDTH))
    gap_field = F.trim(F.col("line").substr(car_start + 1 + CAR_WIDTH, F.lit(GAP_WIDTH)))
    fixed = (car_start >= 0) & car_field.rlike(r"^[ \d]\d$") & gap_field.rlike(HISTORY_GAP_RE)
    # Token reading: from the band start to the lap time.
    time_band = _band_of(F.col("t.start"))
    band_start = F.coalesce(F.get("_ends", time_band - 1), F.lit(0))
    seg = F.trim(F.col("line").substr(band_start + 1, F.col("t.start") - band_start))
    spaced, fused = seg.rlike(HISTORY_HEAD_RE), seg.rlike(HISTORY_FUSED_HEAD_RE)
    car = (
        F.when(fixed, F.trim(car_field))
        .when(spaced, F.regexp_extract(seg, HISTORY_HEAD_RE, 1))
        .when(fused, F.regexp_extract(seg, HISTORY_FUSED_HEAD_RE, 1))
    )
    gap = F.when(fixed, gap_field).when(spaced, F.regexp_extract(seg, HISTORY_HEAD_RE, 2))
    band = F.when(fixed, _band_of(car_start)).otherwise(time_band)
    return times.where(fixed | spaced | fused).select(
        "sheet_id", "race_id", "session",
        _int(car).alias("no"),
        _int(F.get(F.col("_labels"), band)).alias("lap"),
        F.coalesce(gap == "PIT", F.lit(False)).alias("pit"),
        duration_ms(F.col("t.text")).alias("time_ms"),
    ).where(F.col("no").isNotNull() & F.col("lap").isNotNull())


# --- lap chart -----------------------------------------------------------------

LAP_CHART_RE = r"^\s*LAP\s+(\d+)\s+(.*)$"


def extract_lap_chart(sheets: DataFrame) -> DataFrame:
    """Running positions of every race lap chart: ``sheet_id, race_id, no,
    lap, pos``.  After ``LAP n`` the car numbers are in running order; a
    trailing ``Page x of y`` is not a car and the GRID line gives nothing."""
    lines = _lines(sheets, ["race-lap-chart"]).where(F.col("line").rlike(LAP_CHART_RE))
    rest = F.regexp_replace(F.regexp_extract("line", LAP_CHART_RE, 2), r"\s*Page\s+\d+\s+of\s+\d+\s*$", "")
    cars = F.filter(F.split(F.trim(rest), r"\s+"), lambda x: x.rlike(r"^\d{1,2}$"))
    return lines.select(
        "sheet_id", "race_id", "session",
        F.regexp_extract("line", LAP_CHART_RE, 1).try_cast("int").alias("lap"),
        F.posexplode(cars).alias("_i", "_no"),
    ).select(
        "sheet_id", "race_id", "session", F.col("_no").cast("int").alias("no"), "lap", (F.col("_i") + 1).cast("int").alias("pos")
    )


# --- starting grid -------------------------------------------------------------

GRID_LEFT_RE = rf"^\s*({NUM})\s+({NUM})\s+({DRIVER})(?:\s*[*/]+)?(?:\s+({LAP_TIME}))?\s*$"
GRID_RIGHT_RE = rf"^\s*({NUM})\s+({DRIVER})(?:\s*[*/]+)?(?:\s+({LAP_TIME}))?\s+({NUM})\s*$"


def extract_grid(sheets: DataFrame) -> DataFrame:
    """Provisional starting grid rows: ``sheet_id, race_id, pos, no, driver,
    entrant, time_ms``.  The staggered layout prints ``pos no driver [time]``
    on one side and ``no driver [time] pos`` on the other; the entrant is on
    the next line."""
    lines = _lines(sheets, ["race-grid"], with_next=True)
    left = F.col("line").rlike(GRID_LEFT_RE)
    right = F.col("line").rlike(GRID_RIGHT_RE)

    def pick(i_left: int, i_right: int) -> Column:
        return F.when(left, _g(GRID_LEFT_RE, i_left)).otherwise(_g(GRID_RIGHT_RE, i_right))

    return lines.where(left | right).select(
        "sheet_id", "race_id", "session",
        _int(pick(1, 4)).alias("pos"),
        _int(pick(2, 1)).alias("no"),
        F.trim(pick(3, 2)).alias("driver"),
        F.trim(F.col("next_line")).alias("entrant"),
        duration_ms(pick(4, 3)).alias("time_ms"),
    )


# --- classifications -----------------------------------------------------------

PRACTICE_RE = (
    rf"^\s*({NUM})\s+({NUM})\s+({DRIVER})\s*({NAT})\s+(.+?)\s+"
    rf"(?:({LAP_TIME})\s+({LAPS})(?:\s+({SECONDS}))?\s+({KPH})\s+({CLOCK})|({LAPS}))\s*$"
)


def extract_practice_results(sheets: DataFrame) -> DataFrame:
    """Practice classification rows: ``sheet_id, race_id, session, pos, no,
    driver, nat, entrant, time_ms, laps, gap_ms, kph, time_of_day``."""
    kinds = ["session1-classification", "session2-classification", "session3-classification"]
    lines = _lines(sheets, kinds).where(F.col("line").rlike(PRACTICE_RE))
    g = partial(_g, PRACTICE_RE)
    return lines.select(
        "sheet_id", "race_id", "session",
        _int(g(1)).alias("pos"), _int(g(2)).alias("no"), g(3).alias("driver"), g(4).alias("nat"),
        F.trim(g(5)).alias("entrant"), duration_ms(g(6)).alias("time_ms"),
        _int(F.coalesce(g(7), g(11))).alias("laps"), seconds_ms(g(8)).alias("gap_ms"),
        _dec(g(9), 6, 3).alias("kph"), g(10).alias("time_of_day"),
    )


FASTEST_RE = (
    rf"^\s*({NUM})\s+({NUM})\s+({DRIVER})\s*({NAT})\s+(.+?)\s+({LAP_TIME})\s+({LAPS})"
    rf"(?:\s+({SECONDS}))?\s+({KPH})\s+({CLOCK})\s*$"
)


def extract_fastest_laps(sheets: DataFrame) -> DataFrame:
    """Race fastest-lap rows: ``sheet_id, race_id, pos, no, driver, nat,
    entrant, time_ms, on_lap, gap_ms, kph, time_of_day``."""
    lines = _lines(sheets, ["race-laps"]).where(F.col("line").rlike(FASTEST_RE))
    g = partial(_g, FASTEST_RE)
    return lines.select(
        "sheet_id", "race_id", "session",
        _int(g(1)).alias("pos"), _int(g(2)).alias("no"), g(3).alias("driver"), g(4).alias("nat"),
        F.trim(g(5)).alias("entrant"), duration_ms(g(6)).alias("time_ms"), _int(g(7)).alias("on_lap"),
        seconds_ms(g(8)).alias("gap_ms"), _dec(g(9), 6, 3).alias("kph"), g(10).alias("time_of_day"),
    )


Q_TIME = rf"{LAP_TIME}|DNF|DNS"
QUALIFYING_RE = (
    rf"^\s*(?:({NUM})\s+)?({NUM})\s+({DRIVER})\s*(.+?)\s+({Q_TIME})\s+({LAPS})"
    rf"(?:\s+(\d{{2,3}}\.\d{{3}}))?(?:\s+({CLOCK}))?"
    rf"(?:\s+({Q_TIME})\s+({LAPS})(?:\s+({CLOCK}))?)?"
    rf"(?:\s+({Q_TIME})\s+({LAPS})(?:\s+({CLOCK}))?)?\s*$"
)
QUALIFYING_STOP = r"POLE POSITION LAP|FASTEST LAP"


def extract_qualifying_results(sheets: DataFrame) -> DataFrame:
    """Qualifying classification, one row per car with its Q1, Q2 and Q3
    time (or ``DNF``/``DNS`` status), laps and clock time."""
    lines = _lines(sheets, ["qualifying-classification"], stop=QUALIFYING_STOP)
    lines = lines.where(F.col("line").rlike(QUALIFYING_RE))
    g = partial(_g, QUALIFYING_RE)
    parts = []
    for n, (ti, li, ci) in enumerate([(5, 6, 8), (9, 10, 11), (12, 13, 14)], start=1):
        t = g(ti)
        parts += [
            duration_ms(t).alias(f"q{n}_time_ms"),
            F.when(t.isin("DNF", "DNS"), t).alias(f"q{n}_status"),
            _int(g(li)).alias(f"q{n}_laps"),
            g(ci).alias(f"q{n}_tod"),
        ]
    return lines.select(
        "sheet_id", "race_id", "session", _int(g(1)).alias("pos"), _int(g(2)).alias("no"),
        _dec(g(7), 6, 3).alias("percent"), *parts,
    )


RACE_RE = (
    rf"^\s*(?:({NUM}|DQ)\s+)?({NUM})\s+({DRIVER})(?:\s+\*)?\s*({NAT})\s+(.+?)\s+({LAPS})"
    rf"(?:\s+({RACE_TIME})(?:\s+({SECONDS}|\d+ LAPS?|DNF))?\s+({KPH})(?:\s+({LAP_TIME})\s+({LAPS}))?"
    rf"|(?:\s+(DNS|DNF))?)\s*$"
)
RACE_STOP = r"FASTEST LAP"


def extract_race_results(sheets: DataFrame) -> DataFrame:
    """Race classification rows with position or status, time, gap, speed
    and best lap.  ``status`` is ``DQ`` when the row starts with DQ (it wins
    over DNF), else ``DNF``/``DNS`` when printed."""
    lines = _lines(sheets, ["race-classification"], stop=RACE_STOP)
    lines = lines.where(F.col("line").rlike(RACE_RE))
    g = partial(_g, RACE_RE)
    head, gap, tail = g(1), g(8), g(12)
    status = (
        F.when(head == "DQ", F.lit("DQ"))
        .when(gap == "DNF", F.lit("DNF"))
        .when(tail.isNotNull(), tail)
    )
    return lines.select(
        "sheet_id", "race_id", "session",
        _int(F.when(head != "DQ", head)).alias("pos"), status.alias("status"),
        _int(g(2)).alias("no"), g(3).alias("driver"), g(4).alias("nat"), F.trim(g(5)).alias("entrant"),
        _int(g(6)).alias("laps"), duration_ms(g(7)).alias("total_ms"), seconds_ms(gap).alias("gap_ms"),
        _int(F.regexp_extract(F.coalesce(gap, F.lit("")), r"^(\d+) LAPS?$", 1)).alias("gap_laps"),
        _dec(g(9), 6, 3).alias("kph"), duration_ms(g(10)).alias("best_ms"), _int(g(11)).alias("on_lap"),
    )


# --- one-line layouts ----------------------------------------------------------

PIT_RE = (
    rf"^\s*({NUM})\s+({DRIVER})\s*(.+?)\s+({LAPS})\s+({CLOCK})\s+({NUM})\s+({SHORT_TIME})\s+({SHORT_TIME})\s*$"
)


def extract_pit_stops(sheets: DataFrame) -> DataFrame:
    """Pit stop summary rows, one per stop, with stop and cumulative
    durations in milliseconds."""
    lines = _lines(sheets, ["race-summary"]).where(F.col("line").rlike(PIT_RE))
    g = partial(_g, PIT_RE)
    return lines.select(
        "sheet_id", "race_id", "session", _int(g(1)).alias("no"), g(2).alias("driver"), F.trim(g(3)).alias("entrant"),
        _int(g(4)).alias("lap"), g(5).alias("time_of_day"), _int(g(6)).alias("stop"),
        duration_ms(g(7)).alias("duration_ms"), duration_ms(g(8)).alias("total_ms"),
    )


TRAP_RE = rf"^\s*({NUM})\s+({NUM})\s+({DRIVER})\s+({KPH})\s+({CLOCK})\s*$"


def extract_speed_traps(sheets: DataFrame) -> DataFrame:
    """Speed-trap rows of qualifying and the race: ``pos, no, driver, kph,
    time_of_day`` per session."""
    lines = _lines(sheets, ["qualifying-trap", "race-trap"]).where(F.col("line").rlike(TRAP_RE))
    g = partial(_g, TRAP_RE)
    return lines.select(
        "sheet_id", "race_id", "session", _int(g(1)).alias("pos"), _int(g(2)).alias("no"),
        F.trim(g(3)).alias("driver"), _dec(g(4), 4, 1).alias("kph"), g(5).alias("time_of_day"),
    )


LEADING_POS_RE = rf"^\s*({NUM})\s"


def _unpivot_groups(lines: DataFrame, group_re: str, ordinal: str, value: Column) -> DataFrame:
    ranked = lines.where(F.col("line").rlike(LEADING_POS_RE))
    zipped = F.arrays_zip(
        F.regexp_extract_all("line", F.lit(group_re), 1).alias("no"),
        F.regexp_extract_all("line", F.lit(group_re), 2).alias("driver"),
        F.regexp_extract_all("line", F.lit(group_re), 3).alias("value"),
    )
    return ranked.select(
        "sheet_id", "race_id", "session",
        F.regexp_extract("line", LEADING_POS_RE, 1).cast("int").alias("pos"),
        F.posexplode(zipped).alias("_i", "g"),
    ).select(
        "sheet_id", "race_id", "session", (F.col("_i") + 1).cast("int").alias(ordinal), "pos",
        _int(F.col("g.no")).alias("no"), F.trim(F.col("g.driver")).alias("driver"), value,
    )


MAX_SPEED_GROUP_RE = rf"({NUM})\s+({DRIVER})\s+({KPH})(?![\d.])"


def extract_max_speeds(sheets: DataFrame) -> DataFrame:
    """Maximum speeds unpivoted to one row per trap, position and car.
    ``speedtrap`` is the group's ordinal among the groups found on the line,
    so a blank cell shifts later groups left."""
    lines = _lines(sheets, ["qualifying-speeds", "race-speeds"])
    return _unpivot_groups(lines, MAX_SPEED_GROUP_RE, "speedtrap", _dec(F.col("g.value"), 4, 1).alias("kph"))


SECTOR_GROUP_RE = rf"({NUM})\s+({DRIVER})\s+(\d{{1,2}}\.\d{{3}})(?![\d.])"


def extract_best_sectors(sheets: DataFrame) -> DataFrame:
    """Best sector times unpivoted to one row per sector, position and car,
    times in milliseconds.  ``sector`` is the group's ordinal on the line."""
    lines = _lines(sheets, ["qualifying-sectors", "race-sectors"])
    return _unpivot_groups(lines, SECTOR_GROUP_RE, "sector", duration_ms(F.col("g.value")).alias("time_ms"))


def all_sheet_bands(sheets: DataFrame) -> DataFrame:
    """The side-by-side blocks of every current sheet that has them:
    ``sheet_id, race_id, kind, page, block, row, band, label, cell``.  Cells
    of lap-time sheets and history charts are labelled with the car or lap
    number above them, ``row`` counting the lines of a block; maximum-speed
    and best-sector lines are cut into their groups (labels: trap or sector
    ordinal), ``row`` counting the lines of the document."""
    laps = sheet_bands(band_lines(sheets, LAP_SHEET_KINDS, **LAP_LAYOUT))
    history = sheet_bands(band_lines(sheets, ["race-history"], **HISTORY_LAYOUT))
    groups = []
    for kinds, group_re in [(["qualifying-speeds", "race-speeds"], MAX_SPEED_GROUP_RE),
                            (["qualifying-sectors", "race-sectors"], SECTOR_GROUP_RE)]:
        g = _lines(sheets, kinds).where(F.col("line").rlike(LEADING_POS_RE))
        groups.append(
            g.select(
                "sheet_id", "race_id", "kind", "page", F.lit(1).alias("block"), F.col("line_no").alias("row"),
                F.posexplode(F.regexp_extract_all("line", F.lit(group_re), 0)).alias("band", "cell"),
            ).select(
                "sheet_id", "race_id", "kind", "page", "block", "row", F.col("band").cast("int").alias("band"),
                (F.col("band") + 1).cast("string").alias("label"), "cell",
            )
        )
    cols = ["sheet_id", "race_id", "kind", "page", "block", "row", "band", "label", "cell"]
    out = laps.select(*cols).unionByName(history.select(*cols))
    for g in groups:
        out = out.unionByName(g.select(*cols))
    return out
