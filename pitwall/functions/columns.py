"""Column expressions shared by the jobs: durations, ids, times and URLs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A duration as printed on a sheet: [[h:]m]m:ss.fff, or ss.fff; the fraction
# has 1-3 digits.  A token without a fraction is a clock time, not a duration.
DURATION_RE = r"^(?:(?:(\d{1,3}):)?(\d{1,2}):)?(\d{1,2})\.(\d{1,3})$"
# A clock time of day: h:mm:ss or hh:mm:ss.
CLOCK_RE = r"^\d{1,2}:\d\d:\d\d$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_ms(c: Column | str) -> Column:
    """Parse ``[[h:]m]m:ss.fff`` / ``ss.fff`` text to whole milliseconds.

    Hours and minutes are optional, a short fraction is padded on the right
    (``59.5`` is 59,500 ms), and a token without a fraction (a clock time) or any
    other text gives NULL.  One pattern test validates the token; the fields
    are then cut with ``split``, which is cheaper than one regex per field.
    """
    t = F.trim(_col(c))
    parts = F.split(t, ":")
    n = F.size(parts)
    secs = F.split(F.element_at(parts, -1), r"\.")

    def field(back: int) -> Column:
        return F.when(n >= back, F.try_element_at(parts, F.lit(-back))).otherwise(F.lit("0")).cast("long")

    whole = F.element_at(secs, 1).cast("long")
    frac = F.rpad(F.element_at(secs, 2), 3, "0").cast("long")
    ms = ((field(3) * 60 + field(2)) * 60 + whole) * 1000 + frac
    return F.when(t.rlike(DURATION_RE), ms)


def is_clock(c: Column | str) -> Column:
    """True for an ``h:mm:ss`` clock time (no fraction)."""
    return F.trim(_col(c)).rlike(CLOCK_RE)


def format_duration(ms: Column | str) -> Column:
    """Milliseconds as ``hh:mm:ss.fff``; hours have at least two digits and
    never wrap at 24.  NULL stays NULL."""
    m = _col(ms).cast("long")
    text = F.format_string(
        "%02d:%02d:%02d.%03d",
        F.floor(m / 3600000).cast("long"),
        F.pmod(F.floor(m / 60000), F.lit(60)).cast("long"),
        F.pmod(F.floor(m / 1000), F.lit(60)).cast("long"),
        F.pmod(m, F.lit(1000)).cast("long"),
    )
    return F.when(m.isNotNull(), text)


def round_half_up_div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded half up to a whole number, in exact integer
    arithmetic (for non-negative ``num`` and positive ``den``); NULL when
    ``den`` is NULL or 0."""
    n, d = _col(num).cast("long"), _col(den).cast("long")
    top = n * 2 + d
    exact = ((top - F.pmod(top, d * 2)) / (d * 2)).cast("long")
    return F.when(d > 0, exact)


def make_race_id(code: Column | str, season: Column | str) -> Column:
    """``<code>-<season>``, the race key."""
    return F.concat_ws("-", F.lower(_col(code)), _col(season).cast("string"))


def race_code(race_id: Column | str) -> Column:
    """Venue code: characters 1-3 of the race key."""
    return F.substring(_col(race_id), 1, 3)


def race_season(race_id: Column | str) -> Column:
    """Season text: characters 5-8 of the race key."""
    return F.substring(_col(race_id), 5, 4)


def surname(driver: Column | str) -> Column:
    """The driver's name without its initial, dot and space."""
    return F.substr(_col(driver), F.lit(4))


def local_start(date: Column | str, gmt: Column | str, tz: str) -> Column:
    """The GMT start ``hh:mm`` of a race day shown as ``HH:mm`` in the viewer's
    zone ``tz``; ``TBA`` when the start is empty or not a valid ``hh:mm``.
    The date itself is not shifted."""
    g = F.trim(_col(gmt))
    # Without a zone: the session's zone must not shift or skip an hour.
    ts = F.concat(F.date_format(_col(date), "yyyy-MM-dd"), F.lit("T"), g).try_cast("timestamp_ntz")
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)
    return F.when(g.rlike(r"^\d\d:\d\d$") & ts.isNotNull(), F.date_format(local, "HH:mm")).otherwise(
        F.lit("TBA")
    )


def event_slug(gp: Column | str) -> Column:
    """Lower-case, hyphenated event name as used in event-page URLs."""
    return F.regexp_replace(F.lower(F.trim(_col(gp))), r"\s+", "-")


def event_page_url(base_url: str, season: Column | str, gp: Column | str) -> Column:
    """``<base>/<season>/<slug>-grand-prix-event-documents``."""
    return F.concat(
        F.lit(base_url.rstrip("/") + "/"), _col(season).cast("string"), F.lit("/"), event_slug(gp),
        F.lit("-grand-prix-event-documents"),
    )


def doc_url(base_url: str, season: Column | str, rd: Column | str, code: Column | str, link: Column | str) -> Column:
    """``<base>/f1-<season>/f1-<season>-<rr>/<season>_<rr>_<CODE>_F1_<link>.pdf``."""
    s = _col(season).cast("string")
    rr = F.lpad(_col(rd).cast("string"), 2, "0")
    return F.concat(
        F.lit(base_url.rstrip("/") + "/f1-"), s, F.lit("/f1-"), s, F.lit("-"), rr, F.lit("/"),
        s, F.lit("_"), rr, F.lit("_"), F.upper(_col(code)), F.lit("_F1_"), _col(link), F.lit(".pdf"),
    )


def doc_path(season: Column | str, code: Column | str, kind: Column | str) -> Column:
    """Archive path of a sheet: ``<season>/<code>/<code>-<kind>.pdf``."""
    c = F.lower(_col(code))
    return F.concat(_col(season).cast("string"), F.lit("/"), c, F.lit("/"), c, F.lit("-"), _col(kind), F.lit(".pdf"))


SECONDS_RE = r"^(\d+)\.(\d{1,3})$"


def seconds_ms(c: Column | str) -> Column:
    """Parse a seconds value ``s.fff`` of any size (a gap such as
    ``101.250``) to whole milliseconds; other text gives NULL."""
    t = F.trim(_col(c))
    whole = F.regexp_extract(t, SECONDS_RE, 1)
    frac = F.rpad(F.regexp_extract(t, SECONDS_RE, 2), 3, "0")
    return F.when(t.rlike(SECONDS_RE), F.concat(whole, frac).try_cast("long"))


def nonempty(c: Column) -> Column:
    """NULL for an empty string (an optional regex group that did not match)."""
    return F.nullif(c, F.lit(""))
