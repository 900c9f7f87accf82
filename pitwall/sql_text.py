"""Plain-SQL statements of what several jobs compute.

Next to some operator modules lies ``<job>.sql``: the same result written as
one standard SQL query over the stored tables registered as views under their
own names.  It documents the semantics in a second form and serves as an
independent check of the DataFrame code in the tests.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Every ``<job>.sql`` in the package, by job name."""
    return {p.stem: p for p in sorted(_PACKAGE.rglob("*.sql"))}


def sql_for(name: str) -> str:
    """The SQL text of one job; a job without one is an error."""
    files = sql_files()
    if name not in files:
        raise KeyError(f"no SQL statement for {name!r}")
    return files[name].read_text()
