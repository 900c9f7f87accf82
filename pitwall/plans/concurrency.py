"""Running independent per-table Spark jobs side by side.

A job that writes several tables (an import, an export set, a cascade) is a
handful of independent Spark jobs.  Submitting them from a few driver
threads lets their stages share the cluster instead of running one table
after another; each thread only submits work, the data never passes
through it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")
R = TypeVar("R")

# Table jobs in flight at once.
TABLE_JOBS = 4


def per_table(fn: Callable[[T], R], items: Iterable[T], workers: int = TABLE_JOBS) -> list[R]:
    """``[fn(x) for x in items]``, run from ``workers`` threads, in order."""
    with ThreadPoolExecutor(workers) as pool:
        return list(pool.map(fn, items))
