"""Every job runs on the smallest tables, and read-only jobs return the same
columns when planned again (a stable schema)."""

import pytest

from pitwall import jobs

JOBS = sorted(n for n in dir(jobs) if n.endswith("_job") and callable(getattr(jobs, n)))
WRITERS = ("ingest", "rebuild", "replace", "export", "dump", "cascade", "dimensions", "unparsed", "stream")
READ_ONLY = {n for n in JOBS if not any(w in n for w in WRITERS)}


def test_every_query_has_a_job():
    assert len(JOBS) >= 67


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    assert df.count() >= 0
    if name in READ_ONLY:
        assert getattr(jobs, name)(spark, sf0001).columns == df.columns
