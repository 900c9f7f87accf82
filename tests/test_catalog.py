"""The sheet catalog and the session groups."""

import pytest

from pitwall.catalog import KIND_TABLE, LAP_SHEET_KINDS, SHEET_KINDS, catalog_df, sessions_of
from pitwall.schemas import TYPED_TABLES


def test_catalog_shape(spark):
    assert len(SHEET_KINDS) == 21 and catalog_df(spark).count() == 21
    assert len({k for k, *_ in SHEET_KINDS}) == 21
    assert set(KIND_TABLE.values()) | {"drivers"} == set(TYPED_TABLES)
    assert sorted(LAP_SHEET_KINDS) == ["qualifying-times", "race-analysis", "session1-times", "session2-times", "session3-times"]
    assert dict((k, s) for k, s, *_ in SHEET_KINDS)["race-grid"] == "r"


def test_session_groups():
    assert sessions_of("sat") == ["p3", "q"]
    assert sessions_of("FRI") == ["p1", "p2"]
    assert sessions_of("race") == sessions_of("sun") == ["r"]
    assert sessions_of("p") == ["p1", "p2", "p3"]
    with pytest.raises(ValueError):
        sessions_of("mon")
