"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from encore import jobs
from encore.plans import reference_sql
from tests.compare import diff, duck

NAMES = sorted(reference_sql.all_queries())
# Streaming results are checked in test_streaming.py; their SQL states the batch answer.
STREAMING = {"streaming_cancellation_alerts", "daily_change_activity", "live_sales_summary"}


@pytest.fixture(scope="module")
def connections():
    from tests.conftest import data_root
    root = data_root()
    folders = [sf for sf in ("sf0.001", "sf0.01", "odd") if os.path.isdir(os.path.join(root, sf))]
    return {sf: (os.path.join(root, sf), duck(os.path.join(root, sf))) for sf in folders}


@pytest.mark.parametrize("name", [n for n in NAMES if n not in STREAMING])
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, connections, name, sf):
    """``odd`` is the small copy with NULL keys, repeated rows and repeated keys."""
    if sf not in connections:
        pytest.skip(f"no {sf} folder")
    path, con = connections[sf]
    result = getattr(jobs, name)(spark, path)
    ok, message = diff(result, con, reference_sql.query_sql(name))
    assert ok, message


def test_every_sql_file_names_a_job():
    for name in NAMES:
        if name in STREAMING:
            continue
        assert hasattr(jobs, name), name
