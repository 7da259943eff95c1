"""Every job with reference SQL returns exactly the rows DuckDB computes from it."""

from __future__ import annotations

import pytest

from tests.helpers import duck, normalise, rows_of
from tidemark import jobs
from tidemark.sql import available, reference_sql

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections(data_dir):
    return {f: duck(f"{data_dir}/{f}") for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_dir, connections, folder, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/{folder}")
    result = connections[folder].execute(reference_sql(name))
    assert df.columns == [d[0] for d in result.description]
    assert rows_of(df) == normalise(result.fetchall())
