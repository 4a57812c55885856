"""Every query with reference SQL returns the same rows as DuckDB.

Runs on the sf0.01 tables and on the small "odd" copy, which adds NULLs,
repeated rows and repeated keys.
"""

import os

import pytest

from reviewdesk import sqlref
from reviewdesk.plans import jobs

from helpers import duck, rows_of, same_bag, sql_rows

NAMES = sqlref.available()
# Queries whose result is legitimately empty on the sf0.01 tables.
EMPTY_AT_SF001 = {"cross_attempt_feedback"}
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duck(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, connections, name, folder, scratch):
    job = getattr(jobs, name)
    kwargs = {"output": scratch + "/out"} if "output" in job.__code__.co_varnames else {}
    df = job(spark, os.path.join(data_root, folder), **kwargs)
    got = rows_of(df)
    expected = sql_rows(connections[folder], sqlref.reference_sql(name), df.columns)
    assert len(got) == len(expected)
    assert same_bag(got, expected)
    if folder == "sf0.01" and name not in EMPTY_AT_SF001:
        assert len(got) > 0
