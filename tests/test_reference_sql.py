"""Each job with reference SQL returns exactly the rows the SQL states.

Checked on the regular tables and on the small tables with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from platewise.plans import jobs
from platewise.plans.reference_sql import oracle_queries
from tests.conftest import assert_same_rows

CASES = sorted(oracle_queries())


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    assert_same_rows(df, oracle_queries()[name], small_dir)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables")
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, oracle_queries()[name], folder)
