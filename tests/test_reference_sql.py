"""Every job with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from expected_tables import assert_same_rows, data_dir, duck
from retailstar.plans import jobs
from retailstar.plans.reference_sql import REFERENCE_SQL

ORDERED = {"sales_over_time", "profit_over_time", "top_products"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, folder):
    tables = data_dir(folder)
    result = getattr(jobs, name)(spark, tables)
    expected = duck(tables).execute(REFERENCE_SQL[name]).fetchall()
    assert_same_rows(result, expected, ordered=name in ORDERED)
