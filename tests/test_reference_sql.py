"""Jobs whose result SQL can state, checked against DuckDB on regular and dirty tables."""

import pytest

from tests.helpers import assert_same_rows, run_sql, spark_rows
from tripgraph import jobs
from tripgraph.reference_sql import REFERENCE_SQL

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = run_sql(data_dir, REFERENCE_SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows(spark_rows(df), expected)
