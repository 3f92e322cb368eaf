"""Jobs whose result SQL can state, compared row for row with DuckDB over the same tables."""

import pytest

from compare import compare, duck
from newsflow.plans import jobs
from newsflow.plans.oracle import ORACLE_SQL


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    ok, msg = compare(getattr(jobs, name)(spark, root), duck(root), ORACLE_SQL[name])
    assert ok, msg
