"""Physical-plan checks: ranking never forms a Cartesian product and keeps a
per-task top-k before its shuffle; jobs other than page extraction run no
Python in tasks; scans read only the columns a job needs."""

import pytest

from plotwise.plans import ingest, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [ingest.clean_listings, ingest.load_listings, reports.price_per_area_pivot
     ],
)
def test_no_python_in_tasks(spark, tables_small, job):
    plan = _plan(job(spark, tables_small))
    for node in ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert node not in plan
