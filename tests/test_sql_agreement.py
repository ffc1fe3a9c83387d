"""Tests that each job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forecourt.cli import discover_jobs
from forecourt.plans import (
    dashboard_sql,
    history_sql,
    loading_sql,
    market_sql,
    merging_sql,
    naming_sql,
    quality_sql,
    transfer_sql,
)
from forecourt.streaming import listings_sql, runs_sql
from tests.support import assert_same_rows, to_records, run_sql

SQL_MODULES = [
    *(
        dashboard_sql,
        history_sql,
        loading_sql,
        market_sql,
        merging_sql,
        quality_sql,
        transfer_sql,
    ),
    *(naming_sql, listings_sql, runs_sql),
]
SQL_BY_JOB = {
    name: getattr(module, f"{name.upper()}_SQL")
    for name in discover_jobs()
    for module in SQL_MODULES
    if hasattr(module, f"{name.upper()}_SQL")
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases concurrently, since query planning dominates on small tables."""

    def run_job(name, data_dir):
        return to_records(discover_jobs()[name](spark, data_dir))

    cases = [
        i.callspec.params for i in request.session.items if i.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, folder): pool.submit(run_job, name, request.getfixturevalue(folder))
        for name, folder in ((case["name"], case["folder"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(results, request, name, folder):
    expected = run_sql(request.getfixturevalue(folder), SQL_BY_JOB[name])
    assert expected or folder == "empty_dir"
    assert_same_rows(results[name, folder].result(), expected)
