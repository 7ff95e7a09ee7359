"""Compare jobs with their reference SQL, where one exists, and run every job on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from idweave.cli import find_jobs
from idweave.plans import validation
from tests.expected_sql import EXPECTED
from tests.support import assert_same_rows, rows_of, sql_rows

# Reports whose row count does not depend on the input.
FIXED_ROW_COUNTS = {
    validation.compare_field_importance: 17,
    validation.validate_model: 3,
    validation.refresh_match_model: 6,
}


@pytest.fixture(scope="module")
def runs(spark, request):
    """Start the selected tests' jobs up front and concurrently, since one job on small tables leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job, data_dir):
        return rows_of(job(spark, data_dir))

    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["job"], case["tables"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED)
@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "empty_dir"])
def test_job_matches_reference_sql(runs, request, tables, job):
    expected = sql_rows(EXPECTED[job], request.getfixturevalue(tables))
    assert expected or tables == "empty_dir"
    assert_same_rows(runs[job, tables].result(), expected)


@pytest.mark.parametrize(
    "job", [job for job in find_jobs().values() if job not in EXPECTED]
)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_job_without_reference_sql_handles_empty_tables(runs, tables, job):
    assert len(runs[job, tables].result()) == FIXED_ROW_COUNTS.get(job, 0)
