"""Check each job with an exact result against the reference query in its `_sql` module."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from samefirm.cli import find_jobs
from samefirm.operators import search
from tests.support import assert_equals_sql


def _find_reference_sql(job) -> str | None:
    module = f"{job.__module__}_sql"
    return find_spec(module) and getattr(
        import_module(module), job.__name__.upper(), None
    )


SQL_BY_JOB = {
    job: sql for job in find_jobs().values() if (sql := _find_reference_sql(job))
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Run the selected comparisons concurrently, since query planning dominates small jobs."""

    def compare(job, data_dir: str) -> None:
        assert_equals_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)

    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}
    selected = [
        (test.callspec.params["job"], test.callspec.params["tables"])
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (job, name): pool.submit(compare, job, data_dirs[name])
            for job, name in selected
        }


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
