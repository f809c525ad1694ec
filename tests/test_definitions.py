"""Check that every job with a SQL definition returns the same rows as that definition."""

import pytest

from lotlens.catalog import JOBS
from lotlens.definitions import list_statement_names, build_sql_definition
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def results(spark, run_ahead, awkward_dir, small_dir):
    def run_job_and_sql(name, plant):
        data_dir = {"awkward": awkward_dir, "sample": small_dir}[plant]
        return JOBS[name](spark, data_dir).toArrow(), run_sql(
            build_sql_definition(name), data_dir
        )

    return run_ahead(run_job_and_sql)


@pytest.mark.parametrize("plant", ["awkward", "sample"])
@pytest.mark.parametrize(
    "name", [name for name in JOBS if name in list_statement_names()]
)
def test_job_matches_sql_definition(results, name, plant):
    actual, expected = results[f"{name}-{plant}"].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
