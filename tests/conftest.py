"""Fixtures for a shared Spark session, the sample datasets, and a small edge-case plant dataset."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from lotlens.session import build_session
from tests.builders import make_edge_case_tables, write_plant_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # This zone has a DST transition within the edge-case dataset's dates, which must not affect any result.
        "spark.sql.session.timeZone": "Australia/Sydney",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root():
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder of the sample data sets"
    )


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_plant_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(scope="module")
def run_ahead(request):
    """Yield a function that submits a task per selected case of a parametrised module and returns futures by case ID.

    Jobs on tiny tables are dominated by query planning, so running a few concurrently takes little longer than one.
    """
    cases = [
        item.callspec for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield lambda task: {case.id: pool.submit(task, **case.params) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    previous_values = {}

    def apply_settings(settings):
        for name, value in settings.items():
            previous_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in previous_values.items():
        spark.conf.set(name, value)
