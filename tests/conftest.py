import os

import pytest

from tests.support.tables import write_edge_case_tables
from txnrisk.session import build_session

pytest.register_assert_rewrite("tests.support.comparing")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the time zone, so test with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory, small_dir):
    """Directory of small tables with missing data, ties, duplicates, hot keys and malformed text."""
    data_dir = tmp_path_factory.mktemp("hostile")
    write_edge_case_tables(data_dir, model_dir=small_dir)
    return str(data_dir)


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
