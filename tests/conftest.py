import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from voltrail import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so use one with DST and a large, fractional UTC offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_dir(dataset_name: str) -> str:
    """Return the directory of the named sample dataset under `TEST_DATA_DIR`."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset_name)


@pytest.fixture(scope="session")
def small_fleet() -> str:
    """Return the directory of a sample fleet of about 40 vehicles."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_fleet() -> str:
    """Return the directory of a sample fleet of about 400 vehicles."""
    return get_sample_dir("sf0.1")


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
