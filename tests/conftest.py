import os
from pathlib import Path

import pytest

from linkrank.plans import settings
from linkrank.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # The UTC+05:45 offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the dataset {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dataset() -> str:
    return _dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dataset() -> str:
    return _dataset_path("sf0.01")


@pytest.fixture
def as_if_large(spark):
    """Force large-data code paths on small inputs: disable auto-broadcast and salt hot keys."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 3,
        settings.MIN_PARTITION_ROWS: 100,
        settings.MAX_PARTITION_ROWS: 100,
        settings.MIN_HOT_KEY_ROWS: 10,
    }
    with settings.overridden(spark, overrides):
        yield
