import os
from pathlib import Path

import pytest

from tests import odd_tables
from tests.helpers import LOW_LIMITS_CONF, configured
from trisketch.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def tight_limits(spark):
    """Lower the size limits so small inputs use the plans for tables too large to broadcast."""
    with configured(spark, LOW_LIMITS_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})
