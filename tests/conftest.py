import os
from pathlib import Path

import pytest

from tallyhouse.plans.refresh import warehouse_refresh
from tallyhouse.session import build_session
from tests.support import Landing, job_options


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Tests run many short jobs, which the optimising JIT compiler only slows down.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Use a zone with daylight saving time to catch any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """The landing folder of the sample dataset."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def refreshed(spark, sample, tmp_path_factory) -> str:
    """The path of a warehouse built from the sample dataset by one full refresh."""
    warehouse_path = str(tmp_path_factory.mktemp("refreshed"))
    warehouse_refresh(spark, sample, **job_options(warehouse_path))
    return warehouse_path


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(tmp_path / "landing")


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")
