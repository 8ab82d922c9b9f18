from __future__ import annotations

import os
from pathlib import Path

import pytest

from matchflow.session import build_session
from tests.awkward_data import write_edge_case_data


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "matchflow-tests",
        # Retry failed tasks, as a cluster would.
        "local[*, 2]",
        {
            "spark.driver.memory": "6g",
            # Thousands of tiny jobs benefit more from fast JVM warm-up than from full JIT optimisation.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"), seed=1)
