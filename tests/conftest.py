import os
import sys
from pathlib import Path

import pytest

from skygauge.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables

# The suite runs thousands of tiny jobs, which are too short to benefit from the optimising JIT
# compiler and spawn a subprocess per file (hence vfork on Linux).
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    *(["-Djdk.lang.Process.launchMechanism=VFORK"] if sys.platform == "linux" else []),
)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Denver",
        "spark.driver.extraJavaOptions": " ".join(TEST_JVM_OPTIONS),
        "spark.driver.memory": "4g",
    }
    # Allow one retry per task to mimic a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_data(request) -> str:
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
