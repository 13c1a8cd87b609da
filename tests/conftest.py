import os
from pathlib import Path

import hypothesis
import pytest

from samefirm.operators import skew
from samefirm.session import get_session, setting
from samefirm.sources import workspace
from tests import made_up

# Use deterministic examples, and disable deadlines since an example may start a Spark job.
hypothesis.settings.register_profile(
    "spark",
    derandomize=True,
    deadline=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins and treat a key with three rows as skewed."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 0)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def many_partitions(spark):
    """Prevent AQE from coalescing small shuffle partitions into a single task."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
