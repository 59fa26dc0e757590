import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from riskfusion.ml.features import Dataset
from riskfusion.operators import lookup
from riskfusion.session import build_session, overridden
from riskfusion.sources.tables import read_history
from tests import mishaps
from tests.helpers import write_input_file
from tests.odd_history import generate_edge_case_history


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a session with a time zone far from UTC to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "8g",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_slices(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles span several partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_broadcasts(spark, monkeypatch) -> Iterator[None]:
    """Treat every lookup table as too large to broadcast."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def rough_cluster(monkeypatch) -> None:
    """Simulate a cluster where tasks run twice and the shared folder is an object store with no local mount."""
    mishaps.simulate_task_retries(monkeypatch)
    mishaps.simulate_object_store(monkeypatch)


def _get_data_dir(scale: str) -> str:
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(folder, scale)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_input_file(
        tmp_path_factory.mktemp("history"), "area_days", generate_edge_case_history()
    )


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def history_dir(request) -> str:
    """Parametrize over the stored labelled history and the generated edge-case history."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def base(spark, history_dir) -> Dataset:
    return Dataset.base(read_history(spark, history_dir))


@pytest.fixture(scope="module")
def shock(spark, history_dir) -> Dataset:
    return Dataset.shock(read_history(spark, history_dir))
