import os
from collections.abc import Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderlake.session import build_session
from orderlake.sinks.tables import Table
from tests.support.awkward import write_edge_case_dataset
from tests.support.faults import SimulatedJobFailure
from tests.support.planning import changed_settings, planned_as_if_huge


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with DST and a half-hour offset to catch time zone dependent results.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Provide sample data with default settings, and edge-case data with large-table plans."""
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Make the next commit to a table fail once, simulating a crash after files are written."""

    def inject_failure(
        table: Table, error: type[Exception] = SimulatedJobFailure
    ) -> None:
        def fail_once(*_):
            monkeypatch.delattr(table, "_publish")
            raise error

        monkeypatch.setattr(table, "_publish", fail_once)

    return inject_failure


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with planned_as_if_huge(spark):
        yield
