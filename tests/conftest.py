"""Shared fixtures for the Spark session and test data directories."""

import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from callmeter.session import build_session
from callmeter.sources.store import TableStore
from tests.odd_tables import write_edge_case_tables

# The tests run thousands of tiny jobs, for which the JVM's optimising compiler never pays off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a non-UTC time zone to expose time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(FAST_STARTUP_JVM_OPTIONS),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory containing the tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    """Return the directory of sample tables used to test queries."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with ties, extreme values and corrupt data."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def crash_after(monkeypatch):
    """Return a context manager that injects and expects a crash after the n-th completed write."""

    @contextmanager
    def inject_crash(writes: int):
        write_counter = itertools.count(1)
        original_replace = TableStore.replace

        def replace_then_crash(*args, **kwargs):
            original_replace(*args, **kwargs)
            if next(write_counter) >= writes:
                raise OSError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(TableStore, "replace", replace_then_crash)
            yield

    return inject_crash
