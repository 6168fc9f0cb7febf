import os
from pathlib import Path

import pytest

from kilowatch.operators import lookup
from kilowatch.session import build_session
from tests.support.awkward import write_edge_case_folder, write_empty_folder
from tests.support.fleet import write_fleet_folder

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.001", help="the folder in TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "kilowatch-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # Small inputs do not benefit from the optimising JIT compiler or concurrent GC.
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "3",
            # A time zone with DST exposes unintended conversions through the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Keep small inputs in multiple partitions so that partition boundaries are tested.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def large_lookups(monkeypatch):
    """Make every lookup table exceed the broadcast threshold."""
    monkeypatch.setattr(lookup, "_table_bytes", lambda *_: lookup.BROADCAST_BYTES + 1)


@pytest.fixture(scope="session")
def given_dir(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--scale"))


@pytest.fixture(scope="session")
def larger_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def fleet_dir(tmp_path_factory):
    return write_fleet_folder(tmp_path_factory.mktemp("fleet"))


@pytest.fixture(params=["larger", "fleet"])
def learnable_dir(request):
    """Return a dataset directory with enough signal to evaluate model accuracy."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["given", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
