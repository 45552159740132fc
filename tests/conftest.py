"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from tallyhouse import create_session
from tallyhouse.operators import ordering
from tests import support
from tests.awkward_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.log.level": "ERROR",
        "spark.sql.maxMetadataStringLength": "1000",
        # Most inputs are too small to benefit from codegen or JIT optimisation; see `generated_code`.
        "spark.sql.codegen.wholeStage": "false",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -Xms2g",
    }
    session = create_session(cores=4, settings=settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "location")


@pytest.fixture
def tiny_ranges(monkeypatch):
    """Force the ordering operators to use their distributed code path, even for small inputs."""
    monkeypatch.setattr(ordering, "MIN_RANGE_ROWS", 2)


@pytest.fixture
def generated_code(spark):
    """Enable whole-stage code generation, as in production jobs."""
    with support.settings(spark, {"spark.sql.codegen.wholeStage": "true"}):
        yield
