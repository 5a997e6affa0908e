import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_dataset
from tests.builders import TableFactory
from tests.scale import planned_as_if_large
from tillbook.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir, seed=7)
    return str(data_dir)


@pytest.fixture
def tables(spark, tmp_path) -> TableFactory:
    return TableFactory(spark, tmp_path)


@pytest.fixture
def out(tmp_path) -> str:
    """Return a temporary path for a job's output directory."""
    return str(tmp_path / "out")


@pytest.fixture
def as_if_large(spark):
    with planned_as_if_large(spark):
        yield
