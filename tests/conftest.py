import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tillhouse.session import build_session
from tillhouse.sinks.table import Table
from tillhouse.sources.dataset import Dataset

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder that holds the sample datasets sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_folder(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the smallest sample dataset with edge-case rows appended."""
    return awkward.write(f"{data_dir}/sf0.001", tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def data(spark: SparkSession, awkward_folder: str) -> Dataset:
    return Dataset(spark, awkward_folder)


@pytest.fixture
def table(spark: SparkSession, tmp_path) -> Callable[..., Table]:
    """Return a factory that creates tables in the test's temporary directory."""
    return lambda subdir, *args, **kwargs: Table(
        spark, str(tmp_path / subdir), *args, **kwargs
    )
