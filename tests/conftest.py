import os

import pytest

from ratemill.session import start_session
from ratemill.sources.store import Store
from tests.odd_dataset import generate_edge_case_tables
from tests.support import DataFrameFactory, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={warehouse_dir}",
            "spark.sql.warehouse.dir": str(warehouse_dir),
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # This zone has a DST gap (02:00 to 03:00 on 2024-03-31) that must not affect results.
            "spark.sql.session.timeZone": "Europe/Berlin",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def make(spark):
    return DataFrameFactory(spark)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def _get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the datasets")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, spark):
    return write_dataset(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def undated_dir(tmp_path_factory, spark):
    return write_dataset(
        tmp_path_factory.mktemp("undated"), **generate_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, spark):
    return write_dataset(tmp_path_factory.mktemp("empty"))
