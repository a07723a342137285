import os

import pytest

from riskframe.operators import joins
from riskframe.session import build_session
from riskframe.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("riskframe-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small tables span all shuffle partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def nothing_is_small(spark, monkeypatch, many_partitions):
    """Disable size-based broadcasting so joins shuffle, as they would with large tables."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
