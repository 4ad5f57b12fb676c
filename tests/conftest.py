import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerwright import Ledger, Outputs, Routing, build_session
from ledgerwright.operators import ordering
from tests.support import odd_ledger, worked_examples
from tests.support.tables import session_settings, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample ledgers sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_ledger.build(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def examples_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("examples"), worked_examples.build())


@pytest.fixture(scope="session")
def ledger(spark, examples_dir) -> Ledger:
    return Ledger.read(spark, examples_dir)


@pytest.fixture(scope="session")
def routing(spark, examples_dir) -> Routing:
    return Routing.read(spark, examples_dir)


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, str(tmp_path / "outputs"))


@pytest.fixture
def forced_slicing(spark, monkeypatch):
    """Treat every table as skewed, and stop AQE from coalescing the resulting small partitions."""
    monkeypatch.setattr(ordering, "has_hot_group", lambda df, group_key: True)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
