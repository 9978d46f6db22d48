import os
from pathlib import Path

import pytest

from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables
from webmart.operators import joins
from webmart.session import build_session
from webmart.sources.landing import LandingArea
from webmart.sources.warehouse import Warehouse


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.", returncode=4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session(local_cores=8, overrides=spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def store_dir():
    """Data directory with eight weeks of traffic for a small store."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def busy_store_dir():
    """Data directory with 10x the traffic, enough to test estimates and predictions."""
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Data directory with a few hundred rows of nulls, ties, duplicates and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["store", "odd", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def landing(spark, tmp_path):
    return LandingArea(spark, str(tmp_path / "landing"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def salting(monkeypatch):
    """Enable hot key detection even for small test tables."""
    monkeypatch.setattr(joins, "_HARMLESS_BYTES", 0)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
