from __future__ import annotations

import os

import pytest

from tests import deliveries
from walletlens.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = start_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return deliveries.write_tables(
        tmp_path_factory.mktemp("awkward"), **deliveries.make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def single_customer_dir(tmp_path_factory) -> str:
    return deliveries.write_tables(
        tmp_path_factory.mktemp("single"), **deliveries.single_customer_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return deliveries.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def session_config(spark):
    """Yield a function that sets Spark session config. The keys it sets are unset on teardown."""
    overridden_keys = set()

    def set_config(config: dict[str, str]) -> None:
        overridden_keys.update(config)
        for key, value in config.items():
            spark.conf.set(key, value)

    yield set_config
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(session_config):
    """Force the large-data code paths by disabling broadcasts and lowering the single-task ranking threshold."""
    session_config(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.walletlens.broadcastLimitBytes": "-1",
            "spark.walletlens.minRowsPerRange": "5",
        }
    )
