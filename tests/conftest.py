import os

import pytest

from starlane.plans import joins
from starlane.queries.shop import Shop
from starlane.session import get_session, using_settings
from starlane.sources.csv_files import export_sources
from tests import shops
from tests.support import write_source_tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "starlane tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_shop():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("odd"), **shops.make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def tiny_shop(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("tiny"), **shops.TINY_TABLES)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def source_dir(spark, sample_shop, tmp_path_factory):
    """Export the sample tables as CSV and return the directory."""
    csv_dir = str(tmp_path_factory.mktemp("sources"))
    export_sources(spark, Shop(spark, sample_shop).tables(), csv_dir)
    return csv_dir


@pytest.fixture
def as_at_scale(spark, monkeypatch):
    """Force large-table code paths: shuffle joins, hot-key handling and uncoalesced partitions.

    The session time zone has daylight saving gaps at midnight, which must not affect any result.
    """
    monkeypatch.setattr(joins, "HOT_TASK_SHARES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/Santiago",
    }
    with using_settings(spark, conf):
        yield
