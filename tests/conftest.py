"""Fixtures for the shared Spark session and the data directories used by the query tests."""

import pytest

from matrixframe.plans import skew
from matrixframe.plans.workspace import scratch_scope
from matrixframe.session import get_session
from tests import made_tables
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def shared_session():
    session = get_session(
        "matrixframe tests",
        {
            # Allow one retry per task, since tasks can also be retried on a cluster.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # The test logs span this zone's daylight saving transition, which must not affect any result.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def spark(shared_session):
    with scratch_scope(shared_session):
        yield shared_session


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-data code paths on small test data by disabling broadcast joins and salting hot keys."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 2)


@pytest.fixture(scope="session")
def sample_tables():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return made_tables.write_tables(
        tmp_path_factory.mktemp("odd"), made_tables.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_tables.write_tables(tmp_path_factory.mktemp("empty"), {})
