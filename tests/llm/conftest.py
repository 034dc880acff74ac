"""Shared fixtures for the corpus tests."""

import pytest

from tests.settings import changed_settings
from ticketlake.operators import skew


@pytest.fixture(scope="package", autouse=True)
def few_tasks(spark):
    """Reduce shuffle partitions, since Python task startup costs more than processing these small inputs."""
    with changed_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force every join onto the code path for tables too large to broadcast."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
