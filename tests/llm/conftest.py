"""Fixtures that force small test inputs to use the query plans chosen for large datasets."""

import pytest

from rebuy.operators import joins


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Treat every lookup table as too large to broadcast."""
    monkeypatch.setattr(joins.lookup_join, "__defaults__", (-1, None))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
