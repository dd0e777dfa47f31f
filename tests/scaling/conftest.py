"""Fixtures for the scaling tests, which count shuffled rows as if no table were small enough to broadcast."""

import pytest


@pytest.fixture(autouse=True)
def like_large_tables(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
