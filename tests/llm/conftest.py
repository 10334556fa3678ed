import pytest

from tickertone.llm import staging


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Treat every lookup table as too large to broadcast, as it would be on a real corpus."""
    monkeypatch.setattr(staging, "BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
