import pytest

from skygauge.session import session_settings


@pytest.fixture
def piecemeal_buckets(spark, monkeypatch):
    """Simulate a large corpus by forcing many Arrow batches and incremental bucket processing."""
    monkeypatch.setattr("skygauge.llm.buckets.HELD_RECORDS", 1)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        yield
