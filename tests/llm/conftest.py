"""Fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import SparkSession

from tickloom.llm.bpe import Tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture
def skewed(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> SparkSession:
    """A session with broadcast joins disabled and a 4 KB threshold for skewed partitions."""
    monkeypatch.setattr("tickloom.runtime.MAX_BROADCAST_ROWS", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    return session
