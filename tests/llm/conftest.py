"""Edge-case corpus fixtures shared by all operator tests."""

import pytest

from tests.llm.support import EDGE_CASE_ROWS, make_documents, with_clashing_columns


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS).coalesce(3))


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents(spark, [])


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the shuffle joins used for large tables."""
    monkeypatch.setattr("hamsieve.operators.joins.MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr("hamsieve.llm.corpus.MAX_BROADCAST_VALUES", -1)
    monkeypatch.setattr("hamsieve.llm.line_dedup.MAX_BROADCAST_LINES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
