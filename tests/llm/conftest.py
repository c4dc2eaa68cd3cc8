"""Shared Spark settings and input fixtures for the corpus tests."""

import pytest

from tests.llm.corpus import documents, make_edge_case_corpus
from tests.support import session_settings


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    """Disable auto-broadcast to shuffle as at scale, with few partitions to keep tests fast."""
    settings = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="package")
def odd_rows() -> list[tuple]:
    return make_edge_case_corpus()


@pytest.fixture(scope="package")
def odd_docs(spark, odd_rows):
    return documents(spark, odd_rows)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
