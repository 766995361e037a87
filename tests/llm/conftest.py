"""Fixtures that provide directories of corpus tables."""

import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    labels = [
        (7, 1, 0),
        (7, 0, 0),
        (14, None, None),
        (None, 1, 0),
        (49, 0, 0),
        (63, 1, 0),
        (501, 1, 0),
        (999, 0, 0),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), documents=EDGE_CASE_DOCUMENTS, labels=labels
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles use all partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
