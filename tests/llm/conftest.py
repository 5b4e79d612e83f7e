"""Edge-case and empty document fixtures shared by the operator tests."""

import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
