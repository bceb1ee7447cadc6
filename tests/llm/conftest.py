"""Fixtures shared by the corpus tests."""

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA


@pytest.fixture
def documents(spark):
    """Build a DataFrame from ``(doc_id, text, lang, source)`` rows; ``lang`` and ``source`` default to null."""
    return lambda rows: spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    )
