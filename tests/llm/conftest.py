"""Rows for the text jobs."""

import pytest


@pytest.fixture()
def documents(spark):
    """Turns texts, or (doc_id, text) pairs, into a documents table with extra columns."""

    def table(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", 1, "a") for i, t in rows], "doc_id long, text string, lang string, words int, document string")

    return table
