"""The session of the whole suite, and a helper that makes small tables."""

from __future__ import annotations

import pytest


@pytest.fixture
def table(spark):
    def make(rows, schema):
        return spark.createDataFrame(rows, schema)
    return make


@pytest.fixture
def documents(table):
    """Documents from texts, numbered from 0, with an extra column that operators must leave alone."""
    def make(*texts, source="a"):
        rows = [(i, t, "en", source, None if t is None else len(t), "x") for i, t in enumerate(texts)]
        return table(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                           "copy string")
    return make
