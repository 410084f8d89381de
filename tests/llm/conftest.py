"""Helpers for small tables of texts made up for the tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def texts_table(spark):
    """Builds a documents-like table from (doc_id, text), with columns whose names operators use themselves."""

    def build(rows):
        schema = "doc_id long, text string, n long, version string, words int, start string"
        return spark.createDataFrame([(i, t, 1, "x", 2, "y") for i, t in rows], schema)

    return build
