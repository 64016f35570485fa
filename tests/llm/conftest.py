"""Small tables for the corpus operators, built by the tests themselves."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) or full rows."""
    def build(rows):
        full = [(*r, None, None, None)[:5] for r in rows]
        return spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    return build
