"""Helpers for the corpus operator tests: small document tables built by the tests themselves."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text[, lang]) rows."""
    def build(rows, extra=""):
        rows = [(*r, None) if len(r) == 2 else tuple(r) for r in rows]
        return spark.createDataFrame([(i, t, lang, "made", len(t or "")) for i, t, lang in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return build
