from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with extra columns whose names could clash."""

    def build(rows):
        full = [(i, t, "en", "web", len(t or ""), "x", 7) for i, t in rows]
        schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, id int"
        return spark.createDataFrame(full, schema)

    return build
