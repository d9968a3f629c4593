from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with an unrelated column of a name that operators use."""
    def build(*rows):
        return spark.createDataFrame([(i, t, "here") for i, t in rows], "doc_id bigint, text string, found string")

    return build
