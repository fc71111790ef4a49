import pytest


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, source) rows."""

    def build(rows):
        rows = [(*r, None)[:3] for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string")

    return build
