import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) or (doc_id, text, lang, source)."""
    def make(rows, extra=""):
        rows = [(*r, "en", "web")[:4] if len(r) == 2 else r for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string" + extra)
    return make
