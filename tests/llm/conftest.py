import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, chunk string"


@pytest.fixture
def docs(spark):
    """Makes a documents table from texts; doc_ids count from 0. The last column's name clashes with internal ones."""

    def make(texts):
        return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x") for i, t in enumerate(texts)], DOCS)

    return make
