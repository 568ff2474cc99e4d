import pytest


@pytest.fixture
def docs(spark):
    """Builds a documents table from texts, with the columns of the corpus tables and one that clashes."""

    def build(texts, source="src"):
        rows = [(i, t, "en", source, None if t is None else len(t), "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, n_words string")

    return build
