import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from texts; its columns clash with names that operators might use inside."""
    def make(texts, start=0):
        rows = [(start + i, t, "en", f"s{i % 2}", 1, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int, base_failed string")
    return make
