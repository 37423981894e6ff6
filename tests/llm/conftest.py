import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Makes a documents table from (doc_id, text) pairs, with columns whose names clash
    with those that the operators make."""
    def make(rows):
        return spark.createDataFrame(
            [(i, t, "x", 1, "k", 0.5, 7) for i, t in rows],
            "doc_id long, text string, source string, n_words long, keep string, score double, row long")

    return make
