import pytest

# Odd rows for every operator: null, empty, blank, repeated and very long texts.
ODD_TEXTS = [None, "", "   \n\t ", "one", "one", "é" * 70_000, "a b " * 30_000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts and columns whose names clash with the operators' own."""
    rows = [(i, text, "x", i) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, fingerprint string, `block` long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
