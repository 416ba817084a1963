import pytest

#: Texts invented for the tests, with the odd cases that every operator has to stand.
ODD = [None, "", "   ", "\n", "one", "é ß 日本 😀", "x" * 50_000, "a b " * 20_000, "1234 !!"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, a repeated row, a null id, and extra columns whose names the
    operators use themselves."""
    rows = [(k, text, "en", True, "x", k) for k, text in enumerate(ODD)]
    rows += [rows[4], (None, "one", None, None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, kept boolean, row string, copies long")
