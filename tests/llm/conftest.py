import pytest

from tests.support import make_spark

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, start long"


@pytest.fixture(scope="session")
def spark():
    return make_spark()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows made up for the tests: NULLs, an empty and a very long text, a repeated row, a
    repeated id, and columns named like the operators' own."""
    text = "The first line here.\nThe second line here.\nA third one."
    rows = [(1, text, "en"), (1, text, "en"), (1, "another text", None), (None, text, "en"), (None, None, None),
            (2, None, "de"), (3, "", "en"), (4, " \n\t ", "en"), (5, "word " * 200_000, "en"), (6, "é" * 70_000, "fr"), (7, text, "en")]
    return spark.createDataFrame([(i, t, lang, "s", 0, "r", 1) for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
