"""Rows that every document operator must survive."""

import os

import pytest

# Workers import the package from the repository.
os.environ["PYTHONPATH"] = os.pathsep.join([os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, mark string, count int, _row string, _id int, `a.b` int"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents with columns whose names the operators use themselves."""
    return lambda rows: spark.createDataFrame([(i, t, "en", "s", None, 7, "m", 1, "r", 2, 3) for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(docs_of):
    long = "one two three four five six seven eight nine ten. " * 4000
    return docs_of([(1, None), (2, ""), (3, " \n\t"), (4, "word"), (None, "text without an id"), (5, "said twice"), (5, "said twice"), (5, "same id, other text"), (6, long), (7, "x" * 100_000)])
