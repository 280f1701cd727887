import pytest

#: Odd rows: nulls, empty and blank texts, repeated rows, repeated ids, a very long text, a clashing column name.
LONG = "word " * 30_000


@pytest.fixture(scope="session")
def odd(spark):
    rows = [
        (1, "One two three four five six seven eight nine ten eleven.\nA second line.", "en", "x"),
        (1, "One two three four five six seven eight nine ten eleven.\nA second line.", "en", "x"),
        (1, "The same id with another text.", "en", None),
        (None, "A text without an id.", None, "y"),
        (None, None, None, None),
        (2, None, "en", "z"), (3, "", "fr", "z"), (4, " \n\t ", "fr", "z"), (5, LONG, "en", "z"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, tag string")


@pytest.fixture(scope="session")
def none(odd):
    return odd.limit(0)
