import pytest

LONG = "long words and more " * 50_000

# Made up for the tests: documents with everything that real ones get wrong.
ODD_ROWS = [
    (1, "a b c d", "web"), (2, "a b c d", "web"), (2, "a b c d", "web"), (3, None, "web"), (4, "", None),
    (5, " \t\n\x0b ", "books"), (None, "a b c d", "books"), (None, None, None), (6, LONG, "books"),
    (7, "Ünïcode 😀 tëxt\u00a0\u2028  it's 12345 \r\n\n x", "web"), (8, "A B C D", ""), (9, "e f g h i j", "web"),
]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``(doc_id, text, source)``, with further columns named like those that jobs add."""

    def make(rows):
        frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
        return frame.selectExpr("*", "0 AS id", "'x' AS digest", "1.5D AS size", "'y' AS doc", "7 AS key", "8 AS copies", "9 AS label",
                                "3 AS place", "4 AS component_id", "5 AS chunk", "6 AS learn")

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs(ODD_ROWS)
