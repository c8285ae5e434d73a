import pytest

# Made-up rows: a null and an empty text, one without words, a repeated row, a null id.
ODD = [
    (1, None, "en", "a"),
    (2, "", None, None),
    (3, "!!! ...", "en", "a"),
    (4, "Plain words of one short text", "en", "b"),
    (4, "Plain words of one short text", "en", "b"),
    (None, "A text without an id", "en", "b"),
]


@pytest.fixture
def odd_documents(spark):
    rows = spark.createDataFrame(ODD, "doc_id long, text string, lang string, source string")
    # Columns whose names the operators use for themselves.
    return rows.selectExpr("*", "1 key", "2 node", "3 n", "'x' items")


@pytest.fixture
def no_documents(odd_documents):
    return odd_documents.limit(0)


def rows_of(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)
