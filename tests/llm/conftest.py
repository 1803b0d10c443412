import pytest

#: Rows that every text operator must take: nulls, empty and very long texts, repeated rows, other columns. Made up for the tests.
ODD = [
    (1, None, "a"), (2, "", "b"), (3, " \n\t ", None), (4, "one", "c"), (5, "wort für wort é " * 4000, "d"),
    (6, "the same words again and again until the end of the line is near", "e"),
    (7, "the same words again and again until the end of the line is near", "e"),
    (7, "the same words again and again until the end of the line is near", "e"), (None, "a text without an id", "f"),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    # columns whose names the operators use themselves
    return spark.createDataFrame([(*r, 1, 2) for r in ODD], "doc_id long, text string, source string, slice int, n_removed int")


@pytest.fixture(scope="session")
def no_documents(spark, odd_documents):
    return spark.createDataFrame([], odd_documents.schema)
