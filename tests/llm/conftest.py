import pytest

# Made up for the tests: texts with gaps, repeats, odd characters and shared passages.
LONG = " ".join(f"word{i % 97} {i}" for i in range(3000))
PASSAGE = "\n".join(f"A line number {i} that several pages share, letter for letter." for i in range(12))
TEXTS = [
    (1, "the cat sat on the mat", "en", "a"), (2, "the cat sat on the mat", "en", "a"), (2, "the cat sat on the mat", "en", "a"),
    (3, None, None, None), (4, "", "en", "b"), (5, " \n\t ", "en", "b"), (6, "漢字 🎉 it's\r\n'sabc <|endoftext|> !!", "ja", "c"),
    (7, LONG, "en", "a"), (8, LONG + " more", "en", "a"), (9, "one", "en", "a"), (10, "One", "en", "a"),
    (11, "First page.\n" + PASSAGE + "\nIts own end.", "en", "b"), (12, "Another start.\nAnd more.\n" + PASSAGE + "\nBye.", "en", "b"),
    (None, "no id here", "en", "b"),
]


@pytest.fixture(scope="session")
def docs(spark):
    # `kept`, `id` and `rest` clash with names that the operators use.
    return spark.createDataFrame([(*row, True, 5, "x") for row in TEXTS],
                                 "doc_id long, text string, lang string, source string, kept boolean, id int, rest string").repartition(3)


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)
