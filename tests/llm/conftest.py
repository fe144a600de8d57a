import pytest

#: Texts made up for the tests: nulls, empties, ties, repeats and odd characters.
BASE = " ".join(f"w{i * 7 % 97}" for i in range(60))
TEXTS = [
    BASE,
    BASE,
    BASE.replace("w7 ", "other ") + " tail",
    None,
    "",
    " \n\t ",
    "one two",
    "ONE two",
    "é" * 70 + BASE[10:150],
    "z" * 350,
    "Unrelated words that nobody else uses here, at all.\nUnrelated words that nobody else uses here, at all.",
    "long " * 3000,
]


@pytest.fixture
def docs(spark):
    """Documents with extra columns whose names operators also use inside."""
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n int, root string")
