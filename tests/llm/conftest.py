import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A made-up table with NULLs, repeated rows and ids, and a clashing column."""
    base = " ".join(f"word{i}" for i in range(60))
    rows = [(1, base, "en", "a"), (2, base, "en", "a"), (3, base.replace("word30", "other"), "en", "b"),
            (4, "Ein ganz anderer Text ohne Gemeinsames", None, None), (5, None, "de", "b"), (6, "", "de", ""),
            (7, "two words", "en", "a"), (8, "TWO\twords", "en", "a"), (8, "TWO\twords", "en", "a"),
            (None, "no id here", "en", "a"), (9, "x" * 20000 + " tail", "en", "b"), (10, " \n ", "fr", "a")]
    return spark.createDataFrame([(*r, 1.5) for r in rows],
                                 "doc_id long, text string, lang string, source string, score double")
