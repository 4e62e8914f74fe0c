import random

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, doc string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented rows: nulls in every column, empty, blank and very long texts,
    repeated rows, and extra columns whose names clash with the operators' own."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 90))), "en", f"s{i % 3}", 5, "x", "y") for i in range(60)]
    rows += [(100, None, "en", "s0", None, None, None), (101, "", None, "s1", 0, "x", "y"), (102, " \n\t ", "en", None, 3, "x", "y")]
    rows += [(103, "Ünïcode ÀB, 1,5 €; \U0001f600 don't.\r\nÉTÉ", "fr", "s1", 9, "x", "y"), (104, "### 123 ---", "en", "s2", 9, "x", "y")]
    rows += [(105, " ".join(rng.choices(words, k=60_000)), "en", "s0", 9, "x", "y"), rows[3], rows[3]]
    rows += [(106, rows[5][1] + " more", "en", "s1", 9, "x", "y"), (107, rows[5][1].upper(), "en", "s1", 9, "x", "y")]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
