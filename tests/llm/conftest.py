import random

import pytest

WORDS = ["river", "stone", "window", "garden", "letter", "summer", "bridge", "paper", "music", "winter", "the", "of",
         "and", "market", "silver", "table", "cloud", "forest"]


def prose(seed: int, words: int) -> str:
    """Made-up text, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", ".\n", ","]) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """(doc_id, text) rows with everything that real tables hold."""
    shared = prose(100, 60)
    rows = [(i, prose(i, 30 + i)) for i in range(20)]
    rows += [(20, None), (21, ""), (22, " \n\t "), (23, "one"), (24, "two words"), (None, prose(5, 80)), (None, None)]
    rows += [(25, prose(25, 200)), (25, prose(25, 200)), (26, prose(25, 200)), (25, "same id, other text")]
    rows += [(30 + i, f"{prose(200 + i, 10)} {shared} {prose(300 + i, 10)}") for i in range(4)]
    rows += [(40, prose(40, 30_000)), (41, "naïve café 漢字 🙂 #$% " * 9), (42, "a b c d " * 50)]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows with columns whose names operators use for themselves."""
    rows = [(i, t, "en", "web", 7, "x", 0.5, "y") for i, t in odd_rows]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, id long, words string, score double, label string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
