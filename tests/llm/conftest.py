import random

import pytest

#: Made-up words; texts drawn from them stand in for real documents.
WORDS = [a + b + c for a in ("ba", "do", "fi", "gu", "le") for b in ("mo", "na", "ri", "su") for c in ("", "k", "l", "t")]


@pytest.fixture(scope="session")
def prose():
    def make(seed, n=80, words=WORDS):
        draw = random.Random(seed)
        return " ".join(draw.choice(words) for _ in range(n))
    return make


@pytest.fixture(scope="session")
def documents(spark):
    """Rows of (doc_id, text, lang, source) as a table with a column whose name operators use too."""
    def make(rows):
        return spark.createDataFrame([(*r, 7) for r in rows], "doc_id bigint, text string, lang string, source string, shard int")
    return make


@pytest.fixture(scope="session")
def odd(prose):
    """Made-up odd rows: null and empty texts, no words, a very long text, repeated and null ids."""
    same = prose(1)
    return [(1, None, "xx", "a"), (2, "", None, "a"), (3, " \t\n", "xx", None), (4, same, "xx", "b"), (4, same, "xx", "b"),
            (5, same, None, None), (None, prose(2), "xx", "b"), (6, prose(3, 30_000), "xx", "a"), (7, "one", "xx", "c"),
            (8, "the " * 500, "xx", "c")]
