"""Small tables of documents, with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

WORDS = "river stone cloud amber field north candle paper silver garden window market letter engine".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and empty texts, a null id, copies, a repeated row, white space only, one long word, and
    columns whose names operators use themselves."""
    rows = [(1, prose(1, 60)), (2, prose(1, 60)), (3, None), (4, ""), (5, " \n\t "), (None, prose(2, 40)),
            (6, prose(3, 30)), (6, prose(3, 30)), (7, "x" * 5000), (8, "é ß ñ"), (9, prose(4, 3000))]
    return spark.createDataFrame([(i, t, "en", "web1", "taken", 7) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, epoch string, n_tokens int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
