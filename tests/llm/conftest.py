"""Small made-up texts with the odd cases that every operator must take."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and river stone light north harbour paper winter market silver garden letter ocean field".split()


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Texts by id: plain ones, null, empty, blank, very long, one without spaces, copies and near copies."""
    base = sentence(1, 300)
    found: dict[int, str | None] = {k: sentence(k, 40 + k) for k in range(10, 30)}
    found |= {1: base, 2: base, 3: base.replace("river", "lake", 2), 4: None, 5: "", 6: " \n\t ", 7: "x", 8: "Été 漢字 😀 ok"}
    found |= {9: sentence(9, 20_000), 30: "a" * 5000, 31: base.upper(), 32: "one two", 33: "one two", 34: "... !!! 12"}
    return found


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as a table, with extra columns whose names the operators use inside."""
    rows = [(doc_id, text, "en" if doc_id % 2 else None, doc_id, "x") for doc_id, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row long, digest string")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
