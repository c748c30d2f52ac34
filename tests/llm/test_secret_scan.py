"""Secrets in texts, against the same patterns in Python. All credentials are made up for the test."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from estatelens.llm.secret_scan import CANDIDATE, KINDS, document_secrets, find_secrets, window_entropy

PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}
LEAST = {"access": 20, "hex": 24}


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    found = [
        (x.start(), kind, x.end())
        for kind, pattern in PATTERNS.items()
        for x in re.finditer(pattern, text)
        if (len(x[2]) >= 6 if kind == "assign" else len(x[0]) >= LEAST[kind])
    ]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1])))


def found_in(spark, texts: dict[int, str | None]) -> dict[int, list]:
    docs = spark.createDataFrame([(k, x, 1, "clash") for k, x in texts.items()], "doc_id long, text string, row long, spans string")
    return {x.doc_id: [(s.start, KINDS[s.kind], s.end, s.certain) for s in x.spans] for x in find_secrets(docs).collect()}


def test_certain_spans(spark, texts):
    draw = random.Random(2)
    parts = ["token=", "api_key: '", "Secret ", "PASSWORD", " = ", ": ", "AKIA", "ABCDEFGH12345678", "0a1b2c3d", "deadbeef", " ", "\n", "é😀", "pass", "apikey=\"", "x", '"', "==", "."]
    made = {1000 + k: "".join(draw.choice(parts) for _ in range(draw.randrange(1, 40))) for k in range(400)}
    made |= {2000: "secret=token: abcdef9", 2001: "token" + " " * 50_000 + "= value123", 2002: "0123456789abcdef" * 5_000 + " " + "fe" * 13}
    found = found_in(spark, texts | made)
    for k, text in (texts | made).items():
        assert [x[:3] for x in found[k] if x[3]] == plain_spans(text or ""), text
    assert len(found) == len(texts) + len(made)
    assert found_in(spark, {}) == {}


def test_counts_by_kind(spark, tmp_path):
    texts = {1: "AKIA" + "Q7" * 8, 2: 'token = "' + "0a1b2c3d" * 5 + '"', 3: "secret: abcdefgh, password=ijklmnop", 4: None, 5: "fe" * 12 + " AKIA" + "Z9" * 9}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in document_secrets(spark, str(tmp_path)).collect():
        kinds = Counter(kind for _, kind, _ in plain_spans(texts[row.doc_id] or ""))
        assert (row.n_assign, row.n_access, row.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"]), row


def test_random_strings(spark):
    draw = random.Random(3)
    keys = ["".join(draw.choice(string.ascii_letters + string.digits) for _ in range(40)) for _ in range(50)]
    plain = [
        "Donaudampfschifffahrtsgesellschaft", "getElementsByTagNameAndClass", "a/long/path/to/some/file/name_2020", "=" * 60,
        "123e4567-e89b-12d3-a456-426614174000", "20240131235959000000001", "EXAMPLEbPxRfiCYdEXAMPLEKEY12", "zzzzzzzzzzzzzzzzzzzzzzzz1",
    ]
    found = found_in(spark, dict(enumerate(f"Use {x} here." for x in keys + plain)))
    assert all(found[k] == [(4, "random", 44, False)] for k in range(len(keys)))
    assert not any(found[k + len(keys)] for k in range(len(plain)))
    # A string that a certain span touches is not named twice.
    assert found_in(spark, {1: f"token={keys[0]}"})[1] == [(0, "assign", 46, True)]


def test_long_random_strings(spark):
    """However long a string is, it is found by the one window that is random."""
    draw = random.Random(7)
    key = "".join(draw.sample(string.ascii_letters + string.digits, 20))
    texts = {k: "xy" * (k // 2) + key + "xy" * 700 for k in (470, 484, 490, 500, 2400, 60_000)}
    texts |= {1: "xy" * 30_000 + "1", 2: "word-7_" * 20_000}
    found = found_in(spark, texts)
    assert found == {k: [(0, "random", len(x), False)] if k > 2 else [] for k, x in texts.items()}


def test_window_entropy(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choice("abcdefgh12345"[: draw.randrange(1, 14)]) for _ in range(draw.randrange(20, 70))) for _ in range(60)]

    def entropy(part: str) -> float:
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(part).values())

    rows = spark.createDataFrame([(x,) for x in texts], "text string").select("text", window_entropy(F.col("text")).alias("bits")).collect()
    for row in rows:
        assert re.fullmatch(CANDIDATE, row.text)
        assert abs(row.bits - max(entropy(row.text[k : k + 20]) for k in range(len(row.text) - 19))) < 1e-9
