"""Certain spans against the plain patterns, and redaction. All personal data here is made up for the test."""

from __future__ import annotations

import random
import re

from estatelens.llm.personal_data import KINDS, certain_spans, find_personal_data, fit_trees, passes_luhn, personal_spans, redact_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_search(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            valid = {
                "email": True,
                "ip": all(int(x) <= 255 for x in match[0].split(".") if kind == "ip"),
                "card": 13 <= len(digits) <= 19 and passes_luhn(digits or "0"),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if valid:
                found.append((kind, *match.span()))
    return found


def test_check_digit():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_spans_equal_a_plain_search():
    draw = random.Random(2)
    texts = ["".join(draw.choice("a.1@b2 -+().5%é0") for _ in range(draw.randint(0, 50))) for _ in range(20_000)]
    texts += ["1.2.3.4.5.6.7.8", "a@b@c.com", "a@b.com_x@c.org", "4111 1111 1111 1111", "9" * 3000 + ".1.1.1"]
    for text in texts:
        assert [(KINDS[k], a, b) for k, a, b in certain_spans(text)] == plain_search(text), text


def test_long_runs_take_linear_time():
    assert certain_spans("a" * 2_000_000 + "@" + "1" * 2_000_000 + ".") == []


def test_redaction_keeps_rows_and_columns(spark, documents, no_documents):
    rows = [(1, "é mail ann@example.com now", 3), (2, None, 4), (3, "", 5), (4, "call +1 (555) 010-0199 or 10.0.0.1", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = redact_personal_data(docs, None).orderBy("doc_id").collect()
    assert [tuple(x) for x in found] == [(1, "é mail [EMAIL] now", 3), (2, None, 4), (3, "", 5), (4, "call [PHONE] or [IP]", 6)]
    assert find_personal_data(docs, None).where("doc_id = 1").first().spans[0].asDict() == {
        "kind": "email", "start": 7, "end": 22, "certain": True,
    }
    assert fit_trees(spark, no_documents) is None
    assert fit_trees(spark, documents.where("doc_id < 6")) is None


def test_trees_find_more_and_leave_plain_text_alone(spark):
    draw = random.Random(4)
    number = lambda: f"+{draw.randint(1, 9)} ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"
    rows = [(k, f"word {number()} word on {draw.randint(1, 99)}/{draw.randint(1, 99)} seen") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trees = fit_trees(spark, docs)
    assert trees is not None
    clean = spark.createDataFrame([(1, "nothing to see on 3/14 here"), (2, "plain words")], "doc_id long, text string")
    assert find_personal_data(clean, trees).where("size(spans) > 0").count() == 0


def test_trees_find_other_formats(spark):
    """Numbers without a country code and spelled-out addresses, though none of them is confirmed."""
    draw = random.Random(6)
    digits = lambda n: "".join(draw.choice("23456789") for _ in range(n))
    rows = []
    for k in range(600):
        plain = f"call {digits(3)}-{digits(3)}-{digits(4)} now or write to user{k} (at) example (dot) com today"
        sure = f"call +1 {digits(3)} {digits(3)} {digits(4)} now or write to user{k}@example.com today"
        rows.append((k, f"{plain if k % 2 else sure}, seen on 2021-{draw.randint(1, 12)}-{draw.randint(10, 28)} in room {digits(2)}/{digits(2)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {x.doc_id: x.spans for x in find_personal_data(docs, fit_trees(spark, docs)).collect()}
    for k in range(1, 600, 2):
        assert sorted(x.kind for x in found[k]) == ["email", "phone"], (rows[k], found[k])


def test_quantities_and_codes_are_no_personal_data(spark):
    """Trees that know only international numbers and plain addresses leave other numbers alone."""
    draw = random.Random(7)
    digits = lambda n: "".join(draw.choice("123456789") for _ in range(n))
    rows = [(k, f"ocean paper +{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)} stone light user{k}@example.com river") for k in range(300)]
    trees = fit_trees(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    plain = ["load of 1500 2300 4100 kilograms", "we measured 120 340 560 there", "host 10.0.0.300 is down", "it cost 4200 EUR in 1999"]
    assert [personal_spans(x, trees) for x in plain] == [[]] * len(plain)
    assert [KINDS[x[0]] for x in personal_spans("write to jane.doe (at) example (dot) org or phone 212-555-0187", trees)] == ["email", "phone"]
    lists = [draw.choice(" -/").join(digits(draw.randrange(2, 5)) for _ in range(draw.randrange(2, 5))) for _ in range(1000)]
    wrong = sum(any(not sure for *_, sure in personal_spans(f"river {x} paper", trees)) for x in lists)
    assert wrong <= 30
