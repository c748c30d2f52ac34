"""Benchmark windows in documents against a plain search."""

from __future__ import annotations

import re

from estatelens.llm.decontamination import find_items, hit_words

ITEMS = [
    ("1", "The Cat!"),
    ("2", "a b c d e f g h i j k l"),
    ("3", None),
    ("4", "..."),
    ("5", "a b a b a b a b a b a"),
    ("1", "the cat"),
    (None, "dog"),
]
TEXTS = {
    1: "A b c d e f g h i j k",
    2: None,
    3: "",
    4: "the cat",
    5: "x the CAT sat é Ünit, the-cat",
    6: "a b a b a b a b a b a b a b",
    7: "dog the dog",
    8: "b c d e f g h i j",
}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def brute_force():
    windows = {}
    for item, text in ITEMS:
        own = words(text) if item else []
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k : k + 10]), set()).add(item)
    found = {}
    for doc_id, text in TEXTS.items():
        own, hit, items = words(text), set(), set()
        for window, names in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    items |= names
        found[doc_id] = (len(own), len(hit), sorted(items))
    return found


def test_hits_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(*x, "clash") for x in TEXTS.items()], "doc_id long, text string, shingle string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    found = find_items(spark, docs, items).withColumn("n_hit", hit_words("hits")).collect()
    assert {x.doc_id: (x.n_words, x.n_hit, x.item_ids) for x in found} == brute_force()


def test_empty_tables(spark, documents, no_documents):
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert find_items(spark, no_documents, items).count() == 0
    found = find_items(spark, documents, items.limit(0)).where("size(hits) > 0")
    assert found.count() == 0
