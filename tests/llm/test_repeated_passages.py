"""Removal of repeated passages against a plain search of all windows."""

from __future__ import annotations

from estatelens.llm.repeated_passages import cut_repeats


def brute_force(texts, length):
    seen, found = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        own = {data[k : k + length] for k in range(len(data) - length + 1)}
        for k in range(len(data) - length + 1):
            if data[k : k + length] in seen:
                gone[k : k + length] = b"\1" * length
        seen |= own
        spans = sum(x and not y for x, y in zip(gone, b"\0" + gone, strict=False))
        found[doc_id] = (len(data), sum(gone), spans, bytes(x for x, y in zip(data, gone, strict=True) if not y))
    return found


def test_cut_equals_a_plain_search(spark, texts, documents, no_documents):
    shared = "This passage of more than fifty bytes stands in several of the texts. "
    more = texts | {40: "a " + shared + "b", 41: shared[5:], 42: shared + shared, 43: "x" * 49, 44: "x" * 50, 45: "yx" * 200, 46: "y" + "x" * 60}
    docs = spark.createDataFrame([(*x, 1) for x in more.items()], "doc_id long, text string, start int")
    found = cut_repeats(spark, docs).collect()
    assert {x.doc_id: (x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in found} == brute_force(more, 50)
    assert cut_repeats(spark, no_documents).count() == 0
