"""Fingerprint estimates against exact sets."""

from __future__ import annotations

from pyspark.sql import functions as F

from estatelens.llm.fingerprints import containment, distinct_shingles, fingerprint, merged, resemblance, with_next_document


def test_estimates(spark):
    words = [f"w{k}" for k in range(3000)]
    rows = [(" ".join(words), " ".join(words[1000:])), (" ".join(words[:30]), " ".join(words[10:40])), (None, " "), ("a B", "A b")]
    first, second = fingerprint(F.col("a")), fingerprint(F.col("b"))
    found = spark.createDataFrame(rows, "a string, b string").select(
        resemblance(first, second).alias("alike"),
        containment(second, first).alias("inside"),
        distinct_shingles(first).alias("n"),
        (merged(first, second) == merged(second, first)).alias("even"),
    )
    large, small, empty, short = found.collect()
    assert abs(large.alike - 2 / 3) < 0.2 and large.inside > 0.75 and abs(large.n / 2996 - 1) < 0.4
    assert small.alike == 16 / 36 and abs(small.inside - 16 / 26) < 1e-9 and small.n == 26
    assert (empty.alike, empty.n) == (1.0, 0.0) and (short.alike, short.n) == (1.0, 1.0)
    assert all(x.even for x in (large, small, empty, short))


def test_next_document(spark, documents, no_documents):
    ids = sorted(x.doc_id for x in documents.select("doc_id").collect())
    found = {x.doc_id: x.next_id for x in with_next_document(documents).collect()}
    assert found == dict(zip(ids, [ids[-1], *ids[:-1]], strict=True))
    assert with_next_document(no_documents).count() == 0
