"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa

from estatelens.llm.near_dedup import confirmed_links, near_duplicates
from estatelens.operators.components import connected_components


def brute_force(texts, size):
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {x: x for x in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {x: low if y == high else y for x, y in group.items()}
    return {x: (len(sets[x]), group[x], group[x] == x) for x in sets}


def test_groups_equal_all_pairs(spark, texts, documents):
    found = near_duplicates(spark, documents, shingle_words=2).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in found} == brute_force(texts, 2)


def test_rows_without_id_stay_and_empty_tables_work(spark, no_documents):
    rows = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a b c"), (3, "a b c")], "doc_id long, text string")
    found = sorted((x.doc_id or 0, x.component_id, x.kept) for x in near_duplicates(spark, rows).collect())
    assert found[2:] == [(3, 3, True)] * 2 and [x[2] for x in found[:2]] == [True, True]
    assert near_duplicates(spark, no_documents).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(10, 60)]
    star = [(500, k) for k in range(200, 260)]
    links = spark.createDataFrame(chain + star + [(7, 7), (11, 10)], "a long, b long")
    found = {x.node: x.component for x in connected_components(spark, links).collect()}
    assert found == {k: 10 for k in range(11, 61)} | {k: 200 for k in [*range(201, 260), 500]}


def test_block_comparison_is_exact_at_the_threshold():
    packed = [np.array(x, np.uint64).tobytes() for x in ([1, 2, 3, 4], [1, 2, 3, 4, 5], [1, 2, 3, 9])]
    group = pa.table({"doc_id": [5, 6, 7], "shingles": pa.array(packed, pa.binary())})
    links = confirmed_links(80)((pa.scalar(1), pa.scalar(0), pa.scalar(0)), group)
    assert links.to_pylist() == [{"a": 6, "b": 5, "whole": True}]
