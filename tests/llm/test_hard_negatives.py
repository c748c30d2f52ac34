"""Hard negatives against all inner products."""

from __future__ import annotations

import numpy as np

from estatelens.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<float>, vector string, window int"


def all_products(rows: list[tuple], every: int) -> list[tuple]:
    rows = sorted(rows, key=lambda x: x[0])
    ids, label = np.array([x[0] for x in rows]), np.array([x[1] for x in rows])
    width = max(len(x[2]) for x in rows)
    vectors = np.array([[np.floor(256 * float(np.float32(v))) for v in x[2]] + [0.0] * (width - len(x[2])) for x in rows])
    found = []
    for a in np.flatnonzero(ids % every == 0):
        scores = (vectors @ vectors[a]).astype(int)
        order = np.lexsort([ids, -scores])
        for p in [x for x in order if label[x] == label[a] and x != a][:5]:
            near = [x for x in order if label[x] != label[a] and 30 * scores[p] <= 100 * scores[x] <= 90 * scores[p]][:10]
            found += [(ids[a], ids[p], k + 1, ids[x], scores[p], scores[x]) for k, x in enumerate(near)]
    return found


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(mining, "ROWS_AT_ONCE", 200)
    monkeypatch.setattr(mining, "ANCHORS_AT_ONCE", 20)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 12))
    rows = [(k, int(k % 5), (centres[k % 6] * draw.choice([0.1, 1, 3]) + draw.normal(size=12) * 0.2).tolist()) for k in range(900)]
    rows += [(k, 3 + k % 2, [0.5] * 12) for k in range(900, 1200)]  # equal vectors
    rows += [(1200, 1, [0.0] * 12), (1201, 1, [1.0, 2.0]), (1210, 9, [-1.0] * 12), (1220, 1, [])]
    odd = [(1300, None, [1.0]), (1310, 1, None), (1320, 1, [1.0, None]), (1330, 1, [float("nan")] * 12), (1340, 1, [float("inf")] * 12), (None, 1, [1.0])]
    table = spark.createDataFrame([(*x, "clash", 7) for x in rows + odd + rows[:40]], SCHEMA)
    found = mining.hard_negatives(spark, table, every=10)
    assert sorted(map(tuple, found.collect())) == sorted(all_products(rows, 10))
    assert mining.hard_negatives(spark, table.limit(0)).count() == 0


def test_ranges_leave_out_rows_but_no_result():
    draw = np.random.default_rng(1)
    vectors = np.concatenate([np.eye(16)[draw.integers(0, 16, 3000)], np.eye(16)[:1] * 2]) + draw.normal(size=(3001, 16)) * 0.05
    for part in mining.buckets(vectors):
        anchor = vectors[5] / np.linalg.norm(vectors[5])
        near = part.candidates(anchor, 0.8)
        close = np.flatnonzero(part.directions @ anchor >= 0.8)
        assert set(close) <= set(np.arange(len(part.places))[near]) and len(np.arange(len(part.places))[near]) < len(part.places) / 2 + 1
