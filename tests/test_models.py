"""Clustering operators against brute-force NumPy versions on small inputs."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest


def _points(spark, xs, labels=None):
    rows = [(i, [float(v) for v in np.atleast_1d(x)], int(labels[i]) if labels is not None else 0) for i, x in enumerate(xs)]
    return spark.createDataFrame(rows, "row_order long, features array<double>, cluster int")


def brute_silhouette(x: np.ndarray, lab: np.ndarray) -> float:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    ks = np.unique(lab)
    s = np.zeros(len(x))
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == k].mean() for k in ks if k != lab[i])
        s[i] = (b - a) / max(a, b) if max(a, b) > 0 else 0.0
    return float(s.mean())


def naive_ward(x: np.ndarray, k: int):
    clusters = [[i] for i in range(len(x))]
    costs = []
    while len(clusters) > k:
        best = None
        for a in range(len(clusters)):
            for b in range(a + 1, len(clusters)):
                ca, cb = x[clusters[a]].mean(0), x[clusters[b]].mean(0)
                na, nb = len(clusters[a]), len(clusters[b])
                c = na * nb / (na + nb) * ((ca - cb) ** 2).sum()
                if best is None or c < best[0]:
                    best = (c, a, b)
        c, a, b = best
        costs.append(c)
        clusters[a] = clusters[a] + clusters[b]
        del clusters[b]
    return sorted(sorted(c) for c in clusters), costs


def brute_lloyd(x, c, max_rounds=300):
    prev = None
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        lab = np.argmin(((x[:, None] - c[None]) ** 2).sum(-1), 1)
        new = c.copy()
        for j in range(len(c)):
            if (lab == j).any():
                new[j] = x[lab == j].mean(0)
        c = new
        if prev is not None and (prev == lab).all():
            break
        prev = lab
    return c, lab, rounds


def profile(cluster, corporate, investors, investment, satisfaction, loans):
    """A made-up cluster profile."""
    return {
        "cluster": cluster,
        "corporate_rate": corporate,
        "investment_rate": investors,
        "avg_investment": investment,
        "avg_satisfaction": satisfaction,
        "loan_rate": loans,
    }


# Medians: 0.25, 0.3, 250, 3.5 and 0.25. Clusters 0 and 3 pass the corporate test, and 3 has the higher
# investment; then 1 beats 2 as investor, 2 is the satisfied one, and 0 is left for the first-time buyers.
PROFILES = [
    profile(0, 0.5, 0.2, 100.0, 3.0, 0.1),
    profile(1, 0.1, 0.9, 400.0, 2.0, 0.2),
    profile(2, 0.2, 0.4, 300.0, 5.0, 0.3),
    profile(3, 0.3, 0.1, 200.0, 4.0, 0.6),
]


def _client_like(spark, x):
    rows = [(i, f"C{i}", [float(v) for v in r]) for i, r in enumerate(x)]
    return spark.createDataFrame(rows, "row_order long, client_id string, features array<double>")


def test_guard_rails_fail_clearly(spark, small_dir):
    from estatelens.operators import features, scoring
    from estatelens.sources.tables import Catalog

    cat = Catalog(spark, small_dir)
    state = features.FeatureState.from_tables(cat.feature_scalers(), cat.feature_vocab())
    model = scoring.Centroids.from_table(cat.cluster_centroids())
    model.check_width(state.width)
    with pytest.raises(scoring.CentroidWidthError):
        model.check_width(state.width + 1)
