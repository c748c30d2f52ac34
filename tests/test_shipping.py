"""Task-side code reaches executors that do not have this package on their path."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
import numpy as np
from estatelens.session import build_session
from estatelens.operators import kmeans, silhouette
spark = build_session("local[2]", "shipping", {{"spark.ui.showConsoleProgress": "false"}})
rows = [(i, [float(i % 7), float(i % 3)]) for i in range(40)]
pts = kmeans.prepare_points(spark.createDataFrame(rows, "row_order long, features array<double>"), len(rows))
model = kmeans.fit_kmeans(pts, [2], starts=2, seed=1)[2]
labeled = kmeans.label_rows(pts, {{2: model.centroids}}, keep=("row_order", "features"))
res = silhouette.silhouettes(labeled, ["label_2"], key="row_order")["label_2"]
print("OK", res.rows, res.clusters)
spark.stop()
"""


def test_model_code_runs_without_the_package_on_executors():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    with tempfile.TemporaryDirectory() as cwd:
        out = subprocess.run(
            [sys.executable, "-c", SCRIPT.format(root=root)],
            cwd=cwd,
            env=env,
            capture_output=True,
            text=True,
            timeout=600,
        )
    assert "OK 40 2" in out.stdout, out.stderr[-2000:]
