"""The command-line entry point finds the jobs and runs one."""

from __future__ import annotations

import os

from estatelens.__main__ import jobs, main


def test_run_writes_the_result(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "kpis")
    assert main(["run", "overview_kpis", "--data", small_dir, "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row["clients"] > 0 and row["segments"] >= 1
