"""Run one job from the command line.

    python -m estatelens list
    python -m estatelens run segment_summary --data /data/exports [--out /data/out/summary] [--show 20]

``run`` evaluates the job over the tables in ``--data`` and either writes the
result as Parquet to ``--out`` (replacing an earlier one) or prints its first
rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from estatelens.plans import (
    cleaning_jobs,
    incremental,
    model_jobs,
    publish_jobs,
    quality_jobs,
    request_jobs,
    segment_jobs,
    stream_jobs,
    training,
)
from estatelens.session import build_session

MODULES = (
    cleaning_jobs,
    segment_jobs,
    request_jobs,
    quality_jobs,
    model_jobs,
    training,
    publish_jobs,
    incremental,
    stream_jobs,
)

# Helpers in the job modules that are not jobs of their own.
NOT_JOBS = {
    "segmented",
    "client_points",
    "saved_model_points",
    "sweep",
    "sweep_table",
    "ward_clusters",
    "refine",
    "refine_table",
    "model_store",
    "save_model",
    "publication_dir",
    "input_fingerprint",
    "centroid_table",
    "run_training",
    "record_frame",
    "retrain_if_changed",
    "merge_clients",
    "merge_listings",
    "current_master",
}


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if (
                inspect.isfunction(fn)
                and not name.startswith("_")
                and name not in NOT_JOBS
                and getattr(fn, "__module__", None) == module.__name__
                and fn.__code__.co_varnames[:2] == ("spark", "data_dir")
            ):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="estatelens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the input tables as <name>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", default="local[*]", help="Spark master when no session exists yet")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            print(f"{name}\t{(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see `python -m estatelens list`", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    df = available[args.job](spark, args.data)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
