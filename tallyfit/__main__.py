"""Run one job from the command line.

    python -m tallyfit --list
    python -m tallyfit top_words /data/tables
    python -m tallyfit life_expectancy_report /data/tables --show 20
    python -m tallyfit listing_latest_snapshot /data/tables --out /shared/out/latest

A job is any public function of the ``plans`` or ``streaming`` modules whose
parameters start with ``(spark, data_dir)``. The result is shown, or written
as Parquet to ``--out`` (a new folder).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

MODULES = ["tallyfit.plans.books", "tallyfit.plans.life", "tallyfit.plans.cars", "tallyfit.plans.listings",
           "tallyfit.streaming.words", "tallyfit.streaming.life", "tallyfit.streaming.listings"]


def jobs() -> dict:
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[attr] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tallyfit", description="Run one tallyfit job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the <table>.parquet datasets")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=40, help="rows to show when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet into this new folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the launcher's")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:45s} {(inspect.getdoc(fn) or '').splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; use --list")
    from tallyfit.session import build_session
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
