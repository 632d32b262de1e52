"""Run one job from the command line.

    python -m shelfwise JOB TABLE_FOLDER [--out PATH] [--master MASTER] [--show N]

The job reads ``<TABLE_FOLDER>/<table>.parquet`` and either writes its result as
Parquet to ``--out`` or prints its first rows. ``python -m shelfwise --list`` lists
the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from shelfwise.plans import catalog, lines, proxies, ratings, recommend, serving
from shelfwise.session import build_session

MODULES = (catalog, lines, proxies, ratings, recommend, serving)


def jobs() -> dict:
    """Every public ``(spark, folder)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "root"] and \
                    sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwise")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing table folder")
    spark = build_session(args.master)
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
