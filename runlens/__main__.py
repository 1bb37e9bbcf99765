"""Command line: run one job over a data folder and write its result as Parquet.

    python -m runlens <job> <data_dir> <output_path> [--as-of 2026-08-30T00:00:00] [--master local[8]]
    python -m runlens --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from runlens import jobs
from runlens.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="runlens", description="Run a runlens job and write its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in registry or not args.data_dir or not args.output:
        parser.error("give a known job, a data folder and an output path (see --list)")
    fn = registry[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    spark = build_session(f"runlens-{args.job}", args.master)
    fn(spark, args.data_dir, **kwargs).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
