"""Run one named job from the command line.

    python -m mycoflow JOB DATA_DIR [--show N] [--out PATH] [--master URL]

Prints the first N rows (default 20) or, with ``--out``, writes the whole result as
Parquet to PATH. ``python -m mycoflow --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def jobs() -> dict:
    """Every job in ``mycoflow.plans``: public functions whose first two parameters are
    ``(spark, data_dir)``."""
    from .plans import accounts, catalogue, commands, community, reports, requests, specimens, streams, workflow
    found = {}
    for mod in (catalogue, specimens, requests, accounts, workflow, reports, community, commands, streams):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="python -m mycoflow", description=__doc__.splitlines()[0])
    ap.add_argument("job", nargs="?")
    ap.add_argument("data_dir", nargs="?")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--out")
    ap.add_argument("--master")
    ap.add_argument("--list", action="store_true")
    args = ap.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:38s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.data_dir:
        ap.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    from .session import apply_scale_settings, build_session
    spark = build_session(args.master)
    apply_scale_settings(spark, args.data_dir)
    df = table[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
