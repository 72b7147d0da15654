"""Run one job over a folder of tables: ``python -m adfunnel JOB FOLDER [--out PATH] [--master URL]``.

The job's result is written as Parquet to ``--out`` (or shown when absent).
``python -m adfunnel --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from adfunnel.plans import (event_analytics, event_steps, fact_analytics, loading, maintenance, model_jobs,
                            operator_steps, publishing)
from adfunnel.session import build_session
from adfunnel.streaming import jobs as streams

MODULES = [publishing, loading, maintenance, event_steps, operator_steps, fact_analytics, event_analytics, model_jobs,
           streams]


def jobs() -> dict:
    """Every public function of the job modules that takes ``(spark, folder)``."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "folder")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m adfunnel", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job or missing folder; choose from: {', '.join(sorted(available))}")
    spark = build_session(args.master) if args.master else build_session()
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
