"""Run one job from the command line.

    python -m billspark list
    python -m billspark <job> <data_dir> [--show N] [--out PATH] [--master URL]

``--out`` writes the result as Parquet to a new path; without it the first
rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from billspark.plans import (analytics, claims, io, ledger, masterdata, numbering, pricing,
                             quality, reports, statements, streams)
from billspark.session import build_session

MODULES = (reports, claims, numbering, pricing, masterdata, quality, ledger, analytics, io,
           statements, streams)


def jobs() -> dict:
    """Every job of ``(spark, data_dir)`` in the plans that needs no other argument."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = all(p.default is not p.empty for p in params[2:])
            if (fn.__module__ == module.__name__ and runnable
                    and [p.name for p in params[:2]] == ["spark", "data_dir"]):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="billspark")
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            print(name)
        return
    spark = build_session(args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
