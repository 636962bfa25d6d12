"""Command line: list the jobs, or run one over a folder of tables.

    python -m ledgerline list
    python -m ledgerline run statements.build_statement_facts /data/filings --out /data/out/facts
    python -m ledgerline run explore.top_companies /data/filings --show 10

A job is any public function in ``ledgerline.plans`` or ``ledgerline.streaming``
whose first two parameters are ``spark`` and ``tables_dir``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import ledgerline.plans
import ledgerline.streaming


def discover_jobs() -> dict[str, object]:
    jobs = {}
    for package in (ledgerline.plans, ledgerline.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                if name.startswith("_") or fn.__module__ != module.__name__:
                    continue
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    jobs[f"{info.name}.{name}"] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet to this path")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master when no session is configured")
    args = parser.parse_args(argv)

    jobs = discover_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2
    from ledgerline.session import build_session

    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
