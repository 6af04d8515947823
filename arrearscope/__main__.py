"""Command line: run one query, or the whole daily job.

    python -m arrearscope query report_zone --exports /data/exports --show 50
    python -m arrearscope query report_zone --exports /data/exports --out /data/out/report_zone
    python -m arrearscope daily --exports /data/exports --out /data/published [--as-of 2025-11-28]
"""

from __future__ import annotations

import argparse
import inspect

from arrearscope.plans import daily, queries
from arrearscope.session import build_session


def _query_names() -> list[str]:
    return sorted(n for n, f in vars(queries).items()
                  if inspect.isfunction(f) and f.__module__ == queries.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="arrearscope")
    parser.add_argument("--master", default=None, help="Spark master; the launcher's setting when left out")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one query")
    q.add_argument("name", choices=_query_names())
    q.add_argument("--exports", required=True, help="folder holding <table>.parquet exports")
    q.add_argument("--as-of", default=None)
    q.add_argument("--out", default=None, help="write the result as Parquet here instead of showing it")
    q.add_argument("--show", type=int, default=20)
    d = sub.add_parser("daily", help="run the whole daily job")
    d.add_argument("--exports", required=True)
    d.add_argument("--out", required=True)
    d.add_argument("--as-of", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "daily":
        daily.daily_coverage_run(spark, args.exports, args.out, args.as_of).show(truncate=False)
        return
    fn = getattr(queries, args.name)
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.exports, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
