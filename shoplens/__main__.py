"""Command line: list the named queries or run one and write its result.

    python -m shoplens list
    python -m shoplens run hourly_top_items --tables /data/shop --out /data/out/top \
        [--format parquet] [--master local[*]]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shoplens.plans.catalog import named_queries
from shoplens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run a named query and write its result")
    run.add_argument("query")
    run.add_argument("--tables", required=True, help="folder holding the tables as parquet")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    queries = named_queries()
    if args.command == "list":
        for name in sorted(queries):
            doc = (inspect.getdoc(queries[name]) or "").split("\n")[0]
            print(f"{name}\t{doc}")
        return 0
    if args.query not in queries:
        print(f"unknown query {args.query!r}; see 'python -m shoplens list'", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    queries[args.query](spark, args.tables).write.mode("overwrite").format(args.format) \
        .save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
