"""Run one query from the command line and print its first rows.

    python -m marketlens business_overview /data/marketplace
    python -m marketlens demand_forecast_by_state /data/marketplace --rows 50
    python -m marketlens --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from marketlens.plans import (
    advice,
    buyers,
    exports,
    feedback,
    forecasting,
    logistics,
    marketplace,
    records,
    release,
    segments,
)
from marketlens.streaming import queries as streaming

MODULES = (marketplace, segments, buyers, logistics, feedback, forecasting, advice, exports, records, release, streaming)


def catalogue() -> dict:
    """Every query function ``(spark, data_dir) -> DataFrame`` of the plan modules by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if not inspect.isfunction(fn) or fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters) == ["spark", "data_dir"] and sig.return_annotation == "DataFrame" and fn.__doc__:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m marketlens", description="Run one marketlens query.")
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the <table>.parquet tables")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the queries")
    args = parser.parse_args()
    queries = catalogue()
    if args.list or not args.query:
        for name, fn in sorted(queries.items()):
            print(f"{name}: {fn.__doc__.strip().splitlines()[0]}")
        return
    if args.query not in queries or not args.data_dir:
        parser.error(f"give a query from --list and a data folder (got {args.query!r})")
    spark = SparkSession.builder.appName(f"marketlens {args.query}").getOrCreate()
    queries[args.query](spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
