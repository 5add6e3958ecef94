"""Command line: run the layered refresh or the demand model job on a cluster.

    python -m trendlake refresh <landed root> <lake root> [--as-of ISO] [--run-id UUID]
    python -m trendlake demand <landed root> <lake root> [--run-name NAME] [--as-of ISO]
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from trendlake.plans import demand, layers
from trendlake.sources.lake import Lake


def _as_of(text: str | None) -> datetime:
    if not text:
        return layers.DEFAULT_AS_OF
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trendlake")
    sub = parser.add_subparsers(dest="job", required=True)
    refresh = sub.add_parser("refresh", help="land, clean and curate the five feeds")
    refresh.add_argument("root")
    refresh.add_argument("lake")
    refresh.add_argument("--as-of")
    refresh.add_argument("--run-id")
    model = sub.add_parser("demand", help="build the training set, train, evaluate and log the run")
    model.add_argument("root")
    model.add_argument("lake")
    model.add_argument("--run-name", default="demand-refresh")
    model.add_argument("--as-of")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"trendlake-{args.job}").getOrCreate()
    lake = Lake(spark, args.lake)
    if args.job == "refresh":
        out = layers.layered_refresh(spark, args.root, args.run_id, _as_of(args.as_of), lake=lake)
    else:
        out = demand.demand_model_refresh(spark, args.root, args.run_name, _as_of(args.as_of), lake=lake)
    out.show(100, truncate=False)


if __name__ == "__main__":
    main()
