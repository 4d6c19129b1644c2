"""Command line: run the warehouse flows against a folder of source extracts.

    python -m tallyhouse ingest SOURCE WAREHOUSE [--lo D] [--hi D] [--days N]
    python -m tallyhouse backfill SOURCE WAREHOUSE --lo D --hi D [--days N]
    python -m tallyhouse incremental SOURCE WAREHOUSE [--as-of D]
    python -m tallyhouse refresh SOURCE WAREHOUSE [--lo D] [--hi D]

ingest loads every table (order_detail into day partitions, replacing the
range), backfill loads and reconciles one range window by window,
incremental loads the days after the warehouse's high-water mark up to
--as-of (default today) and then refreshes the marts for them, and refresh
loads, reconciles and publishes both marts. Each prints its audit or
publication rows. The master and cluster settings come from spark-submit or
the environment; --cores runs locally instead.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from tallyhouse.functions.dates import as_date
from tallyhouse.plans.defaults import WINDOW_DAYS


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m tallyhouse", description="Load the retail warehouse and publish its marts.")
    p.add_argument("--cores", type=int, default=None, help="run in local mode on this many cores")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("ingest", "backfill", "incremental", "refresh"):
        s = sub.add_parser(name)
        s.add_argument("source", help="folder with one <table>.parquet per source table")
        s.add_argument("warehouse", help="warehouse root folder (shared storage on a cluster)")
        if name == "incremental":
            s.add_argument("--as-of", default=None, help="last day to load (default: today)")
        else:
            s.add_argument("--lo", default=None, help="first trans_date, yyyy-MM-dd")
            s.add_argument("--hi", default=None, help="last trans_date, yyyy-MM-dd")
        if name in ("ingest", "backfill"):
            s.add_argument("--days", type=int, default=WINDOW_DAYS, help="load window size in days")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from tallyhouse.plans.loads import DEFAULT_MANIFEST, Warehouse, backfill, ingest_tables
    from tallyhouse.plans.refresh import incremental_refresh, refresh_marts
    from tallyhouse.session import build_session
    from tallyhouse.sources.tables import SourceTables

    spark = build_session("tallyhouse", cores=args.cores)
    tables = SourceTables(spark, args.source)
    wh = Warehouse(args.warehouse)
    if args.command == "ingest":
        out = ingest_tables(spark, tables.table, wh, DEFAULT_MANIFEST, as_date(args.lo), as_date(args.hi), args.days)
    elif args.command == "backfill":
        if args.lo is None or args.hi is None:
            raise SystemExit("backfill needs --lo and --hi")
        out = backfill(tables.order_detail, wh, "order_detail", "trans_date", as_date(args.lo), as_date(args.hi), args.days)
    elif args.command == "incremental":
        out = incremental_refresh(spark, tables.table, wh, as_date(args.as_of) or dt.date.today())
    else:
        out = refresh_marts(spark, tables.table, wh, as_date(args.lo), as_date(args.hi))
    rows = out.collect()
    for r in rows:
        print("\t".join("" if v is None else str(v) for v in r))
    failed = [r for r in rows if "matches" in r.asDict() and not r["matches"]]
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
