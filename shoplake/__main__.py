"""Command line: ingest, run the daily refresh, or any job of the library.

    python -m shoplake ingest --database shop_db --url <JDBC url> --config <csv> --lake <folder>
    python -m shoplake refresh-landed --config <csv> --lake <folder>
    python -m shoplake refresh --data <landed tables> --warehouse <folder>
    python -m shoplake run shoplake.plans.gold:build_sales_summary --data <folder> [--out <folder>] [--show 20]

``ingest`` extracts the configured tables into the lake's landing zone, and
archives the batches that its tables hold already; it fails at the end if a
table failed.  ``refresh-landed`` applies what has landed since.

``run`` calls a function of (spark, folder) and writes its result as Parquet
to a new folder (``--out``) or prints the first rows.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib

from shoplake.plans.daily import ingest, lake_landing
from shoplake.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parses the command line and runs the chosen job."""
    ap = argparse.ArgumentParser(prog="shoplake")
    sub = ap.add_subparsers(dest="cmd", required=True)
    r = sub.add_parser("refresh", help="landed tables to silver and gold tables")
    r.add_argument("--data", required=True)
    r.add_argument("--warehouse", required=True)
    r.add_argument("--as-of", default="2024-07-01")
    i = sub.add_parser("ingest", help="source database to landed batches")
    for name in ("--database", "--url", "--config", "--lake"):
        i.add_argument(name, required=True)
    n = sub.add_parser("refresh-landed", help="new landed batches to silver and gold tables")
    n.add_argument("--config", required=True)
    n.add_argument("--lake", required=True)
    n.add_argument("--as-of", default=str(dt.date.today()))
    j = sub.add_parser("run", help="run one job given as module:function")
    j.add_argument("job")
    j.add_argument("--data", required=True)
    j.add_argument("--out")
    j.add_argument("--show", type=int, default=20)
    args = ap.parse_args(argv)

    spark = build_session()
    if args.cmd == "refresh":
        from shoplake.plans.refresh import refresh
        refresh(spark, args.data, args.warehouse, as_of=args.as_of).show(truncate=False)
        return
    if args.cmd == "ingest":
        from shoplake.sources import jdbc
        from shoplake.sources.config import read_config
        ingest(spark, args.lake, args.database, read_config(spark, args.config), lambda table: jdbc.read_table(spark, args.url, table))
        return
    if args.cmd == "refresh-landed":
        from shoplake.plans.refresh import refresh_landed
        from shoplake.sources.config import read_config
        folders = {r.tablename: r.targetpath for r in read_config(spark, args.config).where("is_active = 1").collect()}
        refresh_landed(spark, lake_landing(args.lake, folders), f"{args.lake}/warehouse", as_of=args.as_of).show(truncate=False)
        return
    module, _, name = args.job.partition(":")
    fn = getattr(importlib.import_module(module), name)
    df = fn(spark, args.data)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
