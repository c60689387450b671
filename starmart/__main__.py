"""Command line: ``python -m starmart refresh --tables DIR --root DIR``.

Runs one full refresh of ``DIR/country_docs.parquet`` (or, with ``--from-endpoints``, of what the enabled endpoints of
``DIR/endpoints.parquet`` deliver now, or, with ``--from-responses``, of their latest usable stored responses) into the versioned store at ``--root`` and
prints the report.  A failed run is retried once after five minutes by default, which is the
intended scheduling policy; a scheduler can call this command every twelve hours.  Missed runs
are not replayed: each run refreshes from the snapshot it finds.
"""

from __future__ import annotations

import argparse
import sys
import time


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m starmart")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="rebuild, validate and publish the star schema")
    r.add_argument("--tables", required=True, help="folder with <table>.parquet inputs")
    r.add_argument("--root", required=True, help="versioned output folder")
    source = r.add_mutually_exclusive_group()
    source.add_argument("--from-endpoints", action="store_true", help="fetch the enabled endpoints instead of country_docs")
    source.add_argument("--from-responses", action="store_true",
                        help="use stored endpoint responses instead of country_docs")
    r.add_argument("--set-aside", action="store_true", help="publish without the rows that break a rule, instead of refusing")
    r.add_argument("--retries", type=int, default=1)
    r.add_argument("--retry-delay", type=float, default=300.0, help="seconds between attempts")
    r.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    from starmart.plans.refresh import fetch_refresh, full_refresh
    from starmart.plans.salvage import salvage_refresh
    from starmart.session import build_session, materialize, spread
    from starmart.sources import responses
    from starmart.sources.documents import read_table

    spark = build_session(args.master, app_name="starmart-refresh")
    refresh = salvage_refresh if args.set_aside else full_refresh
    attempt = 0
    while True:
        try:
            if args.from_endpoints:
                report = fetch_refresh(spark, read_table(spark, args.tables, "endpoints"), args.root, refresh)
            elif args.from_responses:
                docs = responses.current_snapshot(
                    read_table(spark, args.tables, "api_responses"),
                    read_table(spark, args.tables, "endpoints")).select("seq", "raw")
                report = refresh(spark, spread(materialize(docs, "snapshot")), args.root)
            else:
                report = refresh(spark, spread(read_table(spark, args.tables, "country_docs")), args.root)
            report.show(truncate=False)
            published = all(row.published for row in report.collect())
            return 0 if published else 2
        except Exception as err:
            if attempt >= args.retries:
                print(f"refresh failed: {err}", file=sys.stderr)
                return 1
            attempt += 1
            time.sleep(args.retry_delay)


if __name__ == "__main__":
    sys.exit(main())
