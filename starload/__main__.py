"""Command line: run a day live, load a landed day, backfill, or run any job and save its result.

    python -m starload live --api URL --tables DIR --warehouse DIR --date 2024-03-01 --limit 15
    python -m starload daily --tables DIR --warehouse DIR --date 2024-03-01 [--limit 15]
    python -m starload backfill --tables DIR --warehouse DIR
    python -m starload job NAME --tables DIR --out DIR

``--tables`` holds the landed responses (``listing_pages``, ``movie_details``,
``person_details`` as Parquet). ``--warehouse`` is the star schema's root; it is
created if absent and only ever appended to. Work files go under the
session's ``spark.checkpoint.dir``.

``live`` fetches the day's responses into ``--tables`` and then loads them. Run
again after a failure, it sends only the requests that have no usable answer
yet. The API key is read on the executors from the environment variable that
``--api-key-env`` names.
"""

from __future__ import annotations

import argparse

from starload.jobs import forecast_jobs, history_jobs, load_jobs, report_jobs, staging_jobs
from starload.plans import live
from starload.plans import load as LD
from starload.plans.staging import Staging
from starload.session import build_session, run_dir
from starload.sources import http
from starload.sources.warehouse import Warehouse


def _job(name: str):
    for module in (staging_jobs, load_jobs, report_jobs, history_jobs, forecast_jobs):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starload")
    sub = parser.add_subparsers(dest="command", required=True)
    fetched = sub.add_parser("live", help="fetch one run date from the API and load it")
    fetched.add_argument("--api", required=True)
    fetched.add_argument("--api-key-env")
    fetched.add_argument("--requests-per-second", type=float)
    fetched.add_argument("--tables", required=True)
    fetched.add_argument("--warehouse", required=True)
    fetched.add_argument("--date", required=True)
    fetched.add_argument("--limit", type=int, help="movies to load; without it, the whole listing")
    daily = sub.add_parser("daily", help="load one run date")
    daily.add_argument("--tables", required=True)
    daily.add_argument("--warehouse", required=True)
    daily.add_argument("--date", required=True)
    daily.add_argument("--limit", type=int)
    back = sub.add_parser("backfill", help="load every landed run date in order")
    back.add_argument("--tables", required=True)
    back.add_argument("--warehouse", required=True)
    job = sub.add_parser("job", help="run a job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "live":
        # Failed requests are sent again together, after a pause, so the transport itself does not retry.
        transport = http.HttpTransport(
            args.api, api_key_env=args.api_key_env, retries=0, requests_per_second=args.requests_per_second
        )
        landing, fetch, work = live.Landing(spark, args.tables), live.over_http(transport), run_dir(spark, "live")
        if args.limit is None:
            pages = live.crawl_listing(landing, [args.date], fetch, f"{work}/listing", pause=1.0)
        else:
            pages = http.listing_requests(spark, args.date, staging_jobs.pages_needed(args.limit))
        warehouse = Warehouse(spark, root=args.warehouse)
        live.run_day(landing, warehouse, pages, args.date, fetch, work, args.limit, pause=1.0).show(truncate=False)
    elif args.command == "daily":
        pages = None if args.limit is None else staging_jobs.pages_needed(args.limit)
        st = Staging.from_tables(spark, args.tables, run_dates=[args.date], limit=args.limit, pages=pages)
        wh = Warehouse(spark, root=args.warehouse)
        LD.run_snapshot(st, wh, run_dir(spark, "daily"), args.date).show(truncate=False)
    elif args.command == "backfill":
        wh = Warehouse(spark, root=args.warehouse)
        LD.backfill(spark, Staging.from_tables(spark, args.tables), wh, run_dir(spark, "backfill")).show(200, truncate=False)
    else:
        _job(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
