"""The fetch job with a made-up transport, and plan properties of the load.

The transport below is made up for the test: it answers from a small dict and
fails the first attempt of one request with 429.
"""

from __future__ import annotations

import datetime as dt
import json
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from starload import schemas as S
from starload.jobs import load_jobs
from starload.plans.staging import Staging
from starload.sources import http

DAY = dt.date(2024, 3, 9)

# The Python workers cannot import this test module, so its classes travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeTransport:
    def __init__(self, bodies):
        self.bodies = bodies

    def __call__(self, kind, key, request, share=1):
        at = dt.datetime(2024, 3, 9, 12, tzinfo=dt.timezone.utc)
        body = self.bodies.get(int(key))
        if body is None:
            return [(404, '{"success": false}', at)]
        attempts = []
        if int(key) == 2:
            attempts.append((429, '{"status_code": 25}', at))
        attempts.append((200, json.dumps(body), at + dt.timedelta(seconds=len(attempts))))
        return attempts


def test_fetch_lands_every_attempt_and_staging_picks_the_retry(spark):
    bodies = {1: {"popularity": 1.0}, 2: {"popularity": 2.0}}
    requests = spark.createDataFrame([(DAY, 1), (DAY, 2), (DAY, 2), (DAY, 3)], "run_date date, movie_id bigint")
    landed = http.fetch(requests, S.MOVIE, FakeTransport(bodies), partitions=2).cache()
    rows = landed.collect()
    assert sorted((r.movie_id, r.status) for r in rows) == [(1, 200), (2, 200), (2, 429), (3, 404)]
    assert len({r.fetch_id for r in rows}) == 4
    empty = spark.createDataFrame([], S.landed_schema(S.LISTING))
    st = Staging(empty, landed, spark.createDataFrame([], S.landed_schema(S.PERSON)))
    assert sorted((r.movie_id, r.popularity, r.responses) for r in st.details.collect()) == [(1, 1.0, 1), (2, 2.0, 2)]
    landed.unpersist()


def test_listing_source_splits_pages_into_ranges():
    reader = http.ListingReader({"pages": "25", "pagesPerPartition": "10", "baseUrl": "http://example.invalid", "runDate": "2024-03-09"}, None)
    assert [(p.first, p.last) for p in reader.partitions()] == [(1, 10), (11, 20), (21, 25)]
    t = http.HttpTransport("http://example.invalid/3")
    assert t.url(S.MOVIE, 7) == "http://example.invalid/3/movie/7?language=es&append_to_response=credits,watch/providers"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_new_rows_is_an_anti_join_reading_only_keys(spark, sf001):
    plan = _plan(load_jobs.new_movies(spark, sf001))
    assert "LeftAnti" in plan
    assert "ReadSchema: struct<movie_id:bigint>" in plan


def test_daily_staging_prunes_run_dates_at_the_scan(spark, sf001):
    st = Staging.from_tables(spark, sf001, run_dates=["2024-03-02"])
    plan = _plan(st.fact)
    assert "PushedFilters: [In(run_date" in plan or "PushedFilters: [IsNotNull(run_date), EqualTo(run_date" in plan


def test_no_python_after_the_fetch(spark, sf001):
    plan = _plan(load_jobs.load_report(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_stored_facts_read_with_date_partition_filter(spark, tmp_path):
    from starload.sources.warehouse import Warehouse

    wh = Warehouse(spark, root=str(tmp_path / "wh"))
    wh.append("fact", spark.createDataFrame([(1, 2, DAY, 1.0, 3, 4.0, 5.0)], S.FACT))
    plan = _plan(wh.read("fact").where(F.col("snapshot_date") == F.lit(DAY)))
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan


def test_listing_churn_against_sets(spark, sf001):
    from starload.jobs import report_jobs, staging_jobs

    slots = staging_jobs.unnest_listing(spark, sf001).where("movie_id IS NOT NULL").collect()
    by_date = {}
    for r in slots:
        by_date.setdefault(r.run_date, set()).add(r.movie_id)
    dates = sorted({r.run_date for r in staging_jobs.unnest_listing(spark, sf001).collect()})
    want = set()
    for i, d in enumerate(dates):
        now = by_date.get(d, set())
        prev = by_date.get(dates[i - 1], set()) if i else set()
        want.add((d, dates[i - 1] if i else None, len(now), len(now - prev), len(prev - now), len(now & prev)))
    got = {tuple(r) for r in report_jobs.listing_churn(spark, sf001).collect()}
    assert got == want


def test_listing_source_registers_and_reads_through_spark(spark):
    http.register(spark)
    df = (
        spark.read.format("catalogue_listing")
        .option("baseUrl", "http://example.invalid")
        .option("runDate", "2024-03-09")
        .option("pages", "0")
        .load()
    )
    assert df.schema == S.landed_schema(S.LISTING)
    assert df.count() == 0
