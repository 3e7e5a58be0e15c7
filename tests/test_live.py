"""The live run against a made-up API: each request sent once, every answer stored, the star tables loaded."""

from __future__ import annotations

import datetime as dt
import json
import sys

import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException

from starload import schemas as S
from starload.plans import live
from starload.plans.quarantine import quarantined, stored_changes
from starload.plans.staging import ListingIncomplete
from starload.sources import http
from starload.sources.warehouse import Warehouse
from starload.streaming import fetch_stream

DAY = dt.date(2024, 3, 9)
MEASURES = {"popularity": 1.5, "budget": 2.0, "revenue": 3.0, "vote_count": 4, "vote_average": 5.0, "runtime": 90}

# The Python workers cannot import this test module, so its classes travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class MadeUpApi:
    """Two pages with three movies by two directors. Requests in failing answer 503 until the attempt given there."""

    def __init__(self, failing):
        self.failing = failing

    def __call__(self, kind, key, request, share=1):
        at = dt.datetime(2024, 3, 9, 12, request["attempt"], tzinfo=dt.timezone.utc)
        if request["attempt"] < self.failing.get((kind, int(key)), 0):
            return [(503, "busy", at)]
        if kind == S.LISTING:
            ids = {1: [11, 12], 2: [13, 11]}[int(key)]
            body = {"results": [{"id": i, "title": f"T{i}", "release_date": "2001-02-03", "vote_average": 6.0} for i in ids]}
        elif kind == S.MOVIE:
            body = MEASURES | {"credits": {"crew": [{"id": 70 + int(key) % 2, "name": "D", "job": "Director"}]}}
        else:
            body = {"name": "D", "birthday": "1950-01-02", "place_of_birth": "Lima, Peru"}
        return [(200, json.dumps(body), at)]


def run(spark, folder, step, failing, **kw):
    landing = live.Landing(spark, f"{folder}/landing")
    warehouse = Warehouse(spark, root=f"{folder}/warehouse")
    fetch = live.over_http(MadeUpApi(failing), partitions=2)
    report = live.run_day(landing, warehouse, http.listing_requests(spark, DAY, 2), DAY, fetch, f"{folder}/{step}", **kw)
    return {r.table_name: (r.requests, r.unserved, r.rows_written) for r in report.collect()}, landing, warehouse


def test_every_request_is_sent_once_and_loaded(spark, tmp_path):
    got, landing, warehouse = run(spark, tmp_path, "first", {(S.MOVIE, 12): 3})
    assert got == {
        "listing_pages": (2, 0, 2), "movie_details": (3, 0, 5), "person_details": (2, 0, 2),
        "dw_movie": (None, None, 3), "dw_director": (None, None, 2), "dw_date": (None, None, 1), "dw_fact": (None, None, 3),
    }
    assert sorted((r.movie_id, r.status) for r in landing.read(S.MOVIE).collect()) == [(11, 200), (12, 200), (12, 503), (12, 503), (13, 200)]
    assert {r.movie_id for r in warehouse.read("fact").collect()} == {11, 12, 13}


def test_a_second_run_fetches_only_what_failed(spark, tmp_path):
    got, _, _ = run(spark, tmp_path, "first", {(S.MOVIE, 12): 9}, attempts=2)
    assert got["movie_details"] == (3, 1, 4) and got["dw_fact"] == (None, None, 2)
    got, _, warehouse = run(spark, tmp_path, "second", {})
    # The director of movie 12 is known, and asked for, only now.
    assert [got[t] for t in ("listing_pages", "movie_details", "person_details")] == [(2, 0, 0), (3, 0, 1), (2, 0, 1)]
    assert got["dw_fact"] == (None, None, 1) and warehouse.count("fact") == 3


def test_an_unserved_page_stops_the_run_before_loading(spark, tmp_path):
    with pytest.raises(ListingIncomplete):
        run(spark, tmp_path, "first", {(S.LISTING, 2): 9}, attempts=2)
    assert not (tmp_path / "warehouse").exists()


def test_a_limit_asks_only_for_its_movies(spark, tmp_path):
    got, _, _ = run(spark, tmp_path, "first", {}, limit=1)
    assert got["movie_details"] == (1, 0, 1) and got["person_details"] == (1, 0, 1) and got["dw_fact"] == (None, None, 1)


class GrowingListing:
    """Made-up listing pages of one movie each. Page 1 announces two pages, page 2 four; page 3 fails at first."""

    def __call__(self, kind, key, request, share=1):
        at = dt.datetime(2024, 3, 9, 12, request["attempt"], tzinfo=dt.timezone.utc)
        page = int(key)
        if page > 4:
            raise AssertionError(f"page {page} was never announced")
        if page == 3 and request["attempt"] == 1:
            return [(429, None, at)]
        return [(200, json.dumps({"total_pages": {1: 2, 2: 4, 3: 4, 4: -1}[page], "results": [{"id": page}]}), at)]


def test_the_listing_is_followed_to_its_last_announced_page(spark, tmp_path):
    landing = live.Landing(spark, f"{tmp_path}/landing")
    crawl = lambda step: live.crawl_listing(landing, [str(DAY)], live.over_http(GrowingListing(), partitions=2), f"{tmp_path}/{step}")
    pages = crawl("first")
    assert sorted(r.page for r in pages.collect()) == [1, 2, 3, 4]
    report = {r.page: (r.attempts, r.served, r.announced, r["items"]) for r in live.crawl_report(landing, pages).collect()}
    assert report == {1: (1, True, 2, 1), 2: (1, True, 4, 1), 3: (2, True, 4, 1), 4: (1, True, None, 1)}
    crawl("second")
    assert landing.read(S.LISTING).count() == 5  # served pages are not asked for again


def test_unserved_requests_read_only_their_own_dates(spark, tmp_path):
    landing = live.Landing(spark, f"{tmp_path}/landing")
    live.ask(landing, S.LISTING, http.listing_requests(spark, DAY, 2), live.over_http(MadeUpApi({}), partitions=2), f"{tmp_path}/work")
    plan = landing.unserved(S.LISTING, http.listing_requests(spark, DAY, 2))._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan
    assert [p.name for p in (tmp_path / "landing" / "listing_pages.parquet").glob("run_date=*")] == [f"run_date={DAY}"]


def test_rejected_slots_are_stored_until_a_later_load_takes_them_up(spark, tmp_path):
    slots = lambda: {(r.page, r.pos): (r.movie_id, r.reasons, r.state) for r in quarantined(stored_changes(warehouse)).collect()}
    _, _, warehouse = run(spark, tmp_path, "first", {(S.MOVIE, 12): 9}, attempts=2)
    assert slots() == {(1, 1): (12, ["bad_payload"], "open")}
    run(spark, tmp_path, "again", {(S.MOVIE, 12): 99}, attempts=1)
    assert warehouse.count("quarantine") == 1
    for step in ("third", "fourth"):
        run(spark, tmp_path, step, {})
        assert slots() == {(1, 1): (12, ["bad_payload"], "resolved")}
    assert warehouse.count("quarantine") == 2


def test_details_are_fetched_once_though_the_stream_stops_and_pages_repeat(spark, tmp_path):
    landing = live.Landing(spark, f"{tmp_path}/landing")
    listing = live.Landing(spark, f"{tmp_path}/source")
    source, send = listing.path(S.LISTING), live.over_http(MadeUpApi({(S.MOVIE, 12): 3, (S.PERSON, 71): 99}), partitions=2)

    def stops_before_people(requests, kind):
        if kind == S.PERSON:
            raise RuntimeError("stopped for the test")
        return send(requests, kind)

    def stream(fetch):
        pages = spark.readStream.schema(S.landed_schema(S.LISTING)).parquet(source)
        fetch_stream.start(pages, landing, fetch, f"{tmp_path}/work", f"{tmp_path}/checkpoint").awaitTermination()

    live.ask(listing, S.LISTING, http.listing_requests(spark, DAY, 1), send, f"{tmp_path}/one")
    with pytest.raises(StreamingQueryException):
        stream(stops_before_people)
    stream(send)
    live.ask(listing, S.LISTING, http.listing_requests(spark, DAY, 2), send, f"{tmp_path}/two")
    stream(send)
    made = {(r.kind, r.request_key): (r.attempts, r.fetch_id is not None) for r in fetch_stream.requests_made(listing.read(S.LISTING), landing).collect()}
    assert made == {
        (S.MOVIE, 11): (1, True), (S.MOVIE, 12): (3, True), (S.MOVIE, 13): (1, True), (S.PERSON, 70): (1, True), (S.PERSON, 71): (6, False),
    }


def test_only_answers_to_the_given_requests_are_decoded(spark, tmp_path):
    landing = live.Landing(spark, f"{tmp_path}/landing")
    asked = spark.createDataFrame([(DAY, 11), (DAY, 12), (DAY, 13)], "run_date date, movie_id long")
    live.ask(landing, S.MOVIE, asked, live.over_http(MadeUpApi({(S.MOVIE, 12): 3}), partitions=2), f"{tmp_path}/work")
    found = landing.answers_to(S.MOVIE, asked.where("movie_id = 12")).select("request_key", "usable").collect()
    assert sorted(tuple(r) for r in found) == [(12, False), (12, False), (12, True)]
