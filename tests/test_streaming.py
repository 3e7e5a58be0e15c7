"""Streams over landed responses give the batch result for late, changed and repeated responses.

All documents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from starload import schemas as S
from starload.session import run_dir
from starload.streaming.landed_stream import NewMovieStream, SnapshotFactStream

DAY1 = dt.date(2024, 3, 9)
DAY2 = dt.date(2024, 3, 10)
DETAIL = {
    "popularity": 1.5, "budget": 10, "revenue": 20, "vote_count": 30, "vote_average": 6.5, "runtime": 90,
    "spoken_languages": [{"name": "Español"}], "credits": {"crew": [{"id": 7, "name": "Person Seven", "job": "Director"}]},
}
PERSON = {"birthday": "1970-02-03", "place_of_birth": "Rosario, Argentina"}


def page(title):
    return {"results": [{"id": 1, "title": title, "release_date": "2021-05-14", "vote_average": 7.1}]}


def landed(spark, kind, rows):
    """rows: (fetch_id, run_date, days until it landed, key, body)."""
    full = [
        (f, d, key, 200, dt.datetime(d.year, d.month, d.day, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=late), json.dumps(body))
        for f, d, late, key, body in rows
    ]
    return spark.createDataFrame(full, S.landed_schema(kind))


class Arrivals:
    """Landing folders that a test adds files to, and streams over them."""

    def __init__(self, spark):
        self.spark = spark
        self.base = run_dir(spark, "test-arrivals")
        for kind in (S.LISTING, S.MOVIE, S.PERSON):
            self.land(kind, [])

    def land(self, kind, rows):
        landed(self.spark, kind, rows).coalesce(1).write.mode("append").parquet(f"{self.base}/in/{kind}")

    def stream(self, kind):
        return self.spark.readStream.schema(S.landed_schema(kind)).parquet(f"{self.base}/in/{kind}")

    def run(self, job, *kinds):
        job.start(*[self.stream(k) for k in kinds], f"{self.base}/checkpoint").awaitTermination()
        return job


def test_facts_follow_late_responses_and_can_go(spark):
    a = Arrivals(spark)
    listing = landed(spark, S.LISTING, [(1, DAY1, 0, 1, page("A")), (2, DAY2, 0, 1, page("A"))])

    def facts():
        job = a.run(SnapshotFactStream(spark, listing, f"{a.base}/out"), S.MOVIE, S.PERSON)
        return sorted((r.snapshot_date, r.popularity) for r in job.facts().collect())

    assert facts() == []
    a.land(S.MOVIE, [(1, DAY1, 0, 1, DETAIL), (2, DAY2, 0, 1, DETAIL), (2, DAY2, 0, 1, DETAIL)])
    assert facts() == []
    a.land(S.PERSON, [(1, DAY1, 0, 7, PERSON), (2, DAY2, 0, 7, PERSON)])
    assert facts() == [(DAY1, 1.5), (DAY2, 1.5)]
    a.land(S.MOVIE, [(3, DAY1, 6, 1, dict(DETAIL, popularity=2.5))])
    assert facts() == [(DAY1, 2.5), (DAY2, 1.5)]
    assert facts() == [(DAY1, 2.5), (DAY2, 1.5)]
    a.land(S.MOVIE, [(4, DAY1, 7, 1, dict(DETAIL, credits={"crew": []}))])
    assert facts() == [(DAY2, 1.5)]


def test_added_movies_take_the_earliest_date_however_late_it_lands(spark):
    a = Arrivals(spark)
    stored = spark.createDataFrame([(9, "Stored", 2000, 5.0, 80, "English", 1.0)], S.DIM_MOVIE)

    def titles():
        job = a.run(NewMovieStream(spark, stored, f"{a.base}/out"), S.LISTING, S.MOVIE, S.PERSON)
        return sorted((r.origin, r.title) for r in job.table().collect())

    a.land(S.LISTING, [(1, DAY1, 0, 1, page("First title")), (2, DAY2, 0, 1, page("Second title"))])
    a.land(S.MOVIE, [(2, DAY2, 0, 1, DETAIL)])
    a.land(S.PERSON, [(1, DAY1, 0, 7, PERSON), (2, DAY2, 0, 7, PERSON)])
    assert titles() == [("added", "Second title"), ("stored", "Stored")]
    a.land(S.MOVIE, [(1, DAY1, 6, 1, DETAIL)])
    assert titles() == [("added", "First title"), ("stored", "Stored")]


def test_bodies_are_parsed_once_and_dates_staged_from_their_fields(spark):
    a = Arrivals(spark)
    listing = landed(spark, S.LISTING, [(1, DAY1, 0, 1, page("A"))])
    a.land(S.MOVIE, [(1, DAY1, 0, 1, dict(DETAIL, overview="long " * 50))])
    a.land(S.PERSON, [(1, DAY1, 0, 7, PERSON)])
    a.run(SnapshotFactStream(spark, listing, f"{a.base}/out"), S.MOVIE, S.PERSON)
    stored = spark.read.parquet(f"{a.base}/out/landed")
    assert "body" not in stored.columns
    assert [r.popularity for r in stored.where("kind = 'movie'").select("movie.popularity").collect()] == [1.5]
