"""Fetches movie details and people continuously, as listing pages land.

Each micro-batch asks for the details of the movies that its listing pages name, and then for those movies' first
directors. What to ask is always held against the stored answers, so a batch that is replayed after a stop sends only
the requests that it had not finished, and a movie named again on a later page is not fetched again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import schemas as S
from starload.plans import live
from starload.sources import http
from starload.sources import landed as L


def listed_movies(listing: DataFrame) -> DataFrame:
    """run_date and movie_id of every movie that any usable listing response names."""
    usable = L.decode(listing, S.LISTING).where("usable")
    return usable.select("run_date", F.explode("payload.results.id").alias("movie_id")).where("movie_id is not null").distinct()


def fetch_listed(listing: DataFrame, landing: live.Landing, fetch: live.Fetch, work_dir: str, **tries) -> None:
    """Fetches what the stored answers lack of the listed movies and their first directors; failing requests end at last."""
    movies = live.ask(landing, S.MOVIE, listed_movies(listing), fetch, work_dir, in_all=True, **tries)
    if movies.isEmpty():
        return
    answers = L.choose(landing.answers_to(S.MOVIE, movies))
    details = answers.select("run_date", F.col("request_key").alias("movie_id"), "payload.director_id")
    live.ask(landing, S.PERSON, http.person_requests(details.join(movies, ["run_date", "movie_id"], "left_semi")), fetch, work_dir, in_all=True, **tries)


def start(listing: DataFrame, landing: live.Landing, fetch: live.Fetch, work_dir: str, checkpoint: str, trigger: dict | None = None, **tries):
    """Start fetching for a stream of landed listing pages; returns the StreamingQuery."""

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        fetch_listed(rows, landing, fetch, f"{work_dir}/batch-{batch_id}-{uuid.uuid4().hex[:8]}", **tries)

    writer = listing.writeStream.option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def requests_made(listing: DataFrame, landing: live.Landing) -> DataFrame:
    """Every request that the listing responses call for: kind, run_date, request_key, attempts and the usable answer's fetch_id."""
    details = L.choose(L.decode(landing.read(S.MOVIE), S.MOVIE))
    people = L.choose(L.decode(landing.read(S.PERSON), S.PERSON))
    movies = listed_movies(listing).withColumnRenamed("movie_id", "request_key")
    directors = details.join(movies, ["run_date", "request_key"], "left_semi").select("run_date", F.col("payload.director_id").alias("request_key"))
    out = None
    for kind, wanted, answers in ((S.MOVIE, movies, details), (S.PERSON, directors.where("request_key is not null").distinct(), people)):
        found = wanted.join(answers.select("run_date", "request_key", "responses", "fetch_id"), ["run_date", "request_key"], "left")
        rows = found.select(F.lit(kind).alias("kind"), "run_date", "request_key", F.coalesce("responses", F.lit(0)).cast("int").alias("attempts"), "fetch_id")
        out = rows if out is None else out.unionByName(rows)
    return out
