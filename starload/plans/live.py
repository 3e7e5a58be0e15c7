"""A day's run against the live API: fetch the listing, details and people, store every answer, load the star tables.

Each answer is stored before anything is read from it, failed ones too. What to
ask next is always derived from the stored responses: a request that has a
usable answer is never sent again, so running a day once more fetches only what
failed or is missing.
"""

from __future__ import annotations

import datetime as dt
import itertools
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas as S
from starload.plans import load as LD
from starload.plans.staging import ListingIncomplete, Staging
from starload.session import exists
from starload.sources import http
from starload.sources import landed as L
from starload.sources.warehouse import Warehouse

KINDS = [S.LISTING, S.MOVIE, S.PERSON]
# An unusable answer is followed by at most five more tries.
ATTEMPTS = 6

# Beyond this many requests, every stored answer of their dates is decoded rather than looked up first.
LOOKED_UP = 5_000_000

# Sends requests (run_date, the kind's key, and attempt counted from 1) and returns their answers as landed rows.
Fetch = Callable[[DataFrame, str], DataFrame]


def over_http(transport: http.Transport, partitions: int = 8) -> Fetch:
    """Sends requests from the executors with the given transport."""
    return lambda requests, kind: http.fetch(requests, kind, transport, partitions)


class Landing:
    """The stored responses: one Parquet table for each kind in a folder, which only grows.

    New tables are partitioned by run date, so a run reads the responses of its own dates only. A table that was made
    without partitions keeps its form.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        for kind in KINDS:
            if not exists(spark, self.path(kind)):
                self.add(kind, spark.createDataFrame([], S.landed_schema(kind)))

    def path(self, kind: str) -> str:
        return f"{self.root}/{S.LANDED_NAMES[kind]}.parquet"

    def read(self, kind: str, dates: list | None = None) -> DataFrame:
        """The stored responses, of the given run dates or of all."""
        rows = L.read_landed(self.spark, self.path(kind), kind)
        return rows if dates is None else rows.where(F.col("run_date").isin([F.lit(d).cast("date") for d in dates]))

    def answers_to(self, kind: str, requests: DataFrame) -> DataFrame:
        """The stored responses that answer the given requests, decoded; other bodies are not parsed."""
        stored = self.read(kind, dates_of(requests))
        wanted = requests.select("run_date", S.REQUEST_KEY[kind]).distinct()
        if wanted.count() <= LOOKED_UP:
            stored = stored.join(F.broadcast(wanted), ["run_date", S.REQUEST_KEY[kind]], "left_semi")
        return L.decode(stored, kind)

    def add(self, kind: str, answers: DataFrame) -> None:
        writer = answers.select(*S.landed_schema(kind).fieldNames()).write.mode("append")
        if not exists(self.spark, f"{self.path(kind)}/*.parquet"):
            writer = writer.partitionBy("run_date")
        writer.parquet(self.path(kind))

    def staging(self, pages: DataFrame, **kw) -> Staging:
        """Staged tables over what is stored now, with no listing pages but the given ones."""
        listing = self.read(S.LISTING).join(pages, ["run_date", "page"], "left_semi")
        return Staging(listing, self.read(S.MOVIE), self.read(S.PERSON), **kw)

    def answered(self, kind: str, requests: DataFrame) -> DataFrame:
        """The requests with ``answers``, how many are stored, and ``served``, whether one of them is usable."""
        key = S.REQUEST_KEY[kind]
        stored = self.answers_to(kind, requests).groupBy("run_date", F.col("request_key").alias(key))
        stored = stored.agg(F.count_distinct("fetch_id").alias("answers"), F.max("usable").alias("served"))
        found = requests.join(stored, ["run_date", key], "left")
        return found.withColumns({"answers": F.coalesce("answers", F.lit(0)).cast("int"), "served": F.coalesce("served", F.lit(False))})

    def unserved(self, kind: str, requests: DataFrame) -> DataFrame:
        """The requests without a usable stored answer."""
        return self.answered(kind, requests).where("not served").drop("answers", "served")


def dates_of(rows: DataFrame) -> list:
    """The run dates among the rows, in order."""
    return sorted(r.run_date for r in rows.select("run_date").where("run_date is not null").distinct().collect())


def ask(
    landing: Landing,
    kind: str,
    requests: DataFrame,
    fetch: Fetch,
    work_dir: str,
    attempts: int = ATTEMPTS,
    pause: float = 0.0,
    in_all: bool = False,
) -> DataFrame:
    """Send the requests that have no usable answer yet, store all answers, and repeat for those still without one.

    The requests of each attempt are written under work_dir first, and only their answers are looked at for the next. It ends
    when all are served, after the given attempts, or when an attempt brings no answer. With
    in_all, answers stored before count as attempts too, so a request that keeps failing is given up for good. pause is
    the wait in seconds before the second attempt; it doubles each time.
    Returns the distinct requests.
    """
    asked = LD.materialize(requests.select("run_date", S.REQUEST_KEY[kind]).distinct(), f"{work_dir}/{kind}-requests")
    dates = dates_of(asked)
    stored, open_requests = landing.read(kind, dates).count(), asked
    for attempt in range(1, attempts + 1):
        todo = landing.answered(kind, open_requests).where("not served")
        if in_all:
            todo = todo.where(F.col("answers") < attempts)
        todo = todo.withColumn("attempt", F.col("answers") + 1).drop("answers", "served")
        todo = LD.materialize(todo, f"{work_dir}/{kind}-attempt-{attempt}")
        if todo.isEmpty():
            break
        open_requests = todo.drop("attempt")
        if attempt > 1 and pause:
            time.sleep(pause * 2 ** (attempt - 2))
        landing.add(kind, fetch(todo, kind))
        before, stored = stored, landing.read(kind, dates).count()
        if stored == before:
            break
    return asked


def crawl_listing(landing: Landing, run_dates: list, fetch: Fetch, work_dir: str, **tries) -> DataFrame:
    """Fetch the whole listing of the run dates: page 1 first, then every page that an answer announces.

    An answer's total_pages announces the pages up to that number. Later answers may announce more, so this goes on
    until every announced page has been asked for. Pages served before are not fetched again. Returns run_date and page
    of every page asked for.
    """
    days = [d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in run_dates]
    pages = landing.spark.createDataFrame([(d, 1) for d in days], "run_date date, page int")
    asked = pages.where("false")
    for turn in itertools.count(1):
        new = LD.materialize(pages.join(asked, ["run_date", "page"], "left_anti"), f"{work_dir}/pages-{turn}")
        if new.isEmpty():
            return asked
        asked = asked.unionByName(ask(landing, S.LISTING, new, fetch, f"{work_dir}/turn-{turn}", **tries))
        answers = L.decode(landing.read(S.LISTING, days), S.LISTING).where("usable and payload.total_pages > 0")
        last = answers.groupBy("run_date").agg(F.max("payload.total_pages").cast("int").alias("last"))
        pages = last.select("run_date", F.explode(F.sequence(F.lit(1), "last")).alias("page"))


def crawl_report(landing: Landing, pages: DataFrame) -> DataFrame:
    """Per listing page with a stored answer: attempts, served, the page count it announced, and its items."""
    chosen = Staging(landing.read(S.LISTING, dates_of(pages)), landing.read(S.MOVIE), landing.read(S.PERSON)).pages
    announced = F.when(F.col("total_pages") > 0, F.col("total_pages"))
    return chosen.join(pages, ["run_date", "page"], "left_semi").select(
        "run_date", "page", F.col("responses").cast("int").alias("attempts"), F.col("fetch_id").isNotNull().alias("served"),
        announced.alias("announced"), F.when(F.col("item_count") >= 0, F.col("item_count")).alias("items"),
    )


def fetch_days(
    landing: Landing, pages: DataFrame, run_dates: list, fetch: Fetch, work_dir: str, limit: int | None = None, **tries
) -> dict[str, DataFrame]:
    """Fetch what the stored responses lack of the given listing pages, their movies and those movies' first directors.

    pages has run_date and page. limit takes only the first slots of each run
    date. Returns the distinct requests of each kind, sent now or served before.
    """
    asked = {S.LISTING: ask(landing, S.LISTING, pages, fetch, work_dir, **tries)}
    slots = landing.staging(asked[S.LISTING], run_dates=run_dates, limit=limit).slots
    asked[S.MOVIE] = ask(landing, S.MOVIE, slots.where(F.col("movie_id").isNotNull()), fetch, work_dir, **tries)
    details = landing.staging(pages, run_dates=run_dates).details.join(asked[S.MOVIE], ["run_date", "movie_id"], "left_semi")
    asked[S.PERSON] = ask(landing, S.PERSON, http.person_requests(details), fetch, work_dir, **tries)
    return asked


def served_dates(landing: Landing, pages: DataFrame) -> list:
    """The run dates all of whose listing pages have a usable stored answer, in order."""
    failing = landing.unserved(S.LISTING, pages).select("run_date")
    return dates_of(pages.join(failing, "run_date", "left_anti"))


def run_day(
    landing: Landing, warehouse: Warehouse, pages: DataFrame, run_date, fetch: Fetch, work_dir: str, limit: int | None = None, **tries
) -> DataFrame:
    """Fetch a run date's listing pages, details and people, then load them into the warehouse.

    Returns a row for each response table (requests, requests left unserved,
    answers stored by this run) and each star table (rows appended). Raises
    ListingIncomplete, before anything is loaded, when a page stays unserved;
    the answers are kept, and the next run asks only for the rest.
    """
    before = {kind: landing.read(kind, [run_date]).count() for kind in KINDS}
    asked = fetch_days(landing, pages, [run_date], fetch, work_dir, limit, **tries)
    if not landing.unserved(S.LISTING, asked[S.LISTING]).isEmpty():
        raise ListingIncomplete(f"a listing page of {run_date} has no usable response")
    fetched = [
        (S.LANDED_NAMES[kind], asked[kind].count(), landing.unserved(kind, asked[kind]).count(), landing.read(kind, [run_date]).count() - before[kind])
        for kind in KINDS
    ]
    staged = landing.staging(asked[S.LISTING], run_dates=[run_date], limit=limit)
    loaded = LD.run_snapshot(staged, warehouse, f"{work_dir}/load", run_date)
    answers = landing.spark.createDataFrame(fetched, "table_name string, requests bigint, unserved bigint, rows_written bigint")
    appended = loaded.select("table_name", F.col("added").alias("rows_written")).replace(S.STORED_NAMES, subset=["table_name"])
    return answers.unionByName(appended, allowMissingColumns=True)


def load_days(landing: Landing, warehouse: Warehouse, pages: DataFrame, work_dir: str, load_id: int | None = None) -> LD.LoadResult:
    """Load every run date whose listing pages are all served; the others wait until they are fetched again."""
    dates = served_dates(landing, pages)
    return LD.load(landing.staging(pages, run_dates=dates), warehouse, work_dir, dates=dates, load_id=load_id)
