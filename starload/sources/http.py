"""Fetching the catalogue API and landing raw responses.

Requests go out from the executors, never from the Spark driver. Two shapes:

* ``ListingDataSource``: a Python data source whose partitions are ranges of
  listing pages, so ``spark.read.format("catalogue_listing")`` reads pages in
  parallel (``pages`` pages of one run date).
* ``fetch``: any DataFrame of requests (run date plus a key) is spread over a
  bounded number of partitions and fetched with ``mapInPandas``; detail and
  person lookups use it over the distinct keys, so each key is requested once.

Every attempt is landed as a row (fetch id, run date, key, status, landing
time, raw body): failed attempts stay visible to the health reports, and the
chosen-response rule picks the good retry. Retries are bounded, with
exponential back-off on 429, 5xx and transport errors. The rate limit is
shared out evenly over the partitions. The API key is read on the executors
from an environment variable and is never part of a URL column, a plan or a
landed row.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from starload import schemas as S

# Request paths of the three response kinds, relative to the API's base URL.
LISTING_PATH = "/discover/movie?language={language}&page={key}"
MOVIE_PATH = "/movie/{key}?language={language}&append_to_response=credits,watch/providers"
PERSON_PATH = "/person/{key}?language={language}"
PATHS = {S.LISTING: LISTING_PATH, S.MOVIE: MOVIE_PATH, S.PERSON: PERSON_PATH}
RETRY_STATUSES = {429, 500, 502, 503, 504}


class HttpTransport:
    """GET with bounded retries and a rate limit; picklable, so it ships to executors.

    A call returns every attempt as (status, body, landed_at); status 0 with a
    null body stands for a timeout or connection error.
    """

    def __init__(
        self,
        base_url: str,
        api_key_env: str | None = None,
        language: str = "es",
        timeout: float = 10.0,
        retries: int = 3,
        backoff: float = 1.0,
        requests_per_second: float | None = None,
    ):
        self.base_url = base_url.rstrip("/")
        self.api_key_env = api_key_env
        self.language = language
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff
        self.requests_per_second = requests_per_second
        self._last = 0.0

    def url(self, kind: str, key) -> str:
        return self.base_url + PATHS[kind].format(key=key, language=self.language)

    def _throttle(self, share: int) -> None:
        if not self.requests_per_second:
            return
        gap = share / self.requests_per_second
        wait = self._last + gap - time.monotonic()
        if wait > 0:
            time.sleep(wait)
        self._last = time.monotonic()

    def _once(self, url: str) -> tuple[int, str | None]:
        headers = {"Accept": "application/json"}
        if self.api_key_env and os.environ.get(self.api_key_env):
            headers["Authorization"] = f"Bearer {os.environ[self.api_key_env]}"
        req = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return 0, None

    def __call__(self, kind: str, key, request: dict, share: int = 1) -> list[tuple[int, str | None, dt.datetime]]:
        attempts = []
        for i in range(self.retries + 1):
            self._throttle(share)
            status, body = self._once(self.url(kind, key))
            attempts.append((status, body, dt.datetime.now(dt.timezone.utc)))
            if status not in RETRY_STATUSES and status != 0:
                break
            if i < self.retries:
                time.sleep(self.backoff * (2**i))
        return attempts


# Requests whose responses a task holds in memory before it hands them on.
REQUESTS_PER_GROUP = 32

Transport = Callable[[str, object, dict, int], list]


def _landed_frame(kind: str, rows: list) -> pd.DataFrame:
    key = S.REQUEST_KEY[kind]
    return pd.DataFrame(rows, columns=["fetch_id", "run_date", key, "status", "fetched_at", "body"])


def fetch(
    requests: DataFrame,
    kind: str,
    transport: Transport,
    partitions: int = 8,
) -> DataFrame:
    """Fetch every distinct (run_date, key) request and land each attempt.

    requests has run_date and the kind's key column; other columns are handed
    to the transport with the request. The result has the landed schema; fetch
    ids are hashes of the request and attempt, unique per attempt.
    """
    key = S.REQUEST_KEY[kind]
    todo = requests.dropDuplicates(["run_date", key]).repartition(partitions, "run_date", key)
    out_schema = S.landed_schema(kind)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), REQUESTS_PER_GROUP):
                rows = []
                for req in batch.iloc[start : start + REQUESTS_PER_GROUP].to_dict("records"):
                    for n, (status, body, at) in enumerate(transport(kind, req[key], req, partitions)):
                        rows.append((n, req["run_date"], req[key], int(status), at, body))
                yield _landed_frame(kind, rows)

    fetched = todo.mapInPandas(run, out_schema)
    return fetched.withColumn(
        "fetch_id",
        F.xxhash64(F.lit(kind), F.col("run_date"), F.col(key), F.col("fetched_at"), F.col("fetch_id")),
    )


def listing_requests(spark: SparkSession, run_date, pages: int) -> DataFrame:
    """One listing request per page 1..pages of a run date."""
    return spark.range(1, pages + 1).select(
        F.lit(run_date).cast("date").alias("run_date"), F.col("id").cast("int").alias("page")
    )


def detail_requests(chosen_pages: DataFrame) -> DataFrame:
    """One detail request per distinct listed movie of each run date."""
    items = chosen_pages.select("run_date", F.explode("results").alias("item"))
    return items.select("run_date", F.col("item.id").alias("movie_id")).where(F.col("movie_id").isNotNull()).distinct()


def person_requests(details: DataFrame) -> DataFrame:
    """One person request per distinct first director of each run date's chosen details."""
    return (
        details.where(F.col("director_id").isNotNull())
        .select("run_date", F.col("director_id").alias("person_id"))
        .distinct()
    )


def _attempt_id(run_date, key, at, n: int) -> int:
    """A stable 64-bit id of one attempt of one request."""
    text = f"{run_date.isoformat()}|{key}|{at.isoformat()}|{n}".encode()
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "big", signed=True)


class _PageRange(InputPartition):
    """Pages first to last, read beside as many other ranges as share the request rate."""

    def __init__(self, first: int, last: int, share: int):
        self.first = first
        self.last = last
        self.share = share


class ListingReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.options = options
        self.schema = schema

    def partitions(self):
        pages = int(self.options.get("pages", "1"))
        per = max(1, int(self.options.get("pagesPerPartition", "10")))
        starts = range(1, pages + 1, per)
        return [_PageRange(p, min(pages, p + per - 1), len(starts)) for p in starts] or [_PageRange(1, 0, 1)]

    def read(self, partition: _PageRange):
        o = self.options
        transport = HttpTransport(
            o["baseUrl"],
            api_key_env=o.get("apiKeyEnv"),
            language=o.get("language", "es"),
            retries=int(o.get("retries", "3")),
            requests_per_second=float(o["requestsPerSecond"]) if o.get("requestsPerSecond") else None,
        )
        run_date = dt.date.fromisoformat(o["runDate"])
        for page in range(partition.first, partition.last + 1):
            for n, (status, body, at) in enumerate(transport(S.LISTING, page, {}, partition.share)):
                yield (_attempt_id(run_date, page, at, n), run_date, page, status, at, body)


class ListingDataSource(DataSource):
    """Reads listing pages 1..``pages`` of a run date from the live API.

    Options: baseUrl, runDate (yyyy-MM-dd), pages, pagesPerPartition,
    language, retries, requestsPerSecond, apiKeyEnv (name of the environment
    variable holding the key on the executors).
    """

    @classmethod
    def name(cls) -> str:
        return "catalogue_listing"

    def schema(self):
        return S.landed_schema(S.LISTING)

    def reader(self, schema):
        return ListingReader(self.options, schema)


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("catalogue_listing")`` available."""
    spark.dataSource.register(ListingDataSource)
