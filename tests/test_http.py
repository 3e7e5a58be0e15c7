"""Retries, limits and landing of live requests, with made-up answers in place of the network."""

from __future__ import annotations

import datetime as dt
import io
import urllib.error

import pytest

from starload import schemas as S
from starload.sources import http


@pytest.fixture
def waits(monkeypatch):
    """The seconds slept, without sleeping."""
    slept = []
    monkeypatch.setattr(http.time, "sleep", slept.append)
    return slept


def answering(monkeypatch, *answers):
    """Let requests give these answers in turn: (status, text), or an error to raise."""
    left = list(answers)

    class Response(io.BytesIO):
        status = 200

    def urlopen(request, timeout):
        answer = left.pop(0)
        if isinstance(answer, Exception):
            raise answer
        status, text = answer
        if status != 200:
            raise urllib.error.HTTPError(request.full_url, status, "", {}, io.BytesIO(text.encode()))
        return Response(text.encode())

    monkeypatch.setattr(http.urllib.request, "urlopen", urlopen)
    return left


def attempts(transport):
    return [(status, body) for status, body, _ in transport(S.MOVIE, 5, {})]


def test_retries_until_success(monkeypatch, waits):
    answering(monkeypatch, (429, "slow down"), TimeoutError(), (200, "{}"))
    got = attempts(http.HttpTransport("http://catalogue.test", retries=3))
    assert got == [(429, "slow down"), (0, None), (200, "{}")]
    assert len(waits) == 2


def test_gives_up_after_the_last_retry_without_waiting(monkeypatch, waits):
    left = answering(monkeypatch, *[(503, "busy")] * 5)
    assert attempts(http.HttpTransport("http://catalogue.test", retries=2)) == [(503, "busy")] * 3
    assert len(left) == 2 and len(waits) == 2


def test_a_missing_movie_is_not_asked_again(monkeypatch, waits):
    answering(monkeypatch, (404, "none"))
    assert attempts(http.HttpTransport("http://catalogue.test", retries=2)) == [(404, "none")]
    assert waits == []


def test_listing_partitions_share_the_request_rate(monkeypatch, waits):
    answering(monkeypatch, *[(200, "{}")] * 3)
    options = {"baseUrl": "http://catalogue.test", "runDate": "2024-03-09", "pages": "12", "pagesPerPartition": "3",
               "requestsPerSecond": "2"}
    reader = http.ListingReader(options, S.landed_schema(S.LISTING))
    parts = reader.partitions()
    rows = list(reader.read(parts[1]))
    assert [(r[1], r[2], r[3]) for r in rows] == [(dt.date(2024, 3, 9), p, 200) for p in (4, 5, 6)]
    # Four tasks at two requests a second in all: each waits about two seconds between its own.
    assert all(1.5 < w <= 2.0 for w in waits[-2:])


def test_fetch_asks_once_for_each_request(spark):
    def transport(kind, key, request, share):
        return [(200, f'{{"id": {key}}}', dt.datetime(2024, 3, 9, 12, tzinfo=dt.timezone.utc))]

    requests = http.listing_requests(spark, "2024-03-09", 70)
    rows = http.fetch(requests.union(requests), S.LISTING, transport, partitions=1).collect()
    assert sorted(r.page for r in rows) == list(range(1, 71))
    assert len({r.fetch_id for r in rows}) == 70
