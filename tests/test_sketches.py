"""The sketch-based reports against exact answers computed here."""

from __future__ import annotations

import math

from starload.jobs import report_jobs, staging_jobs


def test_distinct_movies_within_five_percent(spark, sf001):
    slots = staging_jobs.unnest_listing(spark, sf001).collect()
    exact = {}
    count = {}
    for r in slots:
        count[r.run_date] = count.get(r.run_date, 0) + 1
        if r.movie_id is not None:
            exact.setdefault(r.run_date, set()).add(r.movie_id)
    for r in report_jobs.approx_distinct_listed_movies(spark, sf001).collect():
        truth = len(exact.get(r.run_date, ()))
        assert abs(r.distinct_movies - truth) <= 0.05 * truth
        assert r.slots == count[r.run_date]


def _quantile(values, q):
    values = sorted(values)
    return values[max(0, math.ceil(q * len(values)) - 1)]


def test_popularity_quantiles_within_five_percent(spark, sf001):
    per_date = {}
    for r in staging_jobs.fact_snapshot(spark, sf001).collect():
        if r.popularity is not None:
            per_date.setdefault(r.snapshot_date, []).append(r.popularity)
    got = report_jobs.approx_popularity_quantiles(spark, sf001).collect()
    assert {r.snapshot_date for r in got} == set(per_date)
    for r in got:
        values = per_date[r.snapshot_date]
        assert r.rows == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            truth = _quantile(values, q)
            assert abs(est - truth) <= 0.05 * abs(truth)
