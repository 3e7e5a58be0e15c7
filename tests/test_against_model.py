"""The Spark jobs against a plain-Python model of the same rules, on whole tables."""

from __future__ import annotations

import pytest

from starload.jobs import staging_jobs as J
from tests.rule_model import Model


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, Model(folder)


def test_decode_payloads(spark, case):
    folder, model = case
    assert rows(J.decode_payloads(spark, folder)) == model.decode_rows()


def test_unnest_listing(spark, case):
    folder, model = case
    assert rows(J.unnest_listing(spark, folder)) == model.unnest()


def test_source_movie_details(spark, case):
    folder, model = case
    assert rows(J.source_movie_details(spark, folder)) == model.source_movie_details()


def test_source_people(spark, case):
    folder, model = case
    assert rows(J.source_people(spark, folder)) == model.source_people()


def test_rejected_rows(spark, case):
    folder, model = case
    got = {(r.run_date, r.page, r.pos, r.movie_id, tuple(r.reasons)) for r in J.rejected_rows(spark, folder).collect()}
    assert got == model.rejected()


def test_accepted_plus_rejected_equal_slots(spark, case):
    folder, model = case
    slots = J.unnest_listing(spark, folder).count()
    accepted = J.enriched_movies(spark, folder).count()
    rejected = J.rejected_rows(spark, folder).count()
    assert accepted + rejected == slots == len(model.slots)


def test_dim_movie(spark, case):
    folder, model = case
    assert rows(J.dim_movie(spark, folder)) == model.dim_movie()


def test_dim_director(spark, case):
    folder, model = case
    assert rows(J.dim_director(spark, folder)) == model.dim_director()


def test_fact_snapshot(spark, case):
    folder, model = case
    assert rows(J.fact_snapshot(spark, folder)) == model.fact()


def test_distinct_rows(spark, case):
    import json

    folder, model = case
    cols = {
        "movie": ["movie_id", "title", "release_year", "listing_rating", "runtime", "language", "budget"],
        "director": ["director_id", "director_name", "birth_date", "birth_country"],
        "fact": ["movie_id", "director_id", "rating", "vote_count", "popularity", "revenue"],
    }
    want = {}
    for e in model.enriched():
        for table, names in cols.items():
            values = [e[c].isoformat() if hasattr(e[c], "isoformat") else e[c] for c in names]
            values = [float(v) if c in ("listing_rating", "budget", "rating", "popularity", "revenue") and v is not None else v
                      for c, v in zip(names, values)]
            key = (table, e["run_date"], json.dumps(values, ensure_ascii=False, separators=(",", ":")))
            want[key] = want.get(key, 0) + 1
    got = {(r.table_name, r.run_date, r.row_json): r.copies for r in J.distinct_rows(spark, folder).collect()}
    assert got == want
