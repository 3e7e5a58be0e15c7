"""Summaries of periods, changes in the form of responses, compacted landings and checksums, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from starload import schemas as S
from starload.jobs import history_jobs as H
from starload.operators.checksums import checksums, differing_groups
from starload.plans.live import Landing
from starload.plans.staging import Staging

DAYS = [dt.date(2024, 3, d) for d in (1, 2, 5)]
NOON = dt.datetime(2024, 3, 9, 12, tzinfo=dt.timezone.utc)


def landed(spark, kind, rows):
    return spark.createDataFrame([(i, day, key, status, NOON + dt.timedelta(hours=i), body) for i, day, key, status, body in rows], S.landed_schema(kind))


def test_fields_that_appear_vanish_or_change_type_are_flagged(spark, tmp_path):
    bodies = [
        {"id": 1, "tags": [{"a": 1}, "x", None], "old": True, "maybe": None},
        {"id": "1", "tags": [], "new.er": {"deep": 1.5}, "maybe": 3},
        {"id": "2", "tags": []},
    ]
    rows = [(n, day, 1, 200, json.dumps(body)) for n, (day, body) in enumerate(zip(DAYS, bodies, strict=True))]
    rows += [rows[1], (7, DAYS[1], 2, 200, '{"id": null}'), (8, DAYS[1], 3, 500, '{"never": 1}'), (9, DAYS[1], 4, 200, '{"cut": ')]
    found = H.field_history({S.MOVIE: landed(spark, S.MOVIE, rows)}, str(tmp_path)).collect()
    got = {(DAYS.index(r.run_date), r.path): (r.types, r.responses, r.share, r.change) for r in found}
    assert got == {
        (0, "id"): (["number"], 1, 1.0, None), (0, "tags"): (["array"], 1, 1.0, None), (0, "tags.[]"): (["null", "object", "string"], 1, 1.0, None),
        (0, "tags.[].a"): (["number"], 1, 1.0, None), (0, "old"): (["boolean"], 1, 1.0, None), (0, "maybe"): (["null"], 1, 1.0, None),
        (1, "id"): (["null", "string"], 2, 1.0, "retyped"), (1, "tags"): (["array"], 1, 0.5, None), (1, "tags.[]"): ([], 0, 0.0, "lost"),
        (1, "tags.[].a"): ([], 0, 0.0, "lost"), (1, "old"): ([], 0, 0.0, "lost"), (1, "new.er"): (["object"], 1, 0.5, "new"),
        (1, "new.er.deep"): (["number"], 1, 0.5, "new"), (1, "maybe"): (["number"], 1, 0.5, None),
        (2, "id"): (["string"], 1, 1.0, None), (2, "tags"): (["array"], 1, 1.0, None), (2, "new.er"): ([], 0, 0.0, "lost"),
        (2, "new.er.deep"): ([], 0, 0.0, "lost"), (2, "maybe"): ([], 0, 0.0, "lost"),
    }


def test_every_period_is_estimated_within_five_percent(spark, sf001):
    slots = [(r.run_date, r.movie_id) for r in Staging.from_tables(spark, sf001).all_slots.select("run_date", "movie_id").collect()]
    days = sorted({day for day, _ in slots})
    found = {(r.from_date, r.to_date): (r.distinct_movies, r.slots) for r in H.distinct_movies_by_period(spark, sf001).collect()}
    assert set(found) == {(a, b) for a in days for b in days if a <= b}
    for (first, last), (distinct, count) in found.items():
        inside = [movie for day, movie in slots if first <= day <= last]
        exact = len(set(inside) - {None})
        assert count == len(inside) and abs(distinct - exact) <= 0.05 * exact


def test_compacted_landings_stage_the_same_tables(spark, odd, tmp_path):
    st = Staging.from_tables(spark, odd)
    tables = {S.LISTING: st.listing_landed, S.MOVIE: st.details_landed, S.PERSON: st.people_landed}
    once, twice = Landing(spark, f"{tmp_path}/once"), Landing(spark, f"{tmp_path}/twice")
    kept = H.compact(tables, once, f"{tmp_path}/work-1").count()
    copies = {kind: once.read(kind) for kind in tables}
    assert kept == sum(rows.count() for rows in copies.values()) < sum(rows.count() for rows in tables.values())
    again = H.compact(copies, twice, f"{tmp_path}/work-2")
    assert again.count() == kept and {r.landed for r in again.collect()} == {1}
    compacted = Staging(*copies.values())
    for table in ("dim_movie", "dim_director", "dim_date", "fact", "rejected"):
        before, after = (sorted(map(repr, getattr(s, table).collect())) for s in (st, compacted))
        assert before == after


def test_only_groups_with_other_rows_differ(spark):
    table = lambda *rows: spark.createDataFrame(rows, "day int, v string, n double")
    left = table((1, "a", 1.0), (1, "b", None), (2, "a", 1.0), (3, "a", 1.0), (3, "a", 1.0), (4, "x", 0.5))
    right = table((1, "b", None), (1, "a", 1.0), (2, "a", 2.0), (3, "a", 1.0), (5, "x", 0.5))
    assert sorted(r.day for r in differing_groups(left, right, "day", ["day", "v", "n"]).collect()) == [2, 3, 4, 5]
    parts = checksums(left.where("v = 'a'"), "day", ["day", "v", "n"]).unionByName(checksums(left.where("v != 'a'"), "day", ["day", "v", "n"]))
    added = {r.day: (r[1], r[2]) for r in parts.groupBy("day").agg({"rows": "sum", "hashes": "sum"}).select("day", "sum(rows)", "sum(hashes)").collect()}
    assert added == {r.day: (r.rows, r.hashes) for r in checksums(left, "day", ["day", "v", "n"]).collect()}


def test_odd_credits_keep_their_neighbours(spark):
    crew = [{"id": 7, "name": "D", "job": "Director"}, 5, {"name": "no id", "job": "x"}, {"id": "8"}, {"id": 7, "name": "later", "job": "Director"}, {"id": 9, "name": 3, "job": 4}]
    detail = {
        "popularity": 1.0, "budget": 1.0, "revenue": 1.0, "vote_count": 1, "vote_average": 1.0, "runtime": 1,
        "credits": {"crew": crew, "cast": [{"id": 9, "name": "A", "character": " B "}, {"id": 2**70}]},
    }
    listing = {"results": [{"id": 1, "title": "T", "release_date": "2001-01-01", "vote_average": 1.0}]}
    st = Staging(
        landed(spark, S.LISTING, [(n, day, 1, 200, json.dumps(listing)) for n, day in enumerate(DAYS)]),
        landed(spark, S.MOVIE, [(n, day, 1, 200, json.dumps(detail)) for n, day in enumerate(DAYS)]),
        landed(spark, S.PERSON, [(n, day, 7, 200, '{"name": "D", "birthday": null}') for n, day in enumerate(DAYS)]),
    )
    got = sorted((tuple(r) for r in H.credits(st).collect()), key=repr)
    assert got == [(1, "cast", 9, " B ", "A", DAYS[0], DAYS[2]), (1, "crew", 7, "Director", "D", DAYS[0], DAYS[2]), (1, "crew", 9, None, None, DAYS[0], DAYS[2])]
