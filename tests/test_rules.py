"""Per-value rules and the load sequence, on small documents written here.

All names, ids and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from starload import schemas as S
from starload.functions import expressions as X
from starload.plans import load as LD
from starload.plans.staging import ListingIncomplete, Staging
from starload.session import run_dir
from starload.sources.warehouse import Warehouse

DAY1 = dt.date(2024, 3, 9)
DAY2 = dt.date(2024, 3, 10)


def landed(spark, kind, rows):
    """rows: (fetch_id, run_date, key, status, body); fetched at noon UTC of the run date."""
    full = [
        (f, d, k, st, dt.datetime(d.year, d.month, d.day, 12, tzinfo=dt.timezone.utc), b if isinstance(b, str) or b is None else json.dumps(b))
        for f, d, k, st, b in rows
    ]
    return spark.createDataFrame(full, S.landed_schema(kind))


def listing_doc(*items):
    return {"page": 1, "results": list(items)}


HAPPY_ITEM = {"id": 1, "title": "El faro", "release_date": "2021-05-14", "vote_average": 7.1}
HAPPY_DETAIL = {
    "popularity": 88.5, "budget": 1000000, "revenue": 1441000001, "vote_count": 420, "vote_average": 7.125,
    "runtime": 101, "spoken_languages": [{"name": "Español"}, {"name": "English"}],
    "credits": {"crew": [
        {"id": 6, "name": "Person Six", "job": "Producer"},
        {"id": 7, "name": "Person Seven", "job": "Director"},
        {"id": 8, "name": "Person Eight", "job": "Director"},
    ]},
}
HAPPY_PERSON = {"birthday": "1970-02-03", "place_of_birth": "Rosario, Santa Fe, Argentina"}


def happy_staging(spark, day=DAY1, title="El faro", measures=None, items=None, people=None):
    item = dict(HAPPY_ITEM, title=title)
    detail = dict(HAPPY_DETAIL, **(measures or {}))
    listing = landed(spark, S.LISTING, [(day.toordinal(), day, 1, 200, listing_doc(*(items or [item])))])
    details = landed(spark, S.MOVIE, [(day.toordinal() * 10 + 1, day, 1, 200, detail)])
    persons = people or [(7, HAPPY_PERSON)]
    person_rows = [(day.toordinal() * 10 + 7 + i, day, pid, 200, body) for i, (pid, body) in enumerate(persons)]
    return Staging(listing, details, landed(spark, S.PERSON, person_rows))


def test_happy_path_tables(spark):
    st = happy_staging(spark)
    assert [tuple(r) for r in st.star("movie").collect()] == [(1, "El faro", 2021, 7.1, 101, "Español", 1000000.0)]
    assert [tuple(r) for r in st.star("director").collect()] == [(7, "Person Seven", dt.date(1970, 2, 3), "Argentina")]
    assert [tuple(r) for r in st.star("fact").collect()] == [(1, 7, DAY1, 7.125, 420, 88.5, 1441000001.0)]
    assert [tuple(r) for r in st.star("date").collect()] == [(DAY1, 2024, 3, 9)]


@pytest.mark.parametrize(
    "place, country",
    [("A, B, C", "C"), ("A", "A"), ("A,B", "A,B"), ("A, ", ""), ("A,  B", " B"), (" X, Y ", "Y "), (None, "N/A"), ("", "N/A")],
)
def test_birth_country(spark, place, country):
    df = spark.createDataFrame([(place,)], "p string")
    assert df.select(X.birth_country(F.col("p"))).first()[0] == country


@pytest.mark.parametrize(
    "text, year",
    [("2019-99-99", 2019), ("2021-05-14", 2021), ("", None), ("TBA", None), (None, None), ("20x9-01-01", None), ("201", None)],
)
def test_release_year(spark, text, year):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(X.release_year(F.col("d"))).first()[0] == year


@pytest.mark.parametrize(
    "langs, expected",
    [
        (None, "Desconocido"),
        ("absent", "Desconocido"),
        ([], "Desconocido"),
        ([{}], "Desconocido"),
        ([{"name": ""}], ""),
        ([{"name": None}], None),
        ([{"name": "Deutsch"}, {"name": "English"}], "Deutsch"),
        ([{"name": "Deutsch"}, "stray"], "Deutsch"),
        (["stray", {"name": "English"}], "Desconocido"),
    ],
)
def test_first_language(spark, langs, expected):
    body = {"runtime": 1} if langs == "absent" else {"spoken_languages": langs}
    df = spark.createDataFrame([(json.dumps(body),)], "b string")
    parsed = F.from_json("b", S.MOVIE_BODY)
    assert df.select(X.first_language(parsed["spoken_languages"])).first()[0] == expected


@pytest.mark.parametrize(
    "crew, expected",
    [
        (None, (None, 0)),
        ([], (None, 0)),
        ([{"id": 1, "name": "a", "job": "director"}, {"id": 2, "name": "b", "job": "Director "}], (None, 0)),
        ([{"id": 3, "name": "c", "job": "Assistant Director"}, {"id": 4, "name": "d", "job": "Director"}], (4, 1)),
        ([{"id": 5, "name": "e", "job": "Director"}, {"id": 6, "name": "f", "job": "Director"}], (5, 2)),
        (["stray", None, {"id": 5, "name": "e", "job": "Director"}, 7], (5, 1)),
    ],
)
def test_first_director(spark, crew, expected):
    body = {"credits": {"crew": crew}} if crew is not None else {}
    df = spark.createDataFrame([(json.dumps(body),)], "b string")
    crew_col = F.from_json("b", S.MOVIE_BODY)["credits"]["crew"]
    directors = X.directors_of(crew_col)
    r = df.select(F.get(directors, 0)["id"], F.coalesce(F.size(directors), F.lit(0))).first()
    assert tuple(r) == expected


@pytest.mark.parametrize(
    "text, ok", [("1970-02-03", True), ("1970-2-3", False), ("03/02/1970", False), ("2023-02-30", False), ("", False)]
)
def test_iso_date(spark, text, ok):
    df = spark.createDataFrame([(text,)], "d string")
    assert (df.select(X.iso_date(F.col("d"))).first()[0] is not None) == ok


@pytest.mark.parametrize(
    "value, text",
    [(7.1, "7.1"), (70800000.0, "70800000.0"), (1.0, "1.0"), (0.1 + 0.2, "0.30000000000000004"), (1e16, "1e+16"),
     (1.5e-05, "1.5e-05"), (-2.5, "-2.5"), (None, "null")],
)
def test_float_text(spark, value, text):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(X.float_text(F.col("v"))).first()[0] == text


def test_decode_reasons_and_choice(spark):
    # Made-up responses: a failed try, a truncated body, an HTML page, a null body and two good retries.
    d = DAY1
    rows = [
        (1, d, 5, 429, '{"status_code": 25}'),
        (2, d, 5, 200, '{"popularity": 1.0, "budg'),
        (3, d, 5, 502, "<html>bad gateway</html>"),
        (4, d, 5, 504, None),
        (5, d, 5, 200, json.dumps({"popularity": 2.0})),
        (6, d, 5, 200, json.dumps({"popularity": 3.0})),
        (6, d, 5, 200, json.dumps({"popularity": 3.0})),
        (7, d, 5, 200, "[1, 2]"),
    ]
    df = landed(spark, S.MOVIE, rows)
    st = Staging(landed(spark, S.LISTING, []), df, landed(spark, S.PERSON, []))
    from starload.sources.landed import choose, decoded_rows

    dec = {r.fetch_id: (r.usable, r.error) for r in decoded_rows(st.details_decoded).collect()}
    assert dec == {
        1: (False, "status"), 2: (False, "unparsable"), 3: (False, "status"), 4: (False, "status"),
        5: (True, None), 6: (True, None), 7: (False, "unparsable"),
    }
    chosen = choose(st.details_decoded).first()
    # Same landing time: the larger fetch id wins; copies of fetch 6 count once.
    assert chosen.fetch_id == 6 and chosen.payload.popularity == 3.0 and chosen.responses == 7


def test_only_one_json_object_is_usable(spark):
    # Made-up bodies: the first two are fine, the others hold more or less than one JSON object.
    bodies = [
        '{"a": 1}', ' {"a": {"b": []}} \n', '{"a": 1} {"b": 2}', '{"a": 1}}', '{"a": 1}, {"b": 2}', '{"a": 1}] {}',
        '{"a": 1}, {}] {}', "{'a': 1}", "7", "",
    ]
    people = landed(spark, S.PERSON, [(i, DAY1, i, 200, b) for i, b in enumerate(bodies)])
    st = Staging(landed(spark, S.LISTING, []), landed(spark, S.MOVIE, []), people)
    assert sorted(r.fetch_id for r in st.people_decoded.where("usable").collect()) == [0, 1]


def test_stray_listing_elements_keep_their_neighbours(spark):
    st = happy_staging(spark, items=["stray", HAPPY_ITEM, None, 5])
    assert [(r.pos, r.movie_id) for r in st.slots.orderBy("pos").collect()] == [(0, None), (1, 1), (2, None), (3, None)]
    assert [r.title for r in st.dim_movie.collect()] == ["El faro"]


@pytest.mark.parametrize(
    "runtime, value, failed",
    [
        (101, 101, []), (101.0, 101, []), (None, None, []), (2**31 - 1, 2**31 - 1, []), (2**31, None, ["runtime"]),
        (99999999999999999999, None, ["runtime"]), (-(10**60), None, ["runtime"]),
    ],
)
def test_integers_of_any_size(spark, runtime, value, failed):
    st = happy_staging(spark, measures={"runtime": runtime})
    row = st.conformed.first()
    assert (row.runtime, row.failed) == (value, failed)
    assert [r.reasons for r in st.rejected.collect()] == ([["bad_value"]] if failed else [])
    assert st.fact.count() == (0 if failed else 1)


def test_rejections(spark):
    items = [
        dict(HAPPY_ITEM, id=None),
        dict(HAPPY_ITEM, id=2, release_date=""),
        dict(HAPPY_ITEM, id=3, title="ñ" * 128),
        dict(HAPPY_ITEM, id=4),
    ]
    d = DAY1
    listing = landed(spark, S.LISTING, [(1, d, 1, 200, listing_doc(*items))])
    no_budget = {k: v for k, v in HAPPY_DETAIL.items() if k != "budget"}
    no_director = dict(HAPPY_DETAIL, credits={"crew": [{"id": 9, "name": "x", "job": "director"}]})
    details = landed(
        spark, S.MOVIE, [(2, d, 2, 200, no_budget), (3, d, 3, 200, HAPPY_DETAIL), (4, d, 4, 200, no_director)]
    )
    people = landed(spark, S.PERSON, [(5, d, 7, 200, {"place_of_birth": "A"})])
    got = {r.pos: r.reasons for r in Staging(listing, details, people).rejected.collect()}
    assert got == {
        0: ["null_key"],
        1: ["bad_payload", "bad_year", "missing_measure"],
        2: ["bad_payload", "bad_value"],
        3: ["no_director"],
    }


def test_first_listed_wins_and_repeats_use_slots(spark):
    items = [dict(HAPPY_ITEM, vote_average=7.1), dict(HAPPY_ITEM, vote_average=7.6)]
    st = happy_staging(spark, items=items)
    assert st.slots.count() == 2
    assert [r.listing_rating for r in st.dim_movie.collect()] == [7.1]
    limited = Staging(st.listing_landed, st.details_landed, st.people_landed, limit=1)
    assert limited.slots.count() == 1
    none = Staging(st.listing_landed, st.details_landed, st.people_landed, limit=0)
    assert none.slots.count() == 0


def _added(report):
    return {r.table_name: r.added for r in report.collect()}


def test_load_sequence(spark):
    base = run_dir(spark, "test-sequence")
    wh = Warehouse(spark, root=f"{base}/wh")
    day1 = LD.run_snapshot(happy_staging(spark), wh, f"{base}/w1", DAY1)
    assert _added(day1) == {"movie": 1, "director": 1, "date": 1, "fact": 1}
    again = LD.run_snapshot(happy_staging(spark, measures={"popularity": 99.0}), wh, f"{base}/w2", DAY1)
    assert _added(again) == {"movie": 0, "director": 0, "date": 0, "fact": 0}
    day2 = LD.run_snapshot(happy_staging(spark, day=DAY2, title="El faro (nuevo)"), wh, f"{base}/w3", DAY2)
    assert _added(day2) == {"movie": 0, "director": 0, "date": 1, "fact": 1}
    assert [r.title for r in wh.read("movie").collect()] == ["El faro"]
    crew8 = {"credits": {"crew": [{"id": 8, "name": "Person Eight", "job": "Director"}]}}
    person8 = [(8, {"birthday": None, "place_of_birth": None})]
    day2b = LD.run_snapshot(happy_staging(spark, day=DAY2, measures=crew8, people=person8), wh, f"{base}/w4", DAY2)
    assert _added(day2b) == {"movie": 0, "director": 1, "date": 0, "fact": 1}
    assert wh.count("fact") == 3 and wh.count("date") == 2


def test_failed_listing_page_writes_nothing(spark):
    base = run_dir(spark, "test-fail")
    wh = Warehouse(spark, root=f"{base}/wh")
    listing = landed(spark, S.LISTING, [(1, DAY1, 1, 200, listing_doc(HAPPY_ITEM)), (2, DAY1, 2, 502, "<html/>")])
    st = Staging(listing, landed(spark, S.MOVIE, []), landed(spark, S.PERSON, []))
    with pytest.raises(ListingIncomplete):
        LD.run_snapshot(st, wh, f"{base}/w", DAY1)
    from starload.session import exists

    assert not exists(spark, wh.path("movie"))


def test_empty_listing_writes_only_the_date(spark):
    base = run_dir(spark, "test-empty")
    wh = Warehouse(spark, root=f"{base}/wh")
    listing = landed(spark, S.LISTING, [(1, DAY1, 1, 200, listing_doc())])
    st = Staging(listing, landed(spark, S.MOVIE, []), landed(spark, S.PERSON, []))
    assert _added(LD.run_snapshot(st, wh, f"{base}/w", DAY1)) == {"movie": 0, "director": 0, "date": 1, "fact": 0}
