"""Watch providers from odd bodies, and the repair of repeated dimension rows."""

from __future__ import annotations

import datetime as dt
import json

from starload import schemas as S
from starload.jobs import load_jobs, report_jobs
from starload.plans.staging import Staging

DAY = dt.date(2024, 3, 9)
NOON = dt.datetime(2024, 3, 9, 12, tzinfo=dt.timezone.utc)


def test_providers_keep_their_neighbours(spark):
    # Made-up responses; members of the wrong form stand beside good ones.
    providers = {
        "PE": {"link": "x", "rent": [{"provider_id": 3, "provider_name": "A "}, 7, {"provider_name": "no id"}, {"provider_id": "8"},
                                     {"provider_id": 3, "provider_name": "later"}], "buy": [{"provider_id": 4, "provider_name": None}]},
        "CL": "none",
        "AR": {"flatrate": [{"provider_id": 5}], "rent": None},
    }
    detail = {
        "popularity": 1.0, "budget": 1.0, "revenue": 1.0, "vote_count": 1, "vote_average": 1.0, "runtime": 1,
        "credits": {"crew": [{"id": 7, "name": "D", "job": "Director"}]},
    }
    listing = {"results": [{"id": i, "title": "T", "release_date": "2001-01-01", "vote_average": 1.0} for i in (1, 2)]}
    older = detail | {"watch/providers": {"results": {"US": {"rent": [{"provider_id": 9}]}}}}
    details = [
        (1, DAY, 1, 200, NOON, json.dumps(older)),
        (2, DAY, 1, 200, NOON + dt.timedelta(hours=1), json.dumps(detail | {"watch/providers": {"results": providers}})),
        (2, DAY, 1, 200, NOON + dt.timedelta(hours=1), json.dumps(detail | {"watch/providers": {"results": providers}})),
        (3, DAY, 2, 200, NOON, json.dumps(detail)),
    ]
    st = Staging(
        spark.createDataFrame([(1, DAY, 1, 200, NOON, json.dumps(listing))], S.landed_schema(S.LISTING)),
        spark.createDataFrame(details, S.landed_schema(S.MOVIE)),
        spark.createDataFrame([(1, DAY, 7, 200, NOON, '{"name": "D", "birthday": null}')], S.landed_schema(S.PERSON)),
    )
    got = sorted(tuple(r) for r in report_jobs.watch_providers(st).collect())
    assert got == [(DAY, 1, "AR", "flatrate", 5, None), (DAY, 1, "PE", "buy", 4, None), (DAY, 1, "PE", "rent", 3, "A ")]


def test_repair_keeps_one_whole_row_for_each_key(spark, tmp_path):
    movies = [(1, "b", 2000, 1.0, 90, "x", None), (1, "a", 2001, None, 91, None, 5.0), (2, "c", None, None, None, None, None)]
    for name, folder in (("given", movies), ("turned", movies[::-1])):
        root = tmp_path / name
        spark.createDataFrame(folder, S.DIM_MOVIE).repartition(2).write.parquet(f"{root}/dw_movie.parquet")
        spark.createDataFrame([(7, "D", DAY, None)] * 3, S.DIM_DIRECTOR).write.parquet(f"{root}/dw_director.parquet")
        spark.createDataFrame([(DAY, 2024, 3, 9)], S.DIM_DATE).write.parquet(f"{root}/dw_date.parquet")
        rows = [r.asDict() for r in load_jobs.stored_dimension_repair(spark, str(root)).collect()]
        values = {(r["table_name"], r["movie_id"] or r["director_id"]): r for r in rows}
        assert len(rows) == 4 and [values[k]["copies"] for k in (("movie", 1), ("movie", 2), ("director", 7), ("date", None))] == [2, 1, 3, 1]
        assert tuple(values["movie", 1][c] for c in S.DIM_MOVIE.fieldNames()) == movies[1]
        assert values["date", None]["day"] == 9 and values["date", None]["title"] is None
