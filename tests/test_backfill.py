"""Laws of the multi-day load on whole tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from starload.jobs import load_jobs
from starload.operators.keys import match_marker
from starload.plans import load as LD
from starload.plans.staging import Staging
from starload.session import run_dir
from starload.sources.warehouse import Warehouse, read_stored_all


def test_backfill_laws(spark, sf001):
    base = run_dir(spark, "test-backfill")
    wh = Warehouse(spark, root=f"{base}/wh")
    wh.copy_from(read_stored_all(spark, sf001))
    before = {t: wh.count(t) for t in LD.ALL_TABLES}
    first = LD.backfill(spark, Staging.from_tables(spark, sf001), wh, f"{base}/w1")
    totals = {r.table_name: r.total for r in first.groupBy("table_name").agg(F.sum("added").alias("total")).collect()}
    assert totals == {
        "movie": load_jobs.new_movies(spark, sf001).count(),
        "director": load_jobs.new_directors(spark, sf001).count(),
        "fact": load_jobs.new_facts(spark, sf001).count(),
        "date": load_jobs.new_dates(spark, sf001).count(),
    }
    assert {t: wh.count(t) - before[t] for t in LD.ALL_TABLES} == totals
    # Each movie is added once, on its first staged date.
    per_movie = first.where("table_name = 'movie'")
    assert per_movie.agg(F.sum("added")).first()[0] == wh.read("movie").count() - before["movie"]
    # A second backfill over the loaded warehouse adds nothing.
    again = LD.backfill(spark, Staging.from_tables(spark, sf001), wh, f"{base}/w2")
    assert again.agg(F.sum("added")).first()[0] == 0
    # Every staged fact is now stored.
    st = Staging.from_tables(spark, sf001)
    marked = match_marker(st.fact, wh.read("fact"), ["movie_id", "director_id", "snapshot_date"])
    assert marked.where("match = 'left_only'").count() == 0
