"""Properties of the staged star schema on whole tables."""

from __future__ import annotations

from starload import schemas as S
from starload.jobs import staging_jobs
from starload.plans.staging import Staging
from starload.sources.landed import read_landed


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_partitioning_of_the_input_changes_nothing(spark, sf001):
    base = Staging.from_tables(spark, sf001)

    def shuffled(name, kind, n):
        return read_landed(spark, f"{sf001}/{name}.parquet", kind).repartition(n)

    other = Staging(
        shuffled("listing_pages", S.LISTING, 7),
        shuffled("movie_details", S.MOVIE, 13),
        shuffled("person_details", S.PERSON, 3),
    )
    for table in ("movie", "director", "fact", "date"):
        assert _rows(base.star(table)) == _rows(other.star(table))
    assert _rows(base.rejected) == _rows(other.rejected)
    limited = Staging(other.listing_landed, other.details_landed, other.people_landed, limit=15)
    assert _rows(limited.slots) == _rows(Staging.from_tables(spark, sf001, limit=15).slots)


def test_every_fact_has_one_row_of_each_dimension(spark, sf001):
    st = Staging.from_tables(spark, sf001)
    facts = st.fact.count()
    assert staging_jobs.star_join(st).count() == facts
    for table, keys in (("movie", ["snapshot_date", "movie_id"]), ("director", ["snapshot_date", "director_id"])):
        dim = st.dim_movie if table == "movie" else st.dim_director
        assert dim.count() == dim.select(*keys).distinct().count()
    assert st.fact.count() == st.fact.select("movie_id", "director_id", "snapshot_date").distinct().count()
