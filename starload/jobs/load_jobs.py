"""Jobs that compare staged rows with the stored warehouse, load it, and audit it.

The stored tables are read from ``dw_movie``, ``dw_director``, ``dw_fact`` and
``dw_date`` in the tables folder. Jobs that append never touch those files:
they load a copy of them created in a new folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload import schemas as S
from starload.jobs.staging_jobs import (
    CHECKED_SLOTS_SQL,
    REJECTED_SLOTS_SQL,
    RUN_DATES_SQL,
    STAGED_DIRECTORS_SQL,
    STAGED_FACTS_SQL,
    STAGED_MOVIES_SQL,
    pages_needed,
)
from starload.operators.keys import first_per_key, key_variants, match_marker, new_rows
from starload.plans import load as LD
from starload.plans.staging import Staging
from starload.session import run_dir
from starload.sources.warehouse import Warehouse, read_stored, read_stored_all

DEFAULT_RUN_DATE = "2024-03-01"
DEFAULT_INCREMENTAL_DATE = "2024-03-02"
STORED_BUCKETS = 16


def _staging(spark: SparkSession, tables_dir: str, **kw) -> Staging:
    return Staging.from_tables(spark, tables_dir, **kw)


def _null(name: str, type_: str = "bigint"):
    return F.lit(None).cast(type_).alias(name)


def _copy_warehouse(spark: SparkSession, tables_dir: str, label: str, buckets: int | None = None) -> tuple[Warehouse, str]:
    """A fresh warehouse holding a copy of the stored tables, and a work folder for the run."""
    base = run_dir(spark, label)
    wh = Warehouse(spark, root=f"{base}/warehouse", buckets=buckets)
    wh.copy_from(read_stored_all(spark, tables_dir))
    return wh, base


# Stored keys ----------------------------------------------------------------


def scan_existing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored keys of each warehouse table with their number of copies; only key columns are read."""
    parts = []
    for t in ("movie", "director", "fact", "date"):
        keys = S.STAR_TABLES[t][1]
        counted = read_stored(spark, tables_dir, t).select(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            counted.select(
                F.lit(t).alias("table_name"),
                F.col("movie_id") if "movie_id" in keys else _null("movie_id"),
                F.col("director_id") if "director_id" in keys else _null("director_id"),
                F.col("snapshot_date") if "snapshot_date" in keys else _null("snapshot_date", "date"),
                "copies",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def stored_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys stored more than once, with their copies and distinct whole-row variants."""
    parts = []
    for t in ("movie", "director", "fact", "date"):
        schema, keys, _ = S.STAR_TABLES[t]
        v = key_variants(read_stored(spark, tables_dir, t), keys, schema.fieldNames()).where(F.col("rows") > 1)
        parts.append(
            v.select(
                F.lit(t).alias("table_name"),
                F.col("movie_id") if "movie_id" in keys else _null("movie_id"),
                F.col("director_id") if "director_id" in keys else _null("director_id"),
                F.col("snapshot_date") if "snapshot_date" in keys else _null("snapshot_date", "date"),
                F.col("rows").alias("copies"),
                "variants",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts whose movie, director or date has no row in its dimension table."""
    fact = read_stored(spark, tables_dir, "fact")
    flagged = fact
    for t, key in (("movie", "movie_id"), ("director", "director_id"), ("date", "snapshot_date")):
        present = read_stored(spark, tables_dir, t).select(key).distinct().withColumn(f"_has_{t}", F.lit(True))
        flagged = flagged.join(present, key, "left")
    missing = F.array_compact(
        F.array(*[F.when(F.col(f"_has_{t}").isNull(), F.lit(t)) for t in ("movie", "director", "date")])
    )
    return flagged.select("movie_id", "director_id", "snapshot_date", missing.alias("missing")).where(
        F.size("missing") > 0
    )


def stored_dimension_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired copies of the stored dimensions: one whole stored row for each key.

    The tables record no storing order, so the smallest row of a key (column by
    column, nulls first) is kept, however the rows are split into files. The
    copies are written as a new warehouse; the result lists their rows with the
    number of stored rows each one stands for.
    """
    base = run_dir(spark, "repair")
    repaired = Warehouse(spark, root=f"{base}/warehouse")
    every = list(dict.fromkeys(f for t in ("movie", "director", "date") for f in S.STAR_TABLES[t][0].fields))
    parts = []
    for t in ("movie", "director", "date"):
        schema, keys, _ = S.STAR_TABLES[t]
        kept = (
            read_stored(spark, tables_dir, t)
            .groupBy(*keys)
            .agg(F.min(F.struct(*schema.fieldNames())).alias("row"), F.count(F.lit(1)).alias("copies"))
            .select("row.*", "copies")
        )
        kept = LD.materialize(kept, f"{base}/kept/{t}")
        repaired.append(t, kept)
        columns = [F.col(f.name) if f in schema.fields else _null(f.name, f.dataType) for f in every]
        parts.append(kept.select(F.lit(t).alias("table_name"), *columns, "copies"))
    return reduce(DataFrame.unionByName, parts)


# Staged against stored --------------------------------------------------------


def join_match_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged movie, director and fact key, marked 'both' when stored and 'left_only' when not."""
    st = _staging(spark, tables_dir)
    m = match_marker(st.dim_movie.select("snapshot_date", "movie_id"), read_stored(spark, tables_dir, "movie"), ["movie_id"])
    d = match_marker(
        st.dim_director.select("snapshot_date", "director_id"), read_stored(spark, tables_dir, "director"), ["director_id"]
    )
    f = match_marker(
        st.fact.select("movie_id", "director_id", "snapshot_date"),
        read_stored(spark, tables_dir, "fact"),
        ["movie_id", "director_id", "snapshot_date"],
    )
    return (
        m.select(F.lit("movie").alias("table_name"), "snapshot_date", "movie_id", _null("director_id"), "match")
        .unionByName(d.select(F.lit("director").alias("table_name"), "snapshot_date", _null("movie_id"), "director_id", "match"))
        .unionByName(f.select(F.lit("fact").alias("table_name"), "snapshot_date", "movie_id", "director_id", "match"))
    )


def _first_staged_dimension(dim: DataFrame, key: str, values: list[str]) -> DataFrame:
    picked = first_per_key(dim, [key], "snapshot_date", ["snapshot_date", *values])
    return picked.withColumnRenamed("snapshot_date", "first_date")


def new_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged movies the warehouse lacks, with their values on the earliest run date staging them."""
    values = [c for c in S.DIM_MOVIE.fieldNames() if c != "movie_id"]
    first = _first_staged_dimension(_staging(spark, tables_dir).dim_movie, "movie_id", values)
    return new_rows(first, read_stored(spark, tables_dir, "movie"), ["movie_id"]).select("movie_id", "first_date", *values)


def new_directors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged directors the warehouse lacks, with their values on the earliest run date staging them."""
    values = [c for c in S.DIM_DIRECTOR.fieldNames() if c != "director_id"]
    first = _first_staged_dimension(_staging(spark, tables_dir).dim_director, "director_id", values)
    return new_rows(first, read_stored(spark, tables_dir, "director"), ["director_id"]).select(
        "director_id", "first_date", *values
    )


def _new_facts(spark: SparkSession, tables_dir: str, st: Staging) -> DataFrame:
    return new_rows(st.fact, read_stored(spark, tables_dir, "fact"), ["movie_id", "director_id", "snapshot_date"])


def new_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged facts whose three-column key the warehouse lacks."""
    return _new_facts(spark, tables_dir, _staging(spark, tables_dir))


def new_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run dates the date dimension lacks."""
    return new_rows(_staging(spark, tables_dir).dim_date, read_stored(spark, tables_dir, "date"), ["snapshot_date"])


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date and star table: rows staged, new and already stored, and the slot split."""
    st = _staging(spark, tables_dir)
    stored = read_stored_all(spark, tables_dir)
    marked = [
        match_marker(st.dim_movie.select("snapshot_date", "movie_id"), stored["movie"], ["movie_id"]).withColumn("table_name", F.lit("movie")),
        match_marker(st.dim_director.select("snapshot_date", "director_id"), stored["director"], ["director_id"]).withColumn("table_name", F.lit("director")),
        match_marker(
            st.fact.select("snapshot_date", "movie_id", "director_id"), stored["fact"], ["movie_id", "director_id", "snapshot_date"]
        ).withColumn("table_name", F.lit("fact")),
        match_marker(st.dim_date.select("snapshot_date"), stored["date"], ["snapshot_date"]).withColumn("table_name", F.lit("date")),
    ]
    counts = reduce(
        DataFrame.unionByName,
        [
            m.groupBy("snapshot_date", "table_name").agg(
                F.count(F.lit(1)).alias("staged"), F.count_if(F.col("match") == "left_only").alias("new")
            )
            for m in marked
        ],
    ).withColumnRenamed("snapshot_date", "run_date")
    slots = st.checked.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_if(F.size("reasons") == 0).alias("accepted"),
        F.count_if(F.size("reasons") > 0).alias("rejected"),
    )
    grid = st.dim_date.select(
        F.col("snapshot_date").alias("run_date"),
        F.explode(F.array(*[F.lit(t) for t in LD.ALL_TABLES])).alias("table_name"),
    )
    out = grid.join(counts, ["run_date", "table_name"], "left").join(slots, ["run_date"], "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        "run_date", "table_name", z("staged").alias("staged"), z("new").alias("new"),
        (z("staged") - z("new")).alias("present"), z("slots").alias("slots"), z("accepted").alias("accepted"),
        z("rejected").alias("rejected"),
    )


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot date: staged facts, those stored, and those missing from the fact table."""
    st = _staging(spark, tables_dir)
    marked = match_marker(
        st.fact.select("movie_id", "director_id", "snapshot_date"),
        read_stored(spark, tables_dir, "fact"),
        ["movie_id", "director_id", "snapshot_date"],
    )
    return marked.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(F.col("match") == "both").alias("stored"),
        F.count_if(F.col("match") == "left_only").alias("missing"),
    )


# Loads ----------------------------------------------------------------------


def daily_snapshot_run(spark: SparkSession, tables_dir: str, d: str = DEFAULT_RUN_DATE, n: int | None = None) -> DataFrame:
    """One day's job end to end into a copy of the warehouse; a report row per table.

    With a movie limit n only the listing pages that n movies fill are read.
    """
    wh, base = _copy_warehouse(spark, tables_dir, "daily")
    st = _staging(spark, tables_dir, run_dates=[d], limit=n, pages=None if n is None else pages_needed(n))
    return LD.run_snapshot(st, wh, f"{base}/work", d)


def incremental_load(spark: SparkSession, tables_dir: str, d: str = DEFAULT_INCREMENTAL_DATE, buckets: int | None = None) -> DataFrame:
    """Append one run date's new rows to a copy of the warehouse; table sizes before and after."""
    wh, base = _copy_warehouse(spark, tables_dir, "incremental", buckets)
    before = {t: wh.count(t) for t in LD.ALL_TABLES}
    st = _staging(spark, tables_dir, run_dates=[d])
    LD.load(st, wh, f"{base}/work", dates=[d])
    after = {t: wh.count(t) for t in LD.ALL_TABLES}
    rows = [(t, before[t], after[t] - before[t], after[t]) for t in LD.ALL_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")


def bucketed_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incremental load into a warehouse whose movies and directors are bucketed by key, so that they are not shuffled."""
    return incremental_load(spark, tables_dir, buckets=STORED_BUCKETS)


def resume_interrupted_load(spark: SparkSession, tables_dir: str, d: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Rerun a partly loaded date against a copy of the warehouse; the fact rows it appends."""
    wh, base = _copy_warehouse(spark, tables_dir, "resume")
    st = _staging(spark, tables_dir, run_dates=[d])
    result = LD.load(st, wh, f"{base}/work", dates=[d])
    return result.deltas["fact"].select(*S.FACT.fieldNames())


def snapshot_two_days(
    spark: SparkSession, tables_dir: str, first: str = DEFAULT_RUN_DATE, second: str = DEFAULT_INCREMENTAL_DATE
) -> DataFrame:
    """Load two run dates in order, then rerun the second; rows added per step and table."""
    wh, base = _copy_warehouse(spark, tables_dir, "two-days")
    reports = []
    for step, d in enumerate([first, second, second], start=1):
        st = _staging(spark, tables_dir, run_dates=[d])
        rep = LD.run_snapshot(st, wh, f"{base}/work-{step}", d)
        reports.append(rep.select(F.lit(step).alias("step"), "table_name", "added"))
    return reduce(DataFrame.unionByName, reports)


def snapshot_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the daily load over every landed run date in order, into a copy of the warehouse."""
    wh, base = _copy_warehouse(spark, tables_dir, "backfill")
    return LD.backfill(spark, _staging(spark, tables_dir), wh, f"{base}/work")


def sink_append_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create empty star tables, append the stored rows, read them back and compare as multisets."""
    base = run_dir(spark, "roundtrip")
    wh = Warehouse(spark, root=f"{base}/warehouse")
    wh.create_all()
    wh.create_all()
    rows = []
    for t in LD.ALL_TABLES:
        src = read_stored(spark, tables_dir, t)
        wh.append(t, src)
        back = wh.read(t)
        written, read = src.count(), back.count()
        same = written == read and src.exceptAll(back).isEmpty() and back.exceptAll(src).isEmpty()
        rows.append((t, written, read, same))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read bigint, same_rows boolean")


# Fact history ---------------------------------------------------------------


def fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts plus the staged facts a backfill would add."""
    st = _staging(spark, tables_dir)
    return read_stored(spark, tables_dir, "fact").unionByName(_new_facts(spark, tables_dir, st))


def _kept_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history row per movie and date: smallest director id, then largest vote count.

    Further ties go to the larger rating, popularity and revenue; nulls lose.
    Chosen with a partially aggregated min_by, so a key stored many times is
    combined map-side.
    """
    h = fact_history(spark, tables_dir)

    def larger_first(c: str):
        return [F.col(c).isNull(), -F.col(c).cast("double")]

    order = F.struct(
        F.col("director_id").isNull(),
        F.col("director_id"),
        *larger_first("vote_count"),
        *larger_first("rating"),
        *larger_first("popularity"),
        *larger_first("revenue"),
    )
    values = ["director_id", "rating", "vote_count", "popularity", "revenue"]
    kept = h.groupBy("movie_id", "snapshot_date").agg(F.min_by(F.struct(*values), order).alias("_k"))
    return kept.select(
        "movie_id", F.col("_k.director_id").alias("director_id"), "snapshot_date", *[F.col(f"_k.{v}").alias(v) for v in values[1:]]
    )


def movie_measure_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's change in votes, popularity and rating between consecutive snapshots."""
    k = _kept_history(spark, tables_dir)
    w = Window.partitionBy("movie_id").orderBy("snapshot_date")

    def prev(c: str):
        return F.lag(c).over(w)

    return (
        k.select(
            "movie_id",
            "snapshot_date",
            prev("snapshot_date").alias("prev_date"),
            (F.col("vote_count").cast("bigint") - prev("vote_count").cast("bigint")).alias("vote_count_change"),
            (F.col("popularity") - prev("popularity")).alias("popularity_change"),
            (F.col("rating") - prev("rating")).alias("rating_change"),
        )
        .where(F.col("prev_date").isNotNull())
        .select(
            "movie_id", "snapshot_date", "prev_date",
            F.datediff("snapshot_date", "prev_date").alias("days_between"),
            "vote_count_change", "popularity_change", "rating_change",
        )
    )


def latest_movie_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's most recent snapshot, its number of snapshots and its first date."""
    k = _kept_history(spark, tables_dir)
    latest = F.max_by(F.struct("snapshot_date", "director_id", "rating", "vote_count", "popularity", "revenue"), F.col("snapshot_date"))
    return k.groupBy("movie_id").agg(
        latest.alias("_l"), F.count(F.lit(1)).alias("snapshots"), F.min("snapshot_date").alias("first_date")
    ).select(
        "movie_id", "_l.snapshot_date", "_l.director_id", "_l.rating", "_l.vote_count", "_l.popularity", "_l.revenue",
        "snapshots", "first_date",
    )


def warehouse_after_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after loading every run date, with the stored movie and director values."""
    st = _staging(spark, tables_dir)
    facts = fact_history(spark, tables_dir)
    movie_values = ["title", "language"]
    movies = read_stored(spark, tables_dir, "movie").select("movie_id", *movie_values).unionByName(
        new_rows(
            _first_staged_dimension(st.dim_movie, "movie_id", movie_values),
            read_stored(spark, tables_dir, "movie"),
            ["movie_id"],
        ).select("movie_id", *movie_values)
    )
    director_values = ["name", "birth_country"]
    directors = read_stored(spark, tables_dir, "director").select("director_id", *director_values).unionByName(
        new_rows(
            _first_staged_dimension(st.dim_director, "director_id", director_values),
            read_stored(spark, tables_dir, "director"),
            ["director_id"],
        ).select("director_id", *director_values)
    )
    m = movies.groupBy("movie_id").agg(*[F.min(c).alias(c) for c in movie_values])
    d = directors.groupBy("director_id").agg(*[F.min(c).alias(c) for c in director_values])
    return facts.join(m, "movie_id", "left").join(d, "director_id", "left").select(
        *S.FACT.fieldNames(), "title", "language", "name", "birth_country"
    )


def monthly_warehouse_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies, votes, revenue and mean rating per month, director's birth country and language, with subtotals.

    The measures are running totals, so a movie counts once per month, by its
    latest snapshot in it. One row per month (level 'month'), per country in it
    ('country') and per language in that ('language').
    """
    measures = ["vote_count", "popularity", "revenue", "rating"]
    values = ["birth_country", "language", *measures]
    latest_first = F.struct(
        -F.unix_date("snapshot_date"), "director_id", *[x for m in measures for x in (F.col(m).isNull(), -F.col(m).cast("double"))]
    )
    movies = (
        warehouse_after_backfill(spark, tables_dir)
        .groupBy(F.year("snapshot_date").alias("year"), F.month("snapshot_date").alias("month"), "movie_id")
        .agg(F.min_by(F.struct(*values), latest_first).alias("latest"))
        .select("year", "month", "latest.*")
    )
    by = ["year", "month", "birth_country", "language"]
    levels = {0: "language", 1: "country", 3: "month"}  # by the grouping id: a bit for each column left out
    level = F.element_at(F.create_map(*[F.lit(x) for pair in levels.items() for x in pair]), F.col("_level").cast("int"))
    return (
        movies.groupingSets([by[:2], by[:3], by], *by)
        .agg(
            F.grouping_id().alias("_level"),
            F.count(F.lit(1)).alias("movies"),
            F.sum("vote_count").alias("votes"),
            F.sum("revenue").alias("revenue"),
            F.avg("rating").alias("mean_rating"),
        )
        .select(level.alias("level"), *by, "movies", "votes", "revenue", "mean_rating")
    )


# Reference SQL (DuckDB, over the tables registered as views) -------------------

# Distinct stored keys of each warehouse table with their copies.
STORED_KEYS_SQL = """
SELECT 'movie' AS table_name, movie_id, NULL::BIGINT AS director_id, NULL::DATE AS snapshot_date, count(*)::BIGINT AS copies
FROM dw_movie GROUP BY movie_id
UNION ALL SELECT 'director', NULL, director_id, NULL, count(*) FROM dw_director GROUP BY director_id
UNION ALL SELECT 'fact', movie_id, director_id, snapshot_date, count(*) FROM dw_fact GROUP BY movie_id, director_id, snapshot_date
UNION ALL SELECT 'date', NULL, NULL, snapshot_date, count(*) FROM dw_date GROUP BY snapshot_date
"""

# Keys stored more than once, with copies and distinct whole-row variants.
REPEATED_STORED_KEYS_SQL = """
WITH m AS (SELECT movie_id, count(*) AS c FROM dw_movie GROUP BY ALL),
     d AS (SELECT director_id, count(*) AS c FROM dw_director GROUP BY ALL),
     f AS (SELECT movie_id, director_id, snapshot_date, count(*) AS c FROM dw_fact GROUP BY ALL),
     t AS (SELECT snapshot_date, count(*) AS c FROM dw_date GROUP BY ALL),
     mv AS (SELECT movie_id, count(*) AS v FROM (SELECT DISTINCT * FROM dw_movie) GROUP BY movie_id),
     dv AS (SELECT director_id, count(*) AS v FROM (SELECT DISTINCT * FROM dw_director) GROUP BY director_id),
     fv AS (SELECT movie_id, director_id, snapshot_date, count(*) AS v FROM (SELECT DISTINCT * FROM dw_fact) GROUP BY ALL),
     tv AS (SELECT snapshot_date, count(*) AS v FROM (SELECT DISTINCT * FROM dw_date) GROUP BY snapshot_date)
SELECT 'movie' AS table_name, movie_id, NULL::BIGINT AS director_id, NULL::DATE AS snapshot_date, c::BIGINT AS copies, v::BIGINT AS variants
FROM m JOIN mv USING (movie_id) WHERE c > 1
UNION ALL SELECT 'director', NULL, director_id, NULL, c, v FROM d JOIN dv USING (director_id) WHERE c > 1
UNION ALL SELECT 'fact', movie_id, director_id, snapshot_date, c, v FROM f JOIN fv USING (movie_id, director_id, snapshot_date) WHERE c > 1
UNION ALL SELECT 'date', NULL, NULL, snapshot_date, c, v FROM t JOIN tv USING (snapshot_date) WHERE c > 1
"""

# Stored facts whose movie, director or date has no dimension row.
ORPHAN_FACTS_SQL = """
WITH flagged AS (
    SELECT f.movie_id, f.director_id, f.snapshot_date,
           list_filter([
               CASE WHEN f.movie_id NOT IN (SELECT movie_id FROM dw_movie) THEN 'movie' END,
               CASE WHEN f.director_id NOT IN (SELECT director_id FROM dw_director) THEN 'director' END,
               CASE WHEN f.snapshot_date NOT IN (SELECT snapshot_date FROM dw_date) THEN 'date' END
           ], lambda x: x IS NOT NULL) AS missing
    FROM dw_fact f
)
SELECT * FROM flagged WHERE len(missing) > 0
"""

# Run dates of the listing that the date dimension lacks.
UNSTORED_RUN_DATES_SQL = """
SELECT DISTINCT run_date AS snapshot_date, year(run_date)::INTEGER AS year, month(run_date)::INTEGER AS month,
       day(run_date)::INTEGER AS day
FROM listing_pages WHERE run_date NOT IN (SELECT snapshot_date FROM dw_date)
"""

# Staged movies the warehouse lacks, with their values on the earliest run date staging them.
UNSTORED_MOVIES_SQL = f"""
SELECT movie_id, min(snapshot_date) AS first_date, arg_min_null(title, snapshot_date) AS title,
       arg_min_null(release_year, snapshot_date) AS release_year, arg_min_null(listing_rating, snapshot_date) AS listing_rating,
       arg_min_null(runtime, snapshot_date) AS runtime, arg_min_null(language, snapshot_date) AS language,
       arg_min_null(budget, snapshot_date) AS budget
FROM ({STAGED_MOVIES_SQL}) WHERE movie_id NOT IN (SELECT movie_id FROM dw_movie) GROUP BY movie_id
"""

# Staged directors the warehouse lacks, with their values on the earliest run date staging them.
UNSTORED_DIRECTORS_SQL = f"""
SELECT director_id, min(snapshot_date) AS first_date, arg_min_null(name, snapshot_date) AS name,
       arg_min_null(birth_date, snapshot_date) AS birth_date, arg_min_null(birth_country, snapshot_date) AS birth_country
FROM ({STAGED_DIRECTORS_SQL}) WHERE director_id NOT IN (SELECT director_id FROM dw_director) GROUP BY director_id
"""

# Staged facts whose three-column key is not stored.
UNSTORED_FACTS_SQL = f"""
SELECT f.* FROM ({STAGED_FACTS_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM dw_fact s WHERE s.movie_id = f.movie_id AND s.director_id = f.director_id
                  AND s.snapshot_date = f.snapshot_date)
"""

# Per snapshot date: staged facts, those stored and those missing.
FACT_RECONCILIATION_SQL = f"""
SELECT snapshot_date, count(*)::BIGINT AS staged, count(*) FILTER (WHERE stored)::BIGINT AS stored,
       count(*) FILTER (WHERE NOT stored)::BIGINT AS missing
FROM (
    SELECT f.snapshot_date, EXISTS (SELECT 1 FROM dw_fact s WHERE s.movie_id = f.movie_id
           AND s.director_id = f.director_id AND s.snapshot_date = f.snapshot_date) AS stored
    FROM ({STAGED_FACTS_SQL}) f
) GROUP BY snapshot_date
"""

# Each staged movie, director and fact key, marked as stored ('both') or not ('left_only').
STAGED_KEY_MARKS_SQL = f"""
SELECT 'movie' AS table_name, snapshot_date, movie_id, NULL::BIGINT AS director_id,
       CASE WHEN movie_id IN (SELECT movie_id FROM dw_movie) THEN 'both' ELSE 'left_only' END AS match
FROM ({STAGED_MOVIES_SQL})
UNION ALL
SELECT 'director', snapshot_date, NULL, director_id,
       CASE WHEN director_id IN (SELECT director_id FROM dw_director) THEN 'both' ELSE 'left_only' END
FROM ({STAGED_DIRECTORS_SQL})
UNION ALL
SELECT 'fact', f.snapshot_date, f.movie_id, f.director_id,
       CASE WHEN EXISTS (SELECT 1 FROM dw_fact s WHERE s.movie_id = f.movie_id AND s.director_id = f.director_id
                         AND s.snapshot_date = f.snapshot_date) THEN 'both' ELSE 'left_only' END
FROM ({STAGED_FACTS_SQL}) f
"""

# Stored facts plus the staged facts a backfill would add.
_FACT_HISTORY = f"SELECT * FROM dw_fact UNION ALL ({UNSTORED_FACTS_SQL})"

# One history row per movie and date: smallest director id, then largest vote count, rating, popularity, revenue.
_KEPT_HISTORY = f"""
SELECT * FROM ({_FACT_HISTORY})
QUALIFY row_number() OVER (PARTITION BY movie_id, snapshot_date ORDER BY director_id ASC NULLS LAST,
        vote_count DESC NULLS LAST, rating DESC NULLS LAST, popularity DESC NULLS LAST, revenue DESC NULLS LAST) = 1
"""

# Each movie's change between consecutive kept snapshots.
MEASURE_CHANGES_SQL = f"""
SELECT * FROM (
    SELECT movie_id, snapshot_date, lag(snapshot_date) OVER w AS prev_date,
           (snapshot_date - lag(snapshot_date) OVER w)::INTEGER AS days_between,
           (vote_count - lag(vote_count) OVER w)::BIGINT AS vote_count_change,
           popularity - lag(popularity) OVER w AS popularity_change,
           rating - lag(rating) OVER w AS rating_change
    FROM ({_KEPT_HISTORY}) WINDOW w AS (PARTITION BY movie_id ORDER BY snapshot_date)
) WHERE prev_date IS NOT NULL
"""

# Each movie's latest kept snapshot, its number of snapshots and first date.
LATEST_SNAPSHOTS_SQL = f"""
SELECT movie_id, max(snapshot_date) AS snapshot_date, arg_max_null(director_id, snapshot_date) AS director_id,
       arg_max_null(rating, snapshot_date) AS rating, arg_max_null(vote_count, snapshot_date) AS vote_count,
       arg_max_null(popularity, snapshot_date) AS popularity, arg_max_null(revenue, snapshot_date) AS revenue,
       count(*)::BIGINT AS snapshots, min(snapshot_date) AS first_date
FROM ({_KEPT_HISTORY}) GROUP BY movie_id
"""

# The fact table after loading every run date, with the stored movie and director values.
FACTS_AFTER_BACKFILL_SQL = f"""
WITH movies AS (
    SELECT movie_id, min(title) AS title, min(language) AS language FROM (
        SELECT movie_id, title, language FROM dw_movie
        UNION ALL SELECT movie_id, title, language FROM ({UNSTORED_MOVIES_SQL})
    ) GROUP BY movie_id
), directors AS (
    SELECT director_id, min(name) AS name, min(birth_country) AS birth_country FROM (
        SELECT director_id, name, birth_country FROM dw_director
        UNION ALL SELECT director_id, name, birth_country FROM ({UNSTORED_DIRECTORS_SQL})
    ) GROUP BY director_id
)
SELECT f.*, m.title, m.language, d.name, d.birth_country
FROM ({_FACT_HISTORY}) f LEFT JOIN movies m USING (movie_id) LEFT JOIN directors d USING (director_id)
"""

# The facts a rerun of 2024-03-01 appends: that date's staged facts whose key is not stored.
RESUMED_FACTS_SQL = f"SELECT * FROM ({UNSTORED_FACTS_SQL}) WHERE snapshot_date = DATE '2024-03-01'"

# Staged keys of one run date, per table, and whether each is stored.
_DAY_KEYS = f"""
SELECT 'movie' AS table_name, snapshot_date, movie_id IN (SELECT movie_id FROM dw_movie) AS stored FROM ({STAGED_MOVIES_SQL})
UNION ALL SELECT 'director', snapshot_date, director_id IN (SELECT director_id FROM dw_director) FROM ({STAGED_DIRECTORS_SQL})
UNION ALL SELECT 'fact', f.snapshot_date, EXISTS (SELECT 1 FROM dw_fact s WHERE s.movie_id = f.movie_id
              AND s.director_id = f.director_id AND s.snapshot_date = f.snapshot_date) FROM ({STAGED_FACTS_SQL}) f
UNION ALL SELECT 'date', snapshot_date, snapshot_date IN (SELECT snapshot_date FROM dw_date) FROM ({RUN_DATES_SQL})
"""

# The daily run of 2024-03-01: staged, added and present rows per table, and rejected slots.
DAILY_RUN_REPORT_SQL = f"""
WITH t(table_name) AS (VALUES ('movie'), ('director'), ('date'), ('fact')),
k AS (SELECT * FROM ({_DAY_KEYS}) WHERE snapshot_date = DATE '2024-03-01')
SELECT t.table_name, count(k.table_name)::BIGINT AS staged, count(*) FILTER (WHERE NOT k.stored)::BIGINT AS added,
       count(*) FILTER (WHERE k.stored)::BIGINT AS present,
       (SELECT count(*) FROM ({REJECTED_SLOTS_SQL}) WHERE run_date = DATE '2024-03-01')::BIGINT AS rejected
FROM t LEFT JOIN k USING (table_name) GROUP BY t.table_name
"""

# Table sizes before and after loading 2024-03-02 into the stored tables.
INCREMENTAL_SIZES_SQL = f"""
WITH sizes(table_name, rows_before) AS (
    SELECT 'movie', count(*) FROM dw_movie UNION ALL SELECT 'director', count(*) FROM dw_director
    UNION ALL SELECT 'date', count(*) FROM dw_date UNION ALL SELECT 'fact', count(*) FROM dw_fact
), added AS (
    SELECT table_name, count(*) AS rows_added FROM ({_DAY_KEYS})
    WHERE snapshot_date = DATE '2024-03-02' AND NOT stored GROUP BY table_name
)
SELECT table_name, rows_before::BIGINT AS rows_before, coalesce(rows_added, 0)::BIGINT AS rows_added,
       (rows_before + coalesce(rows_added, 0))::BIGINT AS rows_after
FROM sizes LEFT JOIN added USING (table_name)
"""

# Rows each run date adds when every landed run date is loaded in order, stopping before
# the first run date with a listing page that has no usable response.
BACKFILL_ADDITIONS_SQL = f"""
WITH t(table_name) AS (VALUES ('movie'), ('director'), ('date'), ('fact')),
pages AS (
    SELECT run_date, page,
           bool_or(coalesce(CASE WHEN status = 200 AND json_valid(body) THEN json_type(body::JSON) = 'OBJECT' END, false)) AS ok
    FROM listing_pages GROUP BY run_date, page
),
stop AS (SELECT min(run_date) AS first_bad FROM pages WHERE NOT ok),
d AS (
    SELECT DISTINCT run_date AS snapshot_date FROM listing_pages
    WHERE run_date < coalesce((SELECT first_bad FROM stop), DATE '9999-12-31')
),
a AS (
    SELECT 'movie' AS table_name, first_date AS snapshot_date FROM ({UNSTORED_MOVIES_SQL})
    UNION ALL SELECT 'director', first_date FROM ({UNSTORED_DIRECTORS_SQL})
    UNION ALL SELECT 'fact', snapshot_date FROM ({UNSTORED_FACTS_SQL})
    UNION ALL SELECT 'date', snapshot_date FROM ({UNSTORED_RUN_DATES_SQL})
)
SELECT d.snapshot_date, t.table_name, count(a.table_name)::BIGINT AS added
FROM d CROSS JOIN t LEFT JOIN a ON a.table_name = t.table_name AND a.snapshot_date = d.snapshot_date
GROUP BY d.snapshot_date, t.table_name
"""

# Loading 2024-03-01, then 2024-03-02, then 2024-03-02 again: rows added per step and table.
TWO_DAY_ADDITIONS_SQL = f"""
WITH t(table_name) AS (VALUES ('movie'), ('director'), ('date'), ('fact')),
m AS (SELECT * FROM ({STAGED_MOVIES_SQL}) WHERE movie_id NOT IN (SELECT movie_id FROM dw_movie)),
r AS (SELECT * FROM ({STAGED_DIRECTORS_SQL}) WHERE director_id NOT IN (SELECT director_id FROM dw_director)),
f AS (SELECT * FROM ({UNSTORED_FACTS_SQL})),
dd AS (SELECT * FROM ({UNSTORED_RUN_DATES_SQL})),
a AS (
    SELECT 1 AS step, 'movie' AS table_name FROM m WHERE snapshot_date = DATE '2024-03-01'
    UNION ALL SELECT 2, 'movie' FROM m WHERE snapshot_date = DATE '2024-03-02'
        AND movie_id NOT IN (SELECT movie_id FROM m WHERE snapshot_date = DATE '2024-03-01')
    UNION ALL SELECT 1, 'director' FROM r WHERE snapshot_date = DATE '2024-03-01'
    UNION ALL SELECT 2, 'director' FROM r WHERE snapshot_date = DATE '2024-03-02'
        AND director_id NOT IN (SELECT director_id FROM r WHERE snapshot_date = DATE '2024-03-01')
    UNION ALL SELECT 1, 'fact' FROM f WHERE snapshot_date = DATE '2024-03-01'
    UNION ALL SELECT 2, 'fact' FROM f WHERE snapshot_date = DATE '2024-03-02'
    UNION ALL SELECT 1, 'date' FROM dd WHERE snapshot_date = DATE '2024-03-01'
    UNION ALL SELECT 2, 'date' FROM dd WHERE snapshot_date = DATE '2024-03-02'
)
SELECT s.step::INTEGER AS step, t.table_name, count(a.table_name)::BIGINT AS added
FROM (VALUES (1), (2), (3)) s(step) CROSS JOIN t
LEFT JOIN a ON a.step = s.step AND a.table_name = t.table_name
GROUP BY s.step, t.table_name
"""

# Per run date and table: rows staged, new and present, and the run date's slot split.
LOAD_REPORT_SQL = f"""
WITH t(table_name) AS (VALUES ('movie'), ('director'), ('date'), ('fact')),
k AS (SELECT table_name, snapshot_date AS run_date, count(*) AS staged, count(*) FILTER (WHERE NOT stored) AS new
      FROM ({_DAY_KEYS}) GROUP BY ALL),
slots AS (SELECT run_date, count(*) AS slots, count(*) FILTER (WHERE len(reasons) > 0) AS rejected
          FROM ({CHECKED_SLOTS_SQL}) GROUP BY run_date)
SELECT d.snapshot_date AS run_date, t.table_name, coalesce(k.staged, 0)::BIGINT AS staged, coalesce(k.new, 0)::BIGINT AS new,
       (coalesce(k.staged, 0) - coalesce(k.new, 0))::BIGINT AS present, coalesce(slots.slots, 0)::BIGINT AS slots,
       (coalesce(slots.slots, 0) - coalesce(slots.rejected, 0))::BIGINT AS accepted, coalesce(slots.rejected, 0)::BIGINT AS rejected
FROM ({RUN_DATES_SQL}) d CROSS JOIN t
LEFT JOIN k ON k.table_name = t.table_name AND k.run_date = d.snapshot_date
LEFT JOIN slots ON slots.run_date = d.snapshot_date
"""

# Appending the stored rows to empty tables and reading them back gives the same rows.
ROUNDTRIP_SQL = """
SELECT 'movie' AS table_name, count(*)::BIGINT AS rows_written, count(*)::BIGINT AS rows_read, true AS same_rows FROM dw_movie
UNION ALL SELECT 'director', count(*), count(*), true FROM dw_director
UNION ALL SELECT 'date', count(*), count(*), true FROM dw_date
UNION ALL SELECT 'fact', count(*), count(*), true FROM dw_fact
"""

# The loaded warehouse per month, birth country and language, each movie by its latest snapshot of the month.
MONTHLY_SUMMARY_SQL = f"""
WITH latest AS (
    SELECT year(snapshot_date)::INTEGER AS year, month(snapshot_date)::INTEGER AS month, * FROM ({FACTS_AFTER_BACKFILL_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY movie_id, year(snapshot_date), month(snapshot_date)
        ORDER BY snapshot_date DESC, director_id, vote_count DESC NULLS LAST, popularity DESC NULLS LAST,
                 revenue DESC NULLS LAST, rating DESC NULLS LAST) = 1
)
SELECT CASE grouping(birth_country, language) WHEN 3 THEN 'month' WHEN 1 THEN 'country' ELSE 'language' END AS level,
       year, month, birth_country, language, count(*) AS movies, sum(vote_count)::BIGINT AS votes,
       sum(revenue) AS revenue, avg(rating) AS mean_rating
FROM latest
GROUP BY GROUPING SETS ((year, month), (year, month, birth_country), (year, month, birth_country, language))
"""
