"""Reports on landing quality, listing history, staged tables and drift.

All of them are aggregations and equi-joins over the staged tables; none
gathers a group into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions import expressions as X
from starload.jobs.staging_jobs import (
    CHECKED_SLOTS_SQL,
    LISTING_SLOTS_SQL,
    REJECTED_SLOTS_SQL,
    STAGED_DIRECTORS_SQL,
    STAGED_FACTS_SQL,
    STAGED_MOVIES_SQL,
)
from starload.operators.keys import first_per_key, null_safe_condition
from starload.plans import staging as ST
from starload.plans.staging import Staging
from starload.sources import landed as L
from starload.sources.warehouse import read_stored

PAGE_SIZE = 20
TOP_K = 10
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch (1 / relative rank error).
QUANTILE_ACCURACY = 10_000


def _staging(spark: SparkSession, tables_dir: str, **kw) -> Staging:
    return Staging.from_tables(spark, tables_dir, **kw)


def _decoded_all(st: Staging) -> DataFrame:
    parts = [st.listing_decoded, st.details_decoded, st.people_decoded]
    return reduce(DataFrame.unionByName, [p.drop("payload") for p in parts])


# Landing quality -------------------------------------------------------------


def fetch_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date and response kind: attempts, failures, unparsable bodies, repeats and late arrivals."""
    d = _decoded_all(_staging(spark, tables_dir))
    per_row = d.groupBy("kind", "run_date", "request_key", "fetch_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("usable").alias("usable"),
        F.first("error").alias("error"),
        F.first("late").alias("late"),
    )
    per_request = per_row.groupBy("kind", "run_date", "request_key").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if("usable").alias("usable"),
        F.count_if(F.col("error") == "status").alias("failed_status"),
        F.count_if(F.col("error") == "null_body").alias("null_body"),
        F.count_if(F.col("error") == "unparsable").alias("unparsable"),
        F.count_if("late").alias("late"),
    )
    return per_request.groupBy("kind", "run_date").agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("usable").alias("usable"),
        F.sum("failed_status").alias("failed_status"),
        F.sum("null_body").alias("null_body"),
        F.sum("unparsable").alias("unparsable"),
        F.sum("late").alias("late"),
        F.count_if(F.col("usable") == 0).alias("unserved"),
    )


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with more than one landed row: copies, exact repeats, usable versions, differing bodies."""
    d = _decoded_all(_staging(spark, tables_dir))
    per_row = d.groupBy("kind", "run_date", "request_key", "fetch_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("usable").alias("usable"),
        F.first("body_hash").alias("body_hash"),
    )
    usable_hash = F.when(F.col("usable"), F.col("body_hash"))
    per_request = per_row.groupBy("kind", "run_date", "request_key").agg(
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if("usable").alias("usable_versions"),
        F.min(usable_hash).alias("_lo"),
        F.max(usable_hash).alias("_hi"),
    )
    return per_request.where(F.col("copies") > 1).select(
        "kind",
        "run_date",
        "request_key",
        "copies",
        (F.col("copies") - F.col("_distinct")).alias("exact_repeats"),
        "usable_versions",
        F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False)).alias("differing"),
    )


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed rows that arrived after their run date, and whether each is the chosen response."""
    st = _staging(spark, tables_dir)
    rows = L.decoded_rows(_decoded_all(st)).where(F.col("late"))
    chosen = reduce(
        DataFrame.unionByName,
        [
            L.choose(dec).where(F.col("fetch_id").isNotNull()).select("kind", "run_date", "request_key", "fetch_id")
            for dec in (st.listing_decoded, st.details_decoded, st.people_decoded)
        ],
    ).withColumn("_chosen", F.lit(True))
    joined = rows.join(chosen, ["kind", "run_date", "request_key", "fetch_id"], "left")
    return joined.select(
        "kind",
        "fetch_id",
        "run_date",
        "request_key",
        F.datediff(X.utc_date(F.col("fetched_at")), F.col("run_date")).alias("days_late"),
        "usable",
        F.coalesce(F.col("_chosen"), F.lit(False)).alias("chosen"),
    )


def page_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date: landed and usable pages, gaps in page numbers, announced page count, short pages."""
    p = _staging(spark, tables_dir).pages
    chosen = F.col("fetch_id").isNotNull()
    agg = p.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("pages_landed"),
        F.count_if(chosen).alias("pages_usable"),
        F.min("page").alias("min_page"),
        F.max("page").alias("max_page"),
        F.max(F.when(chosen, F.col("total_pages"))).alias("announced"),
        F.count_if(chosen & (F.col("item_count") < PAGE_SIZE)).alias("short_pages"),
    )
    return agg.select(
        "run_date",
        "pages_landed",
        "pages_usable",
        "min_page",
        "max_page",
        (F.col("max_page") - F.col("min_page") + 1 - F.col("pages_landed")).cast("bigint").alias("gaps"),
        F.col("announced").cast("int").alias("announced"),
        "short_pages",
    )


# Listing history ------------------------------------------------------------


def _best_ranks(st: Staging) -> DataFrame:
    return (
        st.all_slots.where(F.col("movie_id").isNotNull())
        .groupBy("run_date", "movie_id")
        .agg(F.min("rank").alias("rank"))
    )


def listing_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's best daily rank and its move since the calendar day before."""
    best = _best_ranks(_staging(spark, tables_dir))
    prev = best.select(
        F.date_add("run_date", 1).alias("run_date"), "movie_id", F.col("rank").alias("prev_rank")
    )
    return best.join(prev, ["run_date", "movie_id"], "left").select(
        "run_date", "movie_id", "rank", "prev_rank", (F.col("prev_rank") - F.col("rank")).alias("rank_change")
    )


def movie_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every listed movie: first and last listed date, days listed, slots and best rank."""
    s = _staging(spark, tables_dir).all_slots.where(F.col("movie_id").isNotNull())
    per_day = s.groupBy("movie_id", "run_date").agg(F.count(F.lit(1)).alias("slots"), F.min("rank").alias("best"))
    return per_day.groupBy("movie_id").agg(
        F.min("run_date").alias("first_date"),
        F.max("run_date").alias("last_date"),
        F.count(F.lit(1)).alias("days_listed"),
        F.sum("slots").alias("slots"),
        F.min("best").alias("best_rank"),
    )


def listing_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date: movies listed, and those that entered or dropped out since the previous run date.

    A run date whose listing is empty counts too: every movie listed before it drops out.
    """
    st = _staging(spark, tables_dir)
    listed = st.all_slots.where(F.col("movie_id").isNotNull()).select("run_date", "movie_id").distinct()
    dates = st.dim_date.select(F.col("snapshot_date").alias("run_date"))
    order = Window.orderBy("run_date")
    steps = dates.select(F.col("run_date").alias("prev_date"), F.lead("run_date").over(order).alias("run_date")).where(
        F.col("run_date").isNotNull()
    )
    carried = listed.withColumnRenamed("run_date", "prev_date").join(steps, "prev_date").select(
        "run_date", "movie_id", F.lit(True).alias("_before")
    )
    both = listed.withColumn("_now", F.lit(True)).join(carried, ["run_date", "movie_id"], "full")
    counts = both.groupBy("run_date").agg(
        F.count_if(F.col("_now")).alias("listed"),
        F.count_if(F.col("_now") & F.col("_before").isNull()).alias("entered"),
        F.count_if(F.col("_before") & F.col("_now").isNull()).alias("dropped"),
        F.count_if(F.col("_now") & F.col("_before")).alias("kept"),
    )
    return dates.join(steps, "run_date", "left").join(counts, "run_date", "left").select(
        "run_date",
        "prev_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("listed", "entered", "dropped", "kept")],
    )


def approx_distinct_listed_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date: estimated distinct listed movies (HyperLogLog++) and exact slots."""
    s = _staging(spark, tables_dir).all_slots
    return s.groupBy("run_date").agg(
        F.approx_count_distinct("movie_id", DISTINCT_RSD).cast("double").alias("distinct_movies"),
        F.count(F.lit(1)).alias("slots"),
    )


# Staged tables --------------------------------------------------------------


def top_movies_by_popularity(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most popular staged movies of each run date."""
    f = _staging(spark, tables_dir).fact.where(F.col("popularity").isNotNull())
    w = Window.partitionBy("snapshot_date").orderBy(F.col("popularity").desc(), F.col("movie_id").asc())
    return (
        f.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("snapshot_date", F.col("position").cast("int"), "movie_id", "popularity")
    )


def director_filmography_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first director: distinct movies, snapshots, first and last snapshot date."""
    f = _staging(spark, tables_dir).fact
    per_movie = f.groupBy("director_id", "movie_id").agg(
        F.count(F.lit(1)).alias("snapshots"), F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last")
    )
    return per_movie.groupBy("director_id").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("snapshots").alias("snapshots"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )


def movies_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged movies per run date and language (exact comparison, null its own group)."""
    m = _staging(spark, tables_dir).dim_movie
    return m.groupBy("snapshot_date", "language").agg(F.count(F.lit(1)).alias("movies"))


def directors_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged directors per run date and derived birth country."""
    d = _staging(spark, tables_dir).dim_director
    return d.groupBy("snapshot_date", "birth_country").agg(F.count(F.lit(1)).alias("directors"))


def release_year_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged movies per run date and release year."""
    m = _staging(spark, tables_dir).dim_movie
    return m.groupBy("snapshot_date", "release_year").agg(F.count(F.lit(1)).alias("movies"))


def listing_detail_rating_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing's rating against the detail's rating for each staged movie and date."""
    from starload.jobs.staging_jobs import star_join

    s = star_join(_staging(spark, tables_dir))
    return s.select(
        "snapshot_date", "movie_id", "listing_rating", "rating", (F.col("listing_rating") - F.col("rating")).alias("gap")
    )


def rejected_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected slots per run date and reason, distinct movies among them, and their share of all slots."""
    st = _staging(spark, tables_dir)
    per_reason = (
        st.rejected.select("run_date", "movie_id", F.explode("reasons").alias("reason"))
        .groupBy("run_date", "reason", "movie_id")
        .agg(F.count(F.lit(1)).alias("slots"))
        .groupBy("run_date", "reason")
        .agg(F.sum("slots").alias("slots"), F.count("movie_id").alias("movies"))
    )
    totals = st.all_slots.groupBy("run_date").agg(F.count(F.lit(1)).alias("_all"))
    return per_reason.join(totals, "run_date").select(
        "run_date", "reason", "slots", "movies", (F.col("slots") / F.col("_all")).alias("share")
    )


def approx_popularity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date: estimated median, 90th and 99th percentile of staged popularity, and exact count."""
    f = _staging(spark, tables_dir).fact.where(F.col("popularity").isNotNull())
    q = F.percentile_approx("popularity", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return f.groupBy("snapshot_date").agg(q.alias("_q"), F.count(F.lit(1)).alias("rows")).select(
        "snapshot_date",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
        "rows",
    )


# Drift against stored values ---------------------------------------------------


def title_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged movies whose title matches none of the stored titles of the same id."""
    staged = _staging(spark, tables_dir).dim_movie.select("snapshot_date", "movie_id", F.col("title").alias("staged_title"))
    stored = read_stored(spark, tables_dir, "movie").select("movie_id", "title")
    summary = stored.groupBy("movie_id").agg(
        F.min("title").alias("stored_title"), F.count(F.lit(1)).alias("stored_copies")
    )
    titles = stored.select("movie_id", F.col("title").alias("staged_title")).distinct()
    with_summary = staged.join(summary, "movie_id")
    drifted = with_summary.join(titles, null_safe_condition(with_summary, titles, ["movie_id", "staged_title"]), "left_anti")
    return drifted.select("snapshot_date", "movie_id", "staged_title", "stored_title", "stored_copies")


def birthplace_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged directors whose birth country differs from their stored, else first staged, value."""
    dims = _staging(spark, tables_dir).dim_director
    stored = (
        read_stored(spark, tables_dir, "director")
        .groupBy("director_id")
        .agg(F.min("birth_country").alias("stored_country"))
        .withColumn("_stored", F.lit(True))
    )
    first = first_per_key(dims, ["director_id"], "snapshot_date", ["birth_country"]).withColumnRenamed(
        "birth_country", "staged_country"
    )
    ref = dims.join(stored, "director_id", "left").join(first, "director_id", "left")
    is_stored = F.coalesce(F.col("_stored"), F.lit(False))
    reference = F.when(is_stored, F.col("stored_country")).otherwise(F.col("staged_country"))
    return (
        ref.select(
            "snapshot_date",
            "director_id",
            "birth_country",
            reference.alias("reference_country"),
            F.when(is_stored, F.lit("stored")).otherwise(F.lit("staged")).alias("source"),
        )
        .where(~F.col("birth_country").eqNullSafe(F.col("reference_country")))
    )


# How long days stay open, what keeps failing, and dated values ------------------


def load_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date: when the last response landed that became the chosen one, and how long after the date began.

    Responses are chosen by landing time, so every usable response becomes the
    chosen one when it lands, and the latest usable landing is the last change.
    """
    changes = _decoded_all(_staging(spark, tables_dir)).groupBy("run_date").agg(
        F.max(F.when(F.col("usable"), F.col("fetched_at"))).alias("last_change")
    )
    day_start = F.unix_date("run_date").cast("bigint") * 86_400_000_000
    return changes.select("run_date", "last_change", ((F.unix_micros("last_change") - day_start) / 1e6).alias("delay_seconds"))


def director_rejection_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date and first director: slots, those lost to no_director or bad_payload, and their share of the date's slots."""
    lost = F.arrays_overlap("reasons", F.array(F.lit(ST.NO_DIRECTOR), F.lit(ST.BAD_PAYLOAD)))
    per_director = (
        _staging(spark, tables_dir)
        .checked_counts.groupBy("run_date", "director_id")
        .agg(F.sum("copies").alias("slots"), F.sum(F.when(lost, F.col("copies")).otherwise(0)).alias("lost"))
    )
    per_date = per_director.groupBy("run_date").agg(F.sum("slots").alias("_all"))
    return per_director.join(per_date, "run_date").select(
        "run_date", "director_id", "slots", "lost", (F.col("lost") / F.col("_all")).alias("share")
    )


def movie_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated versions of each movie's staged values: a new one starts wherever a value differs from the staged date before."""
    values = F.struct(*[c for c in ST.MOVIE_COLS if c != "movie_id"])
    in_order = Window.partitionBy("movie_id").orderBy("snapshot_date")
    staged = _staging(spark, tables_dir).dim_movie.select("movie_id", "snapshot_date", values.alias("row"))
    changed = F.lag("snapshot_date").over(in_order).isNull() | ~F.col("row").eqNullSafe(F.lag("row").over(in_order))
    versions = (
        staged.withColumn("_new", changed.cast("int"))
        .withColumn("version", F.sum("_new").over(in_order).cast("int"))
        .groupBy("movie_id", "version")
        .agg(F.min("snapshot_date").alias("valid_from"), F.count(F.lit(1)).alias("snapshots"), F.first("row").alias("row"))
    )
    until = F.date_sub(F.lead("valid_from").over(Window.partitionBy("movie_id").orderBy("version")), 1)
    return versions.select("movie_id", "version", "valid_from", until.alias("valid_to"), "snapshots", "row.*")


def movie_watch_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The services that offer each staged movie, per country and kind of offer."""
    return watch_providers(_staging(spark, tables_dir))


def watch_providers(st: ST.Staging) -> DataFrame:
    """Per staged movie, country, offer and provider: the provider's name in the movie's chosen detail.

    Each level of the body is parsed by itself, so a member of another form
    gives no row and hides none of its neighbours.
    """

    def members(column: str) -> Column:
        return F.from_json(column, "map<string,string>")

    offers = (
        st.details_landed.where(F.col("status") == 200)
        .select("run_date", "movie_id", "fetch_id", F.from_json("body", "`watch/providers` string").alias("_b"))
        .select("run_date", "movie_id", "fetch_id", members("_b.watch/providers")["results"].alias("_results"))
        .select("run_date", "movie_id", "fetch_id", F.explode(members("_results")).alias("country", "_offers"))
        .select("run_date", "movie_id", "fetch_id", "country", F.explode(members("_offers")).alias("offer", "_list"))
        .where(F.col("_list").startswith("["))
        .select("*", F.posexplode(F.from_json("_list", "array<string>")).alias("_pos", "_text"))
        .withColumn("_provider", F.from_json("_text", "provider_id bigint, provider_name string"))
        .where(F.col("_provider.provider_id").isNotNull())
    )
    chosen = st.details.select("run_date", "movie_id", "fetch_id").join(
        st.dim_movie.select(F.col("snapshot_date").alias("run_date"), "movie_id"), ["run_date", "movie_id"], "left_semi"
    )
    return (
        offers.join(chosen, ["run_date", "movie_id", "fetch_id"], "left_semi")
        .groupBy(F.col("run_date").alias("snapshot_date"), "movie_id", "country", "offer", F.col("_provider.provider_id").alias("provider_id"))
        .agg(F.min_by(F.struct("_provider.provider_name"), "_pos").alias("_first"))
        .select("snapshot_date", "movie_id", "country", "offer", "provider_id", "_first.provider_name")
    )


# Reference SQL (DuckDB, over the tables registered as views) -------------------

# For every listed movie: first and last listed date, days listed, slots and best rank.
MOVIE_LISTING_SPAN_SQL = f"""
SELECT movie_id, min(run_date) AS first_date, max(run_date) AS last_date,
       count(DISTINCT run_date)::BIGINT AS days_listed, count(*)::BIGINT AS slots, min(rank) AS best_rank
FROM ({LISTING_SLOTS_SQL}) WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

# Each movie's best daily rank and its move since the calendar day before.
DAILY_RANK_MOVES_SQL = f"""
WITH best AS (
    SELECT run_date, movie_id, min(rank) AS rank FROM ({LISTING_SLOTS_SQL})
    WHERE movie_id IS NOT NULL GROUP BY run_date, movie_id
)
SELECT b.run_date, b.movie_id, b.rank, p.rank AS prev_rank, p.rank - b.rank AS rank_change
FROM best b LEFT JOIN best p ON p.movie_id = b.movie_id AND p.run_date = b.run_date - INTERVAL 1 DAY
"""

# Per run date: landed and usable listing pages, gaps, announced page count and short pages.
LISTING_PAGE_COVERAGE_SQL = """
WITH flagged AS (
    SELECT DISTINCT fetch_id, run_date, page, status, fetched_at, body,
           coalesce(CASE WHEN status = 200 AND json_valid(body) THEN json_type(body::JSON) = 'OBJECT' END, false) AS usable
    FROM listing_pages
), pages AS (
    SELECT run_date, page, bool_or(usable) AS has_usable,
           arg_max_null(CASE WHEN usable THEN body END, (fetched_at, fetch_id)) FILTER (WHERE usable) AS body
    FROM flagged GROUP BY run_date, page
)
SELECT run_date, count(*)::BIGINT AS pages_landed, count(*) FILTER (WHERE has_usable)::BIGINT AS pages_usable,
       min(page) AS min_page, max(page) AS max_page, (max(page) - min(page) + 1 - count(*))::BIGINT AS gaps,
       max(TRY_CAST(json_extract(body, '$.total_pages') AS INTEGER)) AS announced,
       count(*) FILTER (WHERE has_usable AND json_array_length(json_extract(body, '$.results')) < 20)::BIGINT AS short_pages
FROM pages GROUP BY run_date
"""

# Every distinct landed row of the three kinds with its decode outcome (shared by the landing reports).
_DECODED_LANDINGS = """
WITH landed AS (
    SELECT 'listing' AS kind, fetch_id, run_date, page::BIGINT AS request_key, status, fetched_at, body FROM listing_pages
    UNION ALL SELECT 'movie', fetch_id, run_date, movie_id, status, fetched_at, body FROM movie_details
    UNION ALL SELECT 'person', fetch_id, run_date, person_id, status, fetched_at, body FROM person_details
), counted AS (
    SELECT kind, fetch_id, run_date, request_key, status, fetched_at, body, count(*) AS copies
    FROM landed GROUP BY ALL
)
SELECT *,
       coalesce(CASE WHEN status = 200 AND json_valid(body) THEN json_type(body::JSON) = 'OBJECT' END, false) AS usable,
       CAST(timezone('UTC', fetched_at) AS DATE) > run_date AS late,
       CAST(timezone('UTC', fetched_at) AS DATE) - run_date AS days_late
FROM counted
"""

# Per run date and response kind: attempts, failures, unparsable bodies, repeats and late arrivals.
LANDING_HEALTH_SQL = f"""
WITH d AS ({_DECODED_LANDINGS}),
r AS (
    SELECT kind, run_date, request_key, bool_or(usable) AS served FROM d GROUP BY ALL
)
SELECT kind, run_date, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       count(DISTINCT request_key)::BIGINT AS requests, count(*) FILTER (WHERE usable)::BIGINT AS usable,
       count(*) FILTER (WHERE status <> 200)::BIGINT AS failed_status,
       count(*) FILTER (WHERE status = 200 AND body IS NULL)::BIGINT AS null_body,
       count(*) FILTER (WHERE status = 200 AND body IS NOT NULL AND NOT usable)::BIGINT AS unparsable,
       count(*) FILTER (WHERE late)::BIGINT AS late,
       (SELECT count(*) FROM r WHERE r.kind = d.kind AND r.run_date = d.run_date AND NOT r.served)::BIGINT AS unserved
FROM d GROUP BY kind, run_date
"""

# Requests with landed rows but no usable one, with their last attempt.
UNSERVED_REQUESTS_SQL = f"""
WITH d AS ({_DECODED_LANDINGS})
SELECT kind, run_date, request_key, count(*)::BIGINT AS attempts,
       arg_max_null(status, (fetched_at, fetch_id)) AS last_status,
       arg_max_null(CASE WHEN status <> 200 THEN 'status' WHEN body IS NULL THEN 'null_body' ELSE 'unparsable' END,
               (fetched_at, fetch_id)) AS last_error
FROM d GROUP BY kind, run_date, request_key HAVING NOT bool_or(usable)
"""

# Requests answered by more than one landed row.
REPEATED_LANDINGS_SQL = f"""
WITH d AS ({_DECODED_LANDINGS})
SELECT kind, run_date, request_key, sum(copies)::BIGINT AS copies, (sum(copies) - count(*))::BIGINT AS exact_repeats,
       count(*) FILTER (WHERE usable)::BIGINT AS usable_versions,
       count(DISTINCT body) FILTER (WHERE usable) > 1 AS differing
FROM d GROUP BY kind, run_date, request_key HAVING sum(copies) > 1
"""

# Rows that landed after their run date, and whether each is its request's chosen response.
LATE_LANDINGS_SQL = f"""
WITH d AS ({_DECODED_LANDINGS}),
chosen AS (
    SELECT kind, run_date, request_key, arg_max_null(fetch_id, (fetched_at, fetch_id)) AS fetch_id
    FROM d WHERE usable GROUP BY ALL
)
SELECT d.kind, d.fetch_id, d.run_date, d.request_key, d.days_late::INTEGER AS days_late, d.usable,
       c.fetch_id IS NOT NULL AS chosen
FROM d LEFT JOIN chosen c
  ON c.kind = d.kind AND c.run_date = d.run_date AND c.request_key = d.request_key AND c.fetch_id = d.fetch_id
WHERE d.late
"""

# The ten most popular staged movies of each run date.
TOP_TEN_POPULAR_SQL = f"""
SELECT snapshot_date, position::INTEGER AS position, movie_id, popularity FROM (
    SELECT snapshot_date, movie_id, popularity,
           row_number() OVER (PARTITION BY snapshot_date ORDER BY popularity DESC, movie_id ASC) AS position
    FROM ({STAGED_FACTS_SQL}) WHERE popularity IS NOT NULL
) WHERE position <= 10
"""

# Per first director: distinct movies, snapshots, first and last date.
DIRECTOR_FILMOGRAPHY_SQL = f"""
SELECT director_id, count(DISTINCT movie_id)::BIGINT AS movies, count(*)::BIGINT AS snapshots,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM ({STAGED_FACTS_SQL}) GROUP BY director_id
"""

# Staged movies per run date and language.
MOVIES_PER_LANGUAGE_SQL = f"SELECT snapshot_date, language, count(*)::BIGINT AS movies FROM ({STAGED_MOVIES_SQL}) GROUP BY ALL"

# Staged directors per run date and birth country.
DIRECTORS_PER_COUNTRY_SQL = (
    f"SELECT snapshot_date, birth_country, count(*)::BIGINT AS directors FROM ({STAGED_DIRECTORS_SQL}) GROUP BY ALL"
)

# Staged movies per run date and release year.
MOVIES_PER_YEAR_SQL = f"SELECT snapshot_date, release_year, count(*)::BIGINT AS movies FROM ({STAGED_MOVIES_SQL}) GROUP BY ALL"

# Rejected slots per run date and reason, distinct movies among them and their share of all slots.
REJECTIONS_PER_REASON_SQL = f"""
WITH r AS (SELECT run_date, movie_id, unnest(reasons) AS reason FROM ({REJECTED_SLOTS_SQL})),
     a AS (SELECT run_date, count(*) AS all_slots FROM ({LISTING_SLOTS_SQL}) GROUP BY run_date)
SELECT r.run_date, reason, count(*)::BIGINT AS slots, count(DISTINCT movie_id)::BIGINT AS movies,
       count(*) / any_value(a.all_slots) AS share
FROM r JOIN a USING (run_date) GROUP BY r.run_date, reason
"""

# Listing rating against detail rating for each staged movie and date.
RATING_GAPS_SQL = f"""
SELECT m.snapshot_date, m.movie_id, m.listing_rating, f.rating, m.listing_rating - f.rating AS gap
FROM ({STAGED_MOVIES_SQL}) m JOIN ({STAGED_FACTS_SQL}) f USING (snapshot_date, movie_id)
"""

# Per run date: distinct movies listed, entered, dropped and kept since the previous run date.
LISTING_CHURN_SQL = f"""
WITH l AS (SELECT DISTINCT run_date, movie_id FROM ({LISTING_SLOTS_SQL}) WHERE movie_id IS NOT NULL),
     d AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev_date
           FROM (SELECT DISTINCT run_date FROM listing_pages))
SELECT d.run_date, d.prev_date,
       (SELECT count(*) FROM l WHERE l.run_date = d.run_date)::BIGINT AS listed,
       (SELECT count(*) FROM l WHERE l.run_date = d.run_date
          AND movie_id NOT IN (SELECT movie_id FROM l p WHERE p.run_date = d.prev_date))::BIGINT AS entered,
       (SELECT count(*) FROM l p WHERE p.run_date = d.prev_date
          AND movie_id NOT IN (SELECT movie_id FROM l WHERE l.run_date = d.run_date))::BIGINT AS dropped,
       (SELECT count(*) FROM l WHERE l.run_date = d.run_date
          AND movie_id IN (SELECT movie_id FROM l p WHERE p.run_date = d.prev_date))::BIGINT AS kept
FROM d
"""

# Staged movies whose title matches none of the stored titles of the same id.
TITLE_DRIFT_SQL = f"""
SELECT s.snapshot_date, s.movie_id, s.title AS staged_title, min(d.title) AS stored_title, count(*)::BIGINT AS stored_copies
FROM ({STAGED_MOVIES_SQL}) s JOIN dw_movie d USING (movie_id)
GROUP BY s.snapshot_date, s.movie_id, s.title
HAVING NOT bool_or(d.title IS NOT DISTINCT FROM s.title)
"""

# Staged directors whose birth country differs from their stored, else first staged, value.
BIRTHPLACE_DRIFT_SQL = f"""
WITH staged AS ({STAGED_DIRECTORS_SQL}),
stored AS (SELECT director_id, min(birth_country) AS country FROM dw_director GROUP BY director_id),
first AS (SELECT director_id, arg_min_null(birth_country, snapshot_date) AS country FROM staged GROUP BY director_id)
SELECT s.snapshot_date, s.director_id, s.birth_country,
       CASE WHEN st.director_id IS NOT NULL THEN st.country ELSE f.country END AS reference_country,
       CASE WHEN st.director_id IS NOT NULL THEN 'stored' ELSE 'staged' END AS source
FROM staged s LEFT JOIN stored st USING (director_id) LEFT JOIN first f USING (director_id)
WHERE s.birth_country IS DISTINCT FROM (CASE WHEN st.director_id IS NOT NULL THEN st.country ELSE f.country END)
"""

# Per run date: the latest landing of a usable response and its delay after the date began.
LOAD_LATENCY_SQL = """
WITH landed AS (
    SELECT run_date, fetched_at, status, body FROM listing_pages
    UNION ALL SELECT run_date, fetched_at, status, body FROM movie_details
    UNION ALL SELECT run_date, fetched_at, status, body FROM person_details
), changes AS (
    SELECT run_date, max(fetched_at) FILTER (
        WHERE CASE WHEN status = 200 AND json_valid(body) THEN json_type(body::JSON) = 'OBJECT' END) AS last_change
    FROM landed GROUP BY run_date
)
SELECT run_date, last_change, (epoch_us(last_change) - epoch_us(run_date::TIMESTAMP)) / 1e6 AS delay_seconds FROM changes
"""

# Per run date and first director: slots, those lost with their director, and the share of the date's slots.
DIRECTOR_LOSSES_SQL = f"""
SELECT run_date, director_id, count(*) AS slots, count(*) FILTER (WHERE lost) AS lost,
       count(*) FILTER (WHERE lost) / sum(count(*)) OVER (PARTITION BY run_date) AS share
FROM (SELECT *, list_has_any(reasons, ['no_director', 'bad_payload']) AS lost FROM ({CHECKED_SLOTS_SQL}))
GROUP BY run_date, director_id
"""

# Versions of each movie's staged values with the dates they hold for.
MOVIE_VERSIONS_SQL = f"""
WITH staged AS (SELECT *, (title, release_year, listing_rating, runtime, language, budget) AS v FROM ({STAGED_MOVIES_SQL})),
flagged AS (
    SELECT *, row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w AS starts
    FROM staged WINDOW w AS (PARTITION BY movie_id ORDER BY snapshot_date)
), numbered AS (
    SELECT *, (sum(starts::INTEGER) OVER (PARTITION BY movie_id ORDER BY snapshot_date))::INTEGER AS version FROM flagged
), versions AS (
    SELECT movie_id, version, min(snapshot_date) AS valid_from, count(*) AS snapshots, min(title) AS title,
           min(release_year) AS release_year, min(listing_rating) AS listing_rating, min(runtime) AS runtime,
           min(language) AS language, min(budget) AS budget
    FROM numbered GROUP BY movie_id, version
)
SELECT movie_id, version, valid_from, lead(valid_from) OVER (PARTITION BY movie_id ORDER BY version) - 1 AS valid_to,
       snapshots, title, release_year, listing_rating, runtime, language, budget
FROM versions
"""
