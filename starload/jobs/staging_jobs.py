"""Jobs over the landed responses: decoding, chosen responses, listing slots,
per-value rules, quarantine and the staged star tables.

Each job takes a SparkSession and the folder holding the tables as Parquet
(``listing_pages``, ``movie_details``, ``person_details``) and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas as S
from starload.functions import expressions as X
from starload.operators.keys import key_variants, row_counts
from starload.plans.staging import FACT_MEASURES, Staging

PAGE_SIZE = 20


def _staging(spark: SparkSession, tables_dir: str, **kw) -> Staging:
    return Staging.from_tables(spark, tables_dir, **kw)


def _all_decoded(st: Staging) -> DataFrame:
    """Decoded rows of the three kinds together, without their kind-specific payloads."""
    parts = [st.listing_decoded, st.details_decoded, st.people_decoded]
    return reduce(DataFrame.unionByName, [p.drop("payload") for p in parts])


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct landed response of the three kinds, with whether it is usable and why not."""
    from starload.sources.landed import decoded_rows

    rows = decoded_rows(_all_decoded(_staging(spark, tables_dir)))
    return rows.select(
        "kind", "fetch_id", "run_date", "request_key", "status", "usable", "error", "late", "field_count"
    )


def source_paged_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chosen response per run date and listing page, as a paged scan returns it."""
    p = _staging(spark, tables_dir).pages
    return p.select(
        "run_date", "page", "fetch_id", "fetched_at", F.col("item_count").cast("int").alias("item_count"), "responses"
    )


def source_movie_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chosen, typed movie detail per run date and movie."""
    d = _staging(spark, tables_dir).details
    return d.select("run_date", "movie_id", "fetch_id", *S.MEASURES, F.col("crew_size").cast("int"), "responses")


def source_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chosen, typed person response per run date and person."""
    p = _staging(spark, tables_dir).people
    return p.select(
        "run_date", "person_id", "fetch_id", "name", "birthday", "has_birthday", "place_of_birth", "has_place",
        "responses",
    )


def unnest_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ordered row per listing slot of every run date's chosen pages."""
    return _staging(spark, tables_dir).all_slots


def first_n_listed(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """The first n listing slots of each run date, before any dedup."""
    return _staging(spark, tables_dir, limit=n).slots


def pages_needed(n: int) -> int:
    """Listing pages a run limited to n movies reads, 20 items per page."""
    return (n - 1) // PAGE_SIZE + 1 if n >= 1 else 0


def pages_for_limit(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """The listing pages a run limited to n movies must read, per run date."""
    st = _staging(spark, tables_dir)
    landed = st.listing_landed.where(F.col("page").between(1, pages_needed(n))).select("run_date", "page").distinct()
    need = F.least(F.lit(PAGE_SIZE), F.lit(n) - F.lit(PAGE_SIZE) * (F.col("page") - 1))
    return landed.select("run_date", "page", need.cast("int").alias("needed_items"))


def fetch_retry_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with landed rows but no usable response, which must be fetched again."""
    from starload.sources.landed import last_attempt

    tries = last_attempt(_all_decoded(_staging(spark, tables_dir)))
    return tries.where(~F.col("any_usable")).select(
        "kind", "run_date", "request_key", "attempts", "last_status", "last_error"
    )


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing slots that cannot be loaded, with every reason."""
    return _staging(spark, tables_dir).rejected


def release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release year of every listing slot from its release date text."""
    s = _staging(spark, tables_dir).all_slots
    return s.select("run_date", "page", "pos", "release_date", X.release_year(F.col("release_date")).alias("release_year"))


def absent_field_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absent measure keys of each chosen movie detail, told apart from explicit nulls."""
    d = _staging(spark, tables_dir).details
    return d.select("run_date", "movie_id", "missing_fields", *S.MEASURES)


def first_director(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chosen detail's first crew entry whose job is exactly Director."""
    d = _staging(spark, tables_dir).details
    return d.select("run_date", "movie_id", "director_id", "director_name", F.col("directors").cast("int"))


def birth_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chosen person's birth country derived from the birthplace."""
    p = _staging(spark, tables_dir).people
    return p.select("run_date", "person_id", "place_of_birth", "birth_country")


def first_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chosen detail's language: the first spoken language's name, or the default text."""
    d = _staging(spark, tables_dir).details
    return d.select("run_date", "movie_id", "language")


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched values coerced to the warehouse types, with the columns that do not fit."""
    return _staging(spark, tables_dir).conformed


def join_movie_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing slot with its chosen detail of the same run date, or nulls."""
    s = _staging(spark, tables_dir).slot_inputs
    return s.select("run_date", "page", "pos", "movie_id", "detail_fetch_id", *S.MEASURES)


def join_director_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each slot whose detail names a first director, with that person's chosen response."""
    s = _staging(spark, tables_dir).slot_inputs.where(F.col("has_director"))
    return s.select(
        "run_date", "page", "pos", "movie_id", "director_id", "director_name", "person_fetch_id", "birthday",
        F.when(F.col("person_fetch_id").isNotNull(), F.col("birth_country")).alias("birth_country"),
    )


def enriched_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide typed record per accepted listing slot."""
    return _staging(spark, tables_dir).enriched.drop("rank")


# Projections checked for whole-row repeats and key violations, with the JSON kind of each value.
PROJECTIONS = {
    "movie": (
        ["movie_id"],
        [("movie_id", "int"), ("title", "string"), ("release_year", "int"), ("listing_rating", "double"),
         ("runtime", "int"), ("language", "string"), ("budget", "double")],
    ),
    "director": (
        ["director_id"],
        [("director_id", "int"), ("director_name", "string"), ("birth_date", "date"), ("birth_country", "string")],
    ),
    "fact": (
        ["movie_id", "director_id"],
        [("movie_id", "int"), ("director_id", "int"), ("rating", "double"), ("vote_count", "int"),
         ("popularity", "double"), ("revenue", "double")],
    ),
}


def _row_json(cols: list[tuple[str, str]]):
    parts = [X.json_value_text(F.col(c), kind) for c, kind in cols]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct whole rows of the movie, director and fact projections per run date, with copies."""
    e = _staging(spark, tables_dir).enriched_counts
    parts = []
    for table, (_, cols) in PROJECTIONS.items():
        names = [c for c, _ in cols]
        counted = row_counts(e, names, ["run_date"], "copies")
        parts.append(
            counted.select(F.lit(table).alias("table_name"), "run_date", _row_json(cols).alias("row_json"), "copies")
        )
    return reduce(DataFrame.unionByName, parts)


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged keys given with different values by several accepted slots."""
    e = _staging(spark, tables_dir).enriched_counts
    parts = []
    for table, (keys, cols) in PROJECTIONS.items():
        names = [c for c, _ in cols]
        v = key_variants(e, keys, names, ["run_date"], "copies").where(F.col("variants") > 1)
        parts.append(
            v.select(
                F.lit(table).alias("table_name"),
                "run_date",
                (F.col("movie_id") if "movie_id" in keys else F.lit(None).cast("bigint")).alias("movie_id"),
                (F.col("director_id") if "director_id" in keys else F.lit(None).cast("bigint")).alias("director_id"),
                "variants",
                F.col("rows").alias("slots"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def first_row_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-listed slot of each movie per run date, with the movie's slot count."""
    s = _staging(spark, tables_dir).all_slots.where(F.col("movie_id").isNotNull())
    values = ["page", "pos", "rank", "title", "release_date", "listing_rating"]
    picked = F.min_by(F.struct(*values), F.col("rank"))
    return s.groupBy("run_date", "movie_id").agg(picked.alias("_f"), F.count(F.lit(1)).alias("slots")).select(
        "run_date", "movie_id", *[F.col(f"_f.{v}").alias(v) for v in values], "slots"
    )


def dim_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged movie dimension of each run date."""
    return _staging(spark, tables_dir).dim_movie


def dim_director(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged director dimension of each run date."""
    return _staging(spark, tables_dir).dim_director


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged date dimension: one row per run date."""
    return _staging(spark, tables_dir).dim_date


def fact_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged daily snapshot facts of every run date."""
    return _staging(spark, tables_dir).fact


def star_join(st: Staging) -> DataFrame:
    """Each staged fact joined to its staged movie, director and date rows of the same run date.

    Facts and movie rows share one per-movie aggregate, so only the director
    and date rows are joined.
    """
    first = st.first_slots.withColumnRenamed("run_date", "snapshot_date").drop("director_name", "birth_date", "birth_country")
    joined = first.join(st.dim_director, ["snapshot_date", "director_id"]).join(st.dim_date, ["snapshot_date"])
    return joined.select(
        "movie_id", "director_id", "snapshot_date", *FACT_MEASURES,
        "title", "release_year", "listing_rating", "runtime", "language", "budget",
        "name", "birth_date", "birth_country", "year", "month", "day",
    )


def star_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star schema of every run date: each fact with its three dimensions."""
    return star_join(_staging(spark, tables_dir))



# Reference SQL (DuckDB, over the tables registered as views) -------------------

# Every distinct landed response of the three kinds, decoded.
DECODED_RESPONSES_SQL = """
WITH landed AS (
    SELECT 'listing' AS kind, fetch_id, run_date, page::BIGINT AS request_key, status, fetched_at, body FROM listing_pages
    UNION ALL
    SELECT 'movie', fetch_id, run_date, movie_id, status, fetched_at, body FROM movie_details
    UNION ALL
    SELECT 'person', fetch_id, run_date, person_id, status, fetched_at, body FROM person_details
), flagged AS (
    SELECT *, coalesce(CASE WHEN status = 200 AND json_valid(body) THEN json_type(body::JSON) = 'OBJECT' END, false) AS usable
    FROM (SELECT DISTINCT * FROM landed)
)
SELECT kind, fetch_id, run_date, request_key, status, usable,
       CASE WHEN usable THEN NULL WHEN status <> 200 THEN 'status' WHEN body IS NULL THEN 'null_body' ELSE 'unparsable' END AS error,
       CAST(timezone('UTC', fetched_at) AS DATE) > run_date AS late,
       CASE WHEN usable THEN len(json_keys(body::JSON))::INTEGER END AS field_count
FROM flagged
"""

# One chosen response per run date and listing page.
CHOSEN_LISTING_PAGES_SQL = """
WITH flagged AS (
    SELECT DISTINCT fetch_id, run_date, page, status, fetched_at, body,
           coalesce(CASE WHEN status = 200 AND json_valid(body) THEN json_type(body::JSON) = 'OBJECT' END, false) AS usable
    FROM listing_pages
)
SELECT run_date, page,
       arg_max_null(fetch_id, (fetched_at, fetch_id)) FILTER (WHERE usable) AS fetch_id,
       max(fetched_at) FILTER (WHERE usable) AS fetched_at,
       arg_max_null(item_count, (fetched_at, fetch_id)) FILTER (WHERE usable) AS item_count,
       count(DISTINCT fetch_id) AS responses
FROM (
    SELECT *, CASE WHEN usable THEN json_array_length(json_extract(body, '$.results'))::INTEGER END AS item_count
    FROM flagged
) GROUP BY run_date, page
"""

# One ordered row per listing slot of the chosen pages.
LISTING_SLOTS_SQL = """
WITH flagged AS (
    SELECT DISTINCT fetch_id, run_date, page, status, fetched_at, body,
           coalesce(CASE WHEN status = 200 AND json_valid(body) THEN json_type(body::JSON) = 'OBJECT' END, false) AS usable
    FROM listing_pages
), chosen AS (
    SELECT run_date, page, arg_max_null(body, (fetched_at, fetch_id)) AS body
    FROM flagged WHERE usable GROUP BY run_date, page
), pages AS (
    SELECT run_date, page, json_extract(body, '$.results') AS results,
           coalesce(json_array_length(json_extract(body, '$.results')), 0) AS n
    FROM chosen
), offsets AS (
    SELECT *, coalesce(sum(n) OVER (PARTITION BY run_date ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset_
    FROM pages
), items AS (
    SELECT run_date, page, offset_, unnest(range(n::BIGINT)) AS pos, results FROM offsets
)
SELECT run_date, page, pos::INTEGER AS pos, (offset_ + pos + 1)::BIGINT AS rank,
       TRY_CAST(json_extract(results, '$[' || pos || '].id') AS BIGINT) AS movie_id,
       json_extract_string(results, '$[' || pos || '].title') AS title,
       json_extract_string(results, '$[' || pos || '].release_date') AS release_date,
       TRY_CAST(json_extract(results, '$[' || pos || '].vote_average') AS DOUBLE) AS listing_rating
FROM items
"""

# The first 15 listing slots of each run date.
FIRST_15_SLOTS_SQL = f"SELECT * FROM ({LISTING_SLOTS_SQL}) WHERE rank <= 15"

# Release year of every listing slot.
SLOT_RELEASE_YEARS_SQL = f"""
SELECT run_date, page, pos, release_date,
       CASE WHEN regexp_full_match(substr(release_date, 1, 4), '[0-9]{{4}}') THEN substr(release_date, 1, 4)::INTEGER END AS release_year
FROM ({LISTING_SLOTS_SQL})
"""

# The first-listed slot of each movie per run date.
FIRST_SLOT_PER_MOVIE_SQL = f"""
SELECT run_date, movie_id,
       arg_min_null(page, rank) AS page, arg_min_null(pos, rank) AS pos, min(rank) AS rank,
       arg_min_null(title, rank) AS title, arg_min_null(release_date, rank) AS release_date,
       arg_min_null(listing_rating, rank) AS listing_rating, count(*)::BIGINT AS slots
FROM ({LISTING_SLOTS_SQL}) WHERE movie_id IS NOT NULL GROUP BY run_date, movie_id
"""

# Listing pages a run limited to 15 movies reads, per run date.
PAGES_FOR_15_SQL = """
SELECT DISTINCT run_date, page, least(20, 15 - 20 * (page - 1))::INTEGER AS needed_items
FROM listing_pages WHERE page BETWEEN 1 AND 1
"""

# The date dimension: one row per run date of the listing.
RUN_DATES_SQL = """
SELECT DISTINCT run_date AS snapshot_date, year(run_date)::INTEGER AS year, month(run_date)::INTEGER AS month,
       day(run_date)::INTEGER AS day
FROM listing_pages
"""

# The chosen usable response of each request of one landed table (movie_details or person_details).
_CHOSEN_RESPONSES = """
WITH flagged AS (
    SELECT DISTINCT fetch_id, run_date, {key} AS request_key, status, fetched_at, body,
           coalesce(CASE WHEN status = 200 AND json_valid(body) THEN json_type(body::JSON) = 'OBJECT' END, false) AS usable
    FROM {table}
)
SELECT run_date, request_key AS {key},
       arg_max_null(fetch_id, (fetched_at, fetch_id)) FILTER (WHERE usable) AS fetch_id,
       arg_max_null(CASE WHEN usable THEN body END, (fetched_at, fetch_id)) FILTER (WHERE usable) AS body,
       count(DISTINCT fetch_id)::BIGINT AS responses
FROM flagged GROUP BY run_date, request_key HAVING bool_or(usable)
"""
_CHOSEN_DETAILS = _CHOSEN_RESPONSES.format(key="movie_id", table="movie_details")
_CHOSEN_PEOPLE = _CHOSEN_RESPONSES.format(key="person_id", table="person_details")

# One chosen, typed movie detail per run date and movie.
CHOSEN_DETAILS_SQL = f"""
SELECT run_date, movie_id, fetch_id,
       TRY_CAST(json_extract(body, '$.popularity') AS DOUBLE) AS popularity,
       TRY_CAST(json_extract(body, '$.budget') AS DOUBLE) AS budget,
       TRY_CAST(json_extract(body, '$.revenue') AS DOUBLE) AS revenue,
       TRY_CAST(json_extract(body, '$.vote_count') AS BIGINT) AS vote_count,
       TRY_CAST(json_extract(body, '$.vote_average') AS DOUBLE) AS vote_average,
       TRY_CAST(json_extract(body, '$.runtime') AS BIGINT) AS runtime,
       coalesce(json_array_length(json_extract(body, '$.credits.crew')), 0)::INTEGER AS crew_size,
       responses
FROM ({_CHOSEN_DETAILS})
"""

# Absent measure keys of each chosen movie detail, in measure order.
ABSENT_MEASURES_SQL = f"""
SELECT run_date, movie_id,
       list_filter(['popularity', 'budget', 'revenue', 'vote_count', 'vote_average', 'runtime'],
                   lambda k: NOT list_contains(json_keys(body), k)) AS missing_fields,
       TRY_CAST(json_extract(body, '$.popularity') AS DOUBLE) AS popularity,
       TRY_CAST(json_extract(body, '$.budget') AS DOUBLE) AS budget,
       TRY_CAST(json_extract(body, '$.revenue') AS DOUBLE) AS revenue,
       TRY_CAST(json_extract(body, '$.vote_count') AS BIGINT) AS vote_count,
       TRY_CAST(json_extract(body, '$.vote_average') AS DOUBLE) AS vote_average,
       TRY_CAST(json_extract(body, '$.runtime') AS BIGINT) AS runtime
FROM ({_CHOSEN_DETAILS})
"""

# Each chosen detail's first crew entry whose job is exactly Director, and how many qualify.
FIRST_DIRECTORS_SQL = f"""
WITH crews AS (
    SELECT run_date, movie_id,
           list_filter(coalesce(from_json(json_extract(body, '$.credits.crew'), '[{{"id": "BIGINT", "name": "VARCHAR", "job": "VARCHAR"}}]'), []),
                       lambda m: m.job = 'Director') AS directors
    FROM ({_CHOSEN_DETAILS})
)
SELECT run_date, movie_id, directors[1].id AS director_id, directors[1].name AS director_name,
       len(directors)::INTEGER AS directors
FROM crews
"""

# Each chosen detail's language: its first spoken language's name, or the default text.
FIRST_LANGUAGES_SQL = f"""
SELECT run_date, movie_id,
       CASE WHEN json_type(json_extract(body, '$.spoken_languages[0]')) = 'OBJECT'
                 AND list_contains(json_keys(json_extract(body, '$.spoken_languages[0]')), 'name')
            THEN json_extract_string(body, '$.spoken_languages[0].name')
            ELSE 'Desconocido' END AS language
FROM ({_CHOSEN_DETAILS})
"""

# One chosen person response per run date and person.
CHOSEN_PEOPLE_SQL = f"""
SELECT run_date, person_id, fetch_id,
       json_extract_string(body, '$.name') AS name,
       json_extract_string(body, '$.birthday') AS birthday,
       list_contains(json_keys(body), 'birthday') AS has_birthday,
       json_extract_string(body, '$.place_of_birth') AS place_of_birth,
       list_contains(json_keys(body), 'place_of_birth') AS has_place,
       responses
FROM ({_CHOSEN_PEOPLE})
"""

# Each chosen person's birth country: the text after the last ', ' of the birthplace, or 'N/A'.
BIRTH_COUNTRIES_SQL = f"""
SELECT run_date, person_id, place_of_birth,
       CASE WHEN place_of_birth IS NULL OR place_of_birth = '' THEN 'N/A'
            ELSE string_split(place_of_birth, ', ')[-1] END AS birth_country
FROM (SELECT run_date, person_id, json_extract_string(body, '$.place_of_birth') AS place_of_birth FROM ({_CHOSEN_PEOPLE}))
"""

# Each listing slot with its chosen detail and person, and its rejection reasons.
_CHECKED_SLOTS = f"""
WITH d AS (
    SELECT run_date, movie_id, fetch_id AS detail_fetch_id,
           TRY_CAST(json_extract(body, '$.popularity') AS DOUBLE) AS popularity,
           TRY_CAST(json_extract(body, '$.budget') AS DOUBLE) AS budget,
           TRY_CAST(json_extract(body, '$.revenue') AS DOUBLE) AS revenue,
           TRY_CAST(json_extract(body, '$.vote_count') AS BIGINT) AS vote_count,
           TRY_CAST(json_extract(body, '$.vote_average') AS DOUBLE) AS vote_average,
           TRY_CAST(json_extract(body, '$.runtime') AS BIGINT) AS runtime,
           list_filter(['popularity', 'budget', 'revenue', 'vote_count', 'vote_average', 'runtime'],
                       lambda k: NOT list_contains(json_keys(body), k)) AS missing_fields,
           list_filter(coalesce(from_json(json_extract(body, '$.credits.crew'), '[{{"id": "BIGINT", "name": "VARCHAR", "job": "VARCHAR"}}]'), []),
                       lambda m: m.job = 'Director')[1] AS director,
           CASE WHEN json_type(json_extract(body, '$.spoken_languages[0]')) = 'OBJECT'
                     AND list_contains(json_keys(json_extract(body, '$.spoken_languages[0]')), 'name')
                THEN json_extract_string(body, '$.spoken_languages[0].name') ELSE 'Desconocido' END AS language
    FROM ({_CHOSEN_DETAILS})
), p AS (
    SELECT run_date, person_id, fetch_id AS person_fetch_id,
           json_extract_string(body, '$.birthday') AS birthday,
           list_contains(json_keys(body), 'birthday') AS has_birthday,
           CASE WHEN coalesce(json_extract_string(body, '$.place_of_birth'), '') = '' THEN 'N/A'
                ELSE string_split(json_extract_string(body, '$.place_of_birth'), ', ')[-1] END AS birth_country
    FROM ({_CHOSEN_PEOPLE})
), joined AS (
    SELECT s.*,
           CASE WHEN regexp_full_match(substr(s.release_date, 1, 4), '[0-9]{{4}}') THEN substr(s.release_date, 1, 4)::INTEGER END AS release_year,
           d.detail_fetch_id, d.popularity, d.budget, d.revenue, d.vote_count, d.vote_average, d.runtime,
           d.missing_fields, d.director IS NOT NULL AS has_director, d.director.id AS director_id,
           d.director.name AS director_name, d.language,
           p.person_fetch_id, p.birthday, p.has_birthday, p.birth_country,
           CASE WHEN regexp_full_match(p.birthday, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(p.birthday AS DATE) END AS birth_date
    FROM ({LISTING_SLOTS_SQL}) s
    LEFT JOIN d ON d.run_date = s.run_date AND d.movie_id = s.movie_id
    LEFT JOIN p ON p.run_date = s.run_date AND p.person_id = d.director.id
)
SELECT *, list_sort(list_distinct(list_filter([
    CASE WHEN movie_id IS NULL THEN 'null_key' END,
    CASE WHEN (movie_id IS NOT NULL AND detail_fetch_id IS NULL)
              OR (coalesce(has_director, false) AND (person_fetch_id IS NULL OR NOT has_birthday)) THEN 'bad_payload' END,
    CASE WHEN detail_fetch_id IS NOT NULL AND NOT has_director THEN 'no_director' END,
    CASE WHEN release_year IS NULL THEN 'bad_year' END,
    CASE WHEN detail_fetch_id IS NOT NULL AND len(missing_fields) > 0 THEN 'missing_measure' END,
    CASE WHEN coalesce(strlen(title) > 255, false)
              OR (coalesce(has_director, false) AND coalesce(strlen(director_name) > 255, false))
              OR (detail_fetch_id IS NOT NULL AND coalesce(strlen(language) > 255, false))
              OR (person_fetch_id IS NOT NULL AND coalesce(strlen(birth_country) > 255, false))
              OR (person_fetch_id IS NOT NULL AND birthday IS NOT NULL AND birth_date IS NULL)
              OR (detail_fetch_id IS NOT NULL AND (runtime NOT BETWEEN -2147483648 AND 2147483647
                                                   OR vote_count NOT BETWEEN -2147483648 AND 2147483647))
         THEN 'bad_value' END
], lambda x: x IS NOT NULL))) AS reasons
FROM joined
"""

# Every listing slot with its inputs and rejection reasons.
CHECKED_SLOTS_SQL = _CHECKED_SLOTS

# Listing slots that cannot be loaded, with every reason.
REJECTED_SLOTS_SQL = f"SELECT run_date, page, pos, movie_id, reasons FROM ({_CHECKED_SLOTS}) WHERE len(reasons) > 0"

# One wide typed record per accepted listing slot.
_ACCEPTED_SLOTS = f"""
SELECT run_date, page, pos, rank, movie_id, title, release_year, listing_rating, popularity, budget, revenue,
       vote_count::INTEGER AS vote_count, vote_average AS rating, runtime::INTEGER AS runtime, language,
       director_id, director_name, birth_date, birth_country
FROM ({_CHECKED_SLOTS}) WHERE len(reasons) = 0
"""
ACCEPTED_SLOTS_SQL = f"SELECT * EXCLUDE (rank) FROM ({_ACCEPTED_SLOTS})"

# Staged movie dimension: each movie's first-listed accepted slot per run date.
STAGED_MOVIES_SQL = f"""
SELECT run_date AS snapshot_date, movie_id, arg_min_null(title, rank) AS title, arg_min_null(release_year, rank) AS release_year,
       arg_min_null(listing_rating, rank) AS listing_rating, arg_min_null(runtime, rank) AS runtime,
       arg_min_null(language, rank) AS language, arg_min_null(budget, rank) AS budget
FROM ({_ACCEPTED_SLOTS}) GROUP BY run_date, movie_id
"""

# Staged director dimension: the first-listed accepted slot naming each director per run date.
STAGED_DIRECTORS_SQL = f"""
SELECT run_date AS snapshot_date, director_id, arg_min_null(director_name, rank) AS name,
       arg_min_null(birth_date, rank) AS birth_date, arg_min_null(birth_country, rank) AS birth_country
FROM ({_ACCEPTED_SLOTS}) GROUP BY run_date, director_id
"""

# Staged snapshot facts: one per movie, first director and run date.
STAGED_FACTS_SQL = f"""
SELECT movie_id, director_id, run_date AS snapshot_date, arg_min_null(rating, rank) AS rating,
       arg_min_null(vote_count, rank) AS vote_count, arg_min_null(popularity, rank) AS popularity, arg_min_null(revenue, rank) AS revenue
FROM ({_ACCEPTED_SLOTS}) GROUP BY movie_id, director_id, run_date
"""

# Each listing slot with its chosen detail of the same run date.
SLOT_DETAILS_SQL = f"""
SELECT run_date, page, pos, movie_id, detail_fetch_id, popularity, budget, revenue, vote_count, vote_average, runtime
FROM ({_CHECKED_SLOTS})
"""

# Each slot whose detail names a first director, with that person's chosen response.
SLOT_DIRECTORS_SQL = f"""
SELECT run_date, page, pos, movie_id, director_id, director_name, person_fetch_id, birthday,
       CASE WHEN person_fetch_id IS NOT NULL THEN birth_country END AS birth_country
FROM ({_CHECKED_SLOTS}) WHERE has_director
"""

# Each staged fact with its movie, director and date rows.
STAR_ROWS_SQL = f"""
SELECT f.movie_id, f.director_id, f.snapshot_date, f.rating, f.vote_count, f.popularity, f.revenue,
       m.title, m.release_year, m.listing_rating, m.runtime, m.language, m.budget,
       d.name, d.birth_date, d.birth_country, t.year, t.month, t.day
FROM ({STAGED_FACTS_SQL}) f
JOIN ({STAGED_MOVIES_SQL}) m USING (snapshot_date, movie_id)
JOIN ({STAGED_DIRECTORS_SQL}) d USING (snapshot_date, director_id)
JOIN ({RUN_DATES_SQL}) t USING (snapshot_date)
"""

# Staged keys given with different values by several accepted slots.
KEY_VIOLATIONS_SQL = f"""
WITH a AS ({_ACCEPTED_SLOTS}),
m AS (SELECT run_date, movie_id, count(*) AS slots, count(DISTINCT (title, release_year, listing_rating, runtime, language, budget)) AS variants
      FROM (SELECT run_date, movie_id, title, release_year, listing_rating, runtime, language, budget FROM a) GROUP BY ALL),
d AS (SELECT run_date, director_id, count(*) AS slots, count(DISTINCT (director_name, birth_date, birth_country)) AS variants
      FROM a GROUP BY run_date, director_id),
f AS (SELECT run_date, movie_id, director_id, count(*) AS slots, count(DISTINCT (rating, vote_count, popularity, revenue)) AS variants
      FROM a GROUP BY run_date, movie_id, director_id)
SELECT 'movie' AS table_name, run_date, movie_id, NULL::BIGINT AS director_id, variants::BIGINT AS variants, slots::BIGINT AS slots
FROM m WHERE variants > 1
UNION ALL SELECT 'director', run_date, NULL, director_id, variants, slots FROM d WHERE variants > 1
UNION ALL SELECT 'fact', run_date, movie_id, director_id, variants, slots FROM f WHERE variants > 1
"""

# Enriched values coerced to warehouse types, with the columns whose value does not fit.
CONFORMED_SLOTS_SQL = f"""
SELECT run_date, page, pos, release_year,
       CASE WHEN runtime BETWEEN -2147483648 AND 2147483647 THEN runtime::INTEGER END AS runtime,
       CASE WHEN vote_count BETWEEN -2147483648 AND 2147483647 THEN vote_count::INTEGER END AS vote_count,
       budget, revenue, popularity, vote_average AS rating, birth_date,
       list_filter([
           CASE WHEN release_date IS NOT NULL AND release_year IS NULL THEN 'release_year' END,
           CASE WHEN runtime NOT BETWEEN -2147483648 AND 2147483647 THEN 'runtime' END,
           CASE WHEN vote_count NOT BETWEEN -2147483648 AND 2147483647 THEN 'vote_count' END,
           CASE WHEN person_fetch_id IS NOT NULL AND birthday IS NOT NULL AND birth_date IS NULL THEN 'birth_date' END,
           CASE WHEN strlen(title) > 255 THEN 'title' END,
           CASE WHEN strlen(director_name) > 255 THEN 'director_name' END,
           CASE WHEN strlen(language) > 255 THEN 'language' END,
           CASE WHEN person_fetch_id IS NOT NULL AND strlen(birth_country) > 255 THEN 'birth_country' END
       ], lambda x: x IS NOT NULL) AS failed
FROM ({_CHECKED_SLOTS})
WHERE movie_id IS NOT NULL AND detail_fetch_id IS NOT NULL AND has_director
"""
