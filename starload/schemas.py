"""Declared schemas: landed responses, the fields read from each response body,
and the four star-schema warehouse tables.

Every read goes through one of these schemas, so no job infers types from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Kinds of landed response and the column that holds each kind's request key.
LISTING = "listing"
MOVIE = "movie"
PERSON = "person"
REQUEST_KEY = {LISTING: "page", MOVIE: "movie_id", PERSON: "person_id"}
# File names of the landed tables in a tables folder.
LANDED_NAMES = {LISTING: "listing_pages", MOVIE: "movie_details", PERSON: "person_details"}
KEY_TYPE = {LISTING: T.IntegerType(), MOVIE: T.LongType(), PERSON: T.LongType()}


def landed_schema(kind: str) -> T.StructType:
    """Schema of one landed HTTP response of the given kind."""
    return T.StructType(
        [
            T.StructField("fetch_id", T.LongType()),
            T.StructField("run_date", T.DateType()),
            T.StructField(REQUEST_KEY[kind], KEY_TYPE[kind]),
            T.StructField("status", T.IntegerType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("body", T.StringType()),
        ]
    )


# Fields read from a listing page body. Arrays in bodies are read as texts, one
# per element, and each element is parsed by itself: an element of another form
# then has null fields and leaves its neighbours alone.
LISTING_BODY = T.StructType(
    [
        T.StructField("total_pages", T.LongType()),
        T.StructField("results", T.ArrayType(T.StringType())),
    ]
)
LISTED_MOVIE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("vote_average", T.DoubleType()),
    ]
)

# Fields read from a movie detail body (requested with credits appended).
# Integers are read as text, so that one too large for its column is noticed.
MOVIE_BODY = T.StructType(
    [
        T.StructField("popularity", T.DoubleType()),
        T.StructField("budget", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("vote_count", T.StringType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("runtime", T.StringType()),
        T.StructField("spoken_languages", T.ArrayType(T.StringType())),
        T.StructField("credits", T.StructType([T.StructField("crew", T.ArrayType(T.StringType()))])),
    ]
)
CREW_MEMBER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("job", T.StringType()),
    ]
)
# A spoken language is read as a map, which tells a null name from an absent one.
SPOKEN_LANGUAGE = T.MapType(T.StringType(), T.StringType())

# Fields read from a person body.
PERSON_BODY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("birthday", T.StringType()),
        T.StructField("place_of_birth", T.StringType()),
    ]
)

# The six detail measures, in the order absent keys are reported.
MEASURES = ["popularity", "budget", "revenue", "vote_count", "vote_average", "runtime"]
INTEGER_MEASURES = ["vote_count", "runtime"]

# Star-schema tables as stored in the warehouse.
DIM_MOVIE = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("listing_rating", T.DoubleType()),
        T.StructField("runtime", T.IntegerType()),
        T.StructField("language", T.StringType()),
        T.StructField("budget", T.DoubleType()),
    ]
)
DIM_DIRECTOR = T.StructType(
    [
        T.StructField("director_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("birth_country", T.StringType()),
    ]
)
FACT = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("director_id", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("vote_count", T.IntegerType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)
DIM_DATE = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

# Star tables by short name: schema, key columns, partition column.
STAR_TABLES = {
    "movie": (DIM_MOVIE, ["movie_id"], None),
    "director": (DIM_DIRECTOR, ["director_id"], None),
    "fact": (FACT, ["movie_id", "director_id", "snapshot_date"], "snapshot_date"),
    "date": (DIM_DATE, ["snapshot_date"], None),
}
# Listing slots that loads set aside, as the changes that each load made: a slot's latest row tells how it stands.
# Reasons are joined by commas, so that the table can be in a database too.
QUARANTINE = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("reasons", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("load_id", T.LongType()),
    ]
)
# Every table a warehouse can hold, described in the same way.
WAREHOUSE_TABLES = STAR_TABLES | {"quarantine": (QUARANTINE, ["run_date", "page", "pos"], "run_date")}
# Load order: dimensions before facts, so a fact never lands without them.
LOAD_ORDER = ["movie", "director", "date", "fact"]
# File names of the stored tables in a tables folder.
STORED_NAMES = {"movie": "dw_movie", "director": "dw_director", "fact": "dw_fact", "date": "dw_date"}
