"""Landed HTTP responses: read with declared schemas, decode, and choose one per request.

A landed table holds one row per HTTP response, with its request key, status,
landing time and raw body. Decoding happens row by row on the executors and
keeps only the few typed fields later steps read, so the raw bodies never cross
a shuffle. The chosen response of a request is its usable response with the
latest landing time (ties to the larger fetch id); it is picked with a
partially aggregated ``max_by``, so a request answered many times (a promoted
title is fetched once per listing slot) collapses map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas as S
from starload.functions import expressions as X


def read_landed(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a landed-response table of the given kind with its declared schema."""
    schema = S.landed_schema(kind)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _listing_payload(parsed: Column) -> Column:
    return F.struct(
        parsed["total_pages"].alias("total_pages"),
        F.transform(parsed["results"], lambda item: F.from_json(item, S.LISTED_MOVIE)).alias("results"),
    )


def _movie_payload(parsed: Column, keys: Column) -> Column:
    crew = parsed["credits"]["crew"]
    directors = F.col("_directors")
    director = F.get(directors, 0)
    oversized = [F.when(X.beyond_int32(parsed[m]), F.lit(m)) for m in S.INTEGER_MEASURES]
    return F.struct(
        *[(X.whole_number(parsed[m]) if m in S.INTEGER_MEASURES else parsed[m]).alias(m) for m in S.MEASURES],
        F.array_compact(F.array(*oversized)).alias("oversized"),
        X.missing_keys(keys, S.MEASURES).alias("missing_fields"),
        F.coalesce(F.size(crew), F.lit(0)).alias("crew_size"),
        director.isNotNull().alias("has_director"),
        director["id"].alias("director_id"),
        director["name"].alias("director_name"),
        F.coalesce(F.size(directors), F.lit(0)).alias("directors"),
        X.first_language(parsed["spoken_languages"]).alias("language"),
    )


def _person_payload(parsed: Column, keys: Column) -> Column:
    return F.struct(
        parsed["name"].alias("name"),
        parsed["birthday"].alias("birthday"),
        F.array_contains(keys, "birthday").alias("has_birthday"),
        parsed["place_of_birth"].alias("place_of_birth"),
        F.array_contains(keys, "place_of_birth").alias("has_place"),
    )


def _followed(landed: DataFrame, kind: str) -> DataFrame:
    """The landed rows with their request_key, ``usable``, and the body's keys (``_keys``) and typed fields (``_followed``)."""
    ok = F.col("status") == 200
    return landed.select(
        F.lit(kind).alias("kind"),
        "fetch_id",
        "run_date",
        F.col(S.REQUEST_KEY[kind]).cast("bigint").alias("request_key"),
        "status",
        "fetched_at",
        "body",
        F.when(ok, F.json_object_keys("body")).alias("_keys"),
        F.when(ok, X.followed_body(F.col("body"), BODY_SCHEMA[kind])).alias("_followed"),
    ).withColumn("usable", F.col("_keys").isNotNull() & X.is_one_value(F.col("_followed"), F.col("body")))


def with_usable(landed: DataFrame, kind: str) -> DataFrame:
    """The landed rows, bodies included, with their kind, request_key and whether they are usable."""
    return _followed(landed, kind).drop("_keys", "_followed")


BODY_SCHEMA = {S.LISTING: S.LISTING_BODY, S.MOVIE: S.MOVIE_BODY, S.PERSON: S.PERSON_BODY}


def decode(landed: DataFrame, kind: str) -> DataFrame:
    """Decode each landed row: usability, error reason, lateness and typed payload.

    Columns: kind, fetch_id, run_date, request_key, status, fetched_at, usable,
    error, late, field_count, body_hash (64-bit hash of the raw body, to compare
    bodies without moving them) and payload (typed struct, null unless usable).
    A response is usable when its status is 200 and its body is exactly one
    JSON object. Decoding never fails: bad bodies get a reason instead.

    Each body is parsed once for its keys and once for its typed fields, and
    each element of an array that is read once more by itself; the
    parsed values sit in their own columns, so the optimizer does not inline a
    separate parse for every field that is read.
    """
    body = F.col("body")
    keys = F.col("_keys")
    parsed = F.col("_parsed")
    error = (
        F.when(F.col("usable"), F.lit(None).cast("string"))
        .when(F.col("status") != 200, F.lit("status"))
        .when(body.isNull(), F.lit("null_body"))
        .otherwise(F.lit("unparsable"))
    )
    rows = _followed(landed, kind).withColumn("_parsed", F.when(F.col("usable"), F.get("_followed", 0)))
    if kind == S.MOVIE:
        rows = rows.withColumn("_directors", X.directors_of(parsed["credits"]["crew"]))
        payload = _movie_payload(parsed, keys)
    elif kind == S.PERSON:
        payload = _person_payload(parsed, keys)
    else:
        payload = _listing_payload(parsed)
    return rows.select(
        "kind",
        "fetch_id",
        "run_date",
        "request_key",
        "status",
        "fetched_at",
        "usable",
        error.alias("error"),
        (X.utc_date(F.col("fetched_at")) > F.col("run_date")).alias("late"),
        F.when(F.col("usable"), F.size(keys)).alias("field_count"),
        F.xxhash64("body").alias("body_hash"),
        F.when(F.col("usable"), payload).alias("payload"),
    )


def decoded_rows(decoded: DataFrame) -> DataFrame:
    """One row per distinct landed row: copies share a fetch id, so it is the row's identity."""
    cols = [c for c in decoded.columns if c != "payload"]
    return decoded.select(*cols).dropDuplicates(["kind", "fetch_id"])


def choose(decoded: DataFrame) -> DataFrame:
    """One row per (kind, run_date, request_key) with at least one landed row.

    chosen is the usable response with the latest fetched_at, ties to the larger
    fetch_id (null when none is usable); responses counts distinct landed rows.
    """
    order = F.when(F.col("usable"), F.struct("fetched_at", "fetch_id"))
    chosen = F.struct("fetch_id", "fetched_at", "payload")
    return (
        decoded.groupBy("kind", "run_date", "request_key")
        .agg(
            F.max_by(chosen, order).alias("chosen"),
            F.count_distinct("fetch_id").alias("responses"),
        )
        .select(
            "kind",
            "run_date",
            "request_key",
            F.col("chosen.fetch_id").alias("fetch_id"),
            F.col("chosen.fetched_at").alias("fetched_at"),
            F.col("chosen.payload").alias("payload"),
            "responses",
        )
    )


def last_attempt(decoded: DataFrame) -> DataFrame:
    """Per request: distinct attempts, whether any is usable, and the latest attempt's status and error."""
    last = F.struct("status", "error")
    return (
        decoded.groupBy("kind", "run_date", "request_key")
        .agg(
            F.count_distinct("fetch_id").alias("attempts"),
            F.max(F.col("usable").cast("int")).alias("_any_usable"),
            F.max_by(last, F.struct("fetched_at", "fetch_id")).alias("_last"),
        )
        .select(
            "kind",
            "run_date",
            "request_key",
            "attempts",
            (F.col("_any_usable") == 1).alias("any_usable"),
            F.col("_last.status").alias("last_status"),
            F.col("_last.error").alias("last_error"),
        )
    )
