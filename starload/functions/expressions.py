"""Column expressions for the per-value rules of the movie catalogue load.

All of them are native Spark expressions, so they stay inside whole-stage
codegen and need no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.schemas import CREW_MEMBER, SPOKEN_LANGUAGE

# Default text for an unknown spoken language, as the catalogue load stores it.
UNKNOWN_LANGUAGE = "Desconocido"
# Default text for an unknown birth country.
UNKNOWN_COUNTRY = "N/A"
# Crew job that marks a director; compared exactly, case and blanks included.
DIRECTOR_JOB = "Director"
# Separator whose last occurrence ends the birthplace's region part.
PLACE_SEPARATOR = ", "
# Widest text a warehouse column accepts, in UTF-8 bytes.
MAX_TEXT_BYTES = 255
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def followed_body(body: Column, schema: T.StructType) -> Column:
    """The body, parsed with schema, and an object that holds the body's hash behind it, as an array."""
    both = F.concat(F.lit("["), body, F.lit(',{"_behind":'), F.xxhash64(body).cast("string"), F.lit("}]"))
    fields = T.StructType([*schema.fields, T.StructField("_behind", T.LongType())])
    return F.from_json(both, T.ArrayType(fields), {"allowSingleQuotes": "false"})


def is_one_value(followed: Column, body: Column) -> Column:
    """Whether the body of a followed_body array is one JSON value and nothing else.

    Text after a complete value breaks the array, ends it early or adds
    elements, so that the hash is not its second and last element.
    """
    last = F.get(followed, 1)["_behind"]
    return F.coalesce((F.size(followed) == 2) & (last == F.xxhash64(body)), F.lit(False))


def release_year(release_date: Column) -> Column:
    """Year from the first four characters of a release date when they are four ASCII digits."""
    head = F.substring(release_date, 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))


def birth_country(place_of_birth: Column) -> Column:
    """Text after the last ', ' of a birthplace; 'N/A' when it is null or empty."""
    return F.when(place_of_birth.isNull() | (place_of_birth == F.lit("")), F.lit(UNKNOWN_COUNTRY)).otherwise(
        F.substring_index(place_of_birth, PLACE_SEPARATOR, -1)
    )


def first_language(spoken_languages: Column) -> Column:
    """Name of the first spoken language, kept as sent when the key is present.

    The default text stands in when the list is absent, null or empty, or its
    first element (a JSON text) has no name key. An explicit null name is a
    present key with a null value.
    """
    first = F.from_json(F.get(spoken_languages, 0), SPOKEN_LANGUAGE)
    return F.when(F.coalesce(F.map_contains_key(first, "name"), F.lit(False)), first["name"]).otherwise(
        F.lit(UNKNOWN_LANGUAGE)
    )


def directors_of(crew: Column) -> Column:
    """Crew entries (given as JSON texts) whose job is exactly the director job, in array order."""
    members = F.transform(crew, lambda m: F.from_json(m, CREW_MEMBER))
    return F.filter(members, lambda m: m["job"] == F.lit(DIRECTOR_JOB))


def missing_keys(keys: Column, names: list[str]) -> Column:
    """Those of names, in their order, that are not among a body's top-level keys."""
    wanted = F.array(*[F.lit(n) for n in names])
    return F.filter(wanted, lambda k: ~F.array_contains(keys, k))


def iso_date(text: Column) -> Column:
    """Date from text of the exact form yyyy-MM-dd naming a real calendar day, else null."""
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def whole_number(text: Column) -> Column:
    """A JSON number's text as a 64-bit integer; null when it has a fraction or does not fit."""
    exact = text.try_cast("decimal(38,9)")
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))


def beyond_int32(text: Column) -> Column:
    """True when a JSON number's text is outside the 32-bit range, however large (false for null)."""
    return F.coalesce(~text.try_cast("double").between(INT32_MIN, INT32_MAX), F.lit(False))


def to_int32(value: Column) -> Column:
    """A 64-bit integer narrowed to 32 bits, null when it does not fit."""
    return F.when(value.between(INT32_MIN, INT32_MAX), value.cast("int"))


def too_long(text: Column) -> Column:
    """True when text is over the warehouse's width in UTF-8 bytes (false for null)."""
    return F.coalesce(F.octet_length(text) > F.lit(MAX_TEXT_BYTES), F.lit(False))


def float_text(value: Column) -> Column:
    """A double as JSON number text in shortest round-trip form.

    Plain decimals between 1e-4 and 1e16 (always with a fractional part, as in
    ``70800000.0``), exponent form outside that range (``1e+16``, ``1e-05``).
    """
    magnitude = F.abs(value)
    plain = F.regexp_replace(
        F.regexp_replace(value.cast("decimal(38,21)").cast("string"), "0+$", ""), r"\.$", ".0"
    )
    java = value.cast("string")
    mantissa = F.regexp_replace(F.regexp_extract(java, "^(-?[0-9.]+)E", 1), r"\.0$", "")
    exponent = F.regexp_extract(java, "E(-?[0-9]+)$", 1).cast("int")
    sci = F.concat(
        mantissa,
        F.lit("e"),
        F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exponent).cast("string"), 2, "0"),
    )
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.isnan(value), F.lit("NaN"))
        .when(value == F.lit(float("inf")), F.lit("Infinity"))
        .when(value == F.lit(float("-inf")), F.lit("-Infinity"))
        .when(value == F.lit(0.0), java)
        .when((magnitude >= F.lit(1e-4)) & (magnitude < F.lit(1e16)), plain)
        .otherwise(F.when(java.contains("E"), sci).otherwise(java))
    )


def json_value_text(value: Column, kind: str) -> Column:
    """One value as JSON text: 'double', 'string' or any other (integers, dates as strings)."""
    if kind == "double":
        return float_text(value)
    if kind == "string":
        wrapped = F.to_json(F.array(value))
        return wrapped.substr(F.lit(2), F.length(wrapped) - 2)
    if kind == "date":
        return F.coalesce(F.concat(F.lit('"'), value.cast("string"), F.lit('"')), F.lit("null"))
    return F.coalesce(value.cast("string"), F.lit("null"))
