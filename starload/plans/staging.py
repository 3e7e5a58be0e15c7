"""Landed responses to a validated star schema.

``Staging`` builds, lazily and once per instance, every intermediate table of
a daily load: the ordered listing slots, the chosen movie details and person
responses, one wide row per slot with its rejection reasons, the accepted
(enriched) rows, and the four staged star tables. Each table is a DataFrame
whose plan starts at the landed Parquet scans, so filters on run dates reach
the scans and only the columns a step needs are read.

Bad records never fail the run: a slot that cannot be loaded is set aside with
every reason that applies, and the rest are loaded.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas as S
from starload.functions import expressions as X
from starload.operators.keys import first_per_key
from starload.operators.ordering import exclusive_offsets
from starload.sources import landed as L

# Reasons a listing slot is set aside.
NULL_KEY = "null_key"
BAD_PAYLOAD = "bad_payload"
NO_DIRECTOR = "no_director"
BAD_YEAR = "bad_year"
MISSING_MEASURE = "missing_measure"
BAD_VALUE = "bad_value"

MOVIE_COLS = ["movie_id", "title", "release_year", "listing_rating", "runtime", "language", "budget"]
DIRECTOR_COLS = ["director_id", "director_name", "birth_date", "birth_country"]
FACT_MEASURES = ["rating", "vote_count", "popularity", "revenue"]


class ListingIncomplete(RuntimeError):
    """A listing page of a run date has landed rows but no usable response."""


class Staging:
    """All staged tables of the given landed responses.

    listing, details and people are landed-response DataFrames (see
    ``landed_schema``). run_dates restricts every table to those run dates;
    limit keeps only the first ``limit`` listing slots of each run date, and
    pages only the listing pages up to that number.
    """

    def __init__(
        self,
        listing: DataFrame,
        details: DataFrame,
        people: DataFrame,
        run_dates: list | None = None,
        limit: int | None = None,
        pages: int | None = None,
    ):
        if run_dates is not None:
            dates = [F.lit(d).cast("date") for d in run_dates]
            listing = listing.where(F.col("run_date").isin(*dates))
            details = details.where(F.col("run_date").isin(*dates))
            people = people.where(F.col("run_date").isin(*dates))
        self.listing_landed = listing if pages is None else listing.where(F.col("page") <= pages)
        self.details_landed = details
        self.people_landed = people
        self.limit = limit

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, **kw) -> "Staging":
        """Staging over the landed tables stored as Parquet in tables_dir."""
        return cls(
            L.read_landed(spark, f"{tables_dir}/listing_pages.parquet", S.LISTING),
            L.read_landed(spark, f"{tables_dir}/movie_details.parquet", S.MOVIE),
            L.read_landed(spark, f"{tables_dir}/person_details.parquet", S.PERSON),
            **kw,
        )

    @classmethod
    def from_decoded(cls, listing: DataFrame, details: DataFrame, people: DataFrame) -> "Staging":
        """Staging over responses that ``landed.decode`` has decoded before."""
        staging = cls(listing, details, people)
        for table, rows in (("listing_decoded", listing), ("details_decoded", details), ("people_decoded", people)):
            staging.fix(table, rows)
        return staging

    def fix(self, table: str, rows: DataFrame) -> None:
        """Use rows, such as a written copy, for one of this instance's tables and all that is built on it."""
        self.__dict__[table] = rows

    # Decoded and chosen responses -------------------------------------------

    @cached_property
    def listing_decoded(self) -> DataFrame:
        return L.decode(self.listing_landed, S.LISTING)

    @cached_property
    def details_decoded(self) -> DataFrame:
        return L.decode(self.details_landed, S.MOVIE)

    @cached_property
    def people_decoded(self) -> DataFrame:
        return L.decode(self.people_landed, S.PERSON)

    @cached_property
    def pages(self) -> DataFrame:
        """One row per (run_date, page) with a landed row; the chosen response's fields."""
        return L.choose(self.listing_decoded).select(
            "run_date",
            F.col("request_key").cast("int").alias("page"),
            "fetch_id",
            "fetched_at",
            F.size("payload.results").alias("item_count"),
            F.col("payload.total_pages").alias("total_pages"),
            F.col("payload.results").alias("results"),
            "responses",
        )

    @cached_property
    def details(self) -> DataFrame:
        """One row per (run_date, movie_id) with a usable detail: typed measures and derived fields."""
        c = L.choose(self.details_decoded).where(F.col("payload").isNotNull())
        return c.select(
            "run_date",
            F.col("request_key").alias("movie_id"),
            "fetch_id",
            "responses",
            "payload.*",
        )

    @cached_property
    def people(self) -> DataFrame:
        """One row per (run_date, person_id) with a usable response, plus the birth country."""
        c = L.choose(self.people_decoded).where(F.col("payload").isNotNull())
        return c.select(
            "run_date",
            F.col("request_key").alias("person_id"),
            "fetch_id",
            "responses",
            "payload.*",
            X.birth_country(F.col("payload.place_of_birth")).alias("birth_country"),
        )

    def incomplete_pages(self) -> DataFrame:
        """Listing pages with landed rows but no usable response."""
        return self.pages.where(F.col("fetch_id").isNull()).select("run_date", "page", "responses")

    def check_listing(self) -> None:
        """Fail when some listing page of the staged run dates has no usable response."""
        bad = self.incomplete_pages().limit(1).collect()
        if bad:
            r = bad[0]
            raise ListingIncomplete(f"listing page {r.page} of {r.run_date} has no usable response")

    # Listing slots ------------------------------------------------------------

    @cached_property
    def all_slots(self) -> DataFrame:
        """One row per item of every chosen page, with its rank in the run date's listing order."""
        chosen = self.pages.where(F.col("fetch_id").isNotNull()).select("run_date", "page", "item_count", "results")
        ranked = exclusive_offsets(chosen, ["run_date"], "page", "item_count", "_offset")
        items = ranked.select("run_date", "page", "_offset", F.posexplode("results").alias("pos", "item"))
        return items.select(
            "run_date",
            "page",
            "pos",
            (F.col("_offset") + F.col("pos") + 1).cast("bigint").alias("rank"),
            F.col("item.id").alias("movie_id"),
            F.col("item.title").alias("title"),
            F.col("item.release_date").alias("release_date"),
            F.col("item.vote_average").alias("listing_rating"),
        )

    @cached_property
    def slots(self) -> DataFrame:
        """The listing slots the run takes: all of them, or the first ``limit`` of each run date."""
        if self.limit is None:
            return self.all_slots
        return self.all_slots.where(F.col("rank") <= F.lit(self.limit))

    # One wide row per slot ------------------------------------------------------

    @cached_property
    def movies(self) -> DataFrame:
        """Each run date's chosen movie details with their first director's chosen person response.

        Movies meet their directors here, once each and before any listing slot
        is attached, so a director whose movies fill many slots is joined for
        each movie alone.
        """
        d = self.details.select(
            "run_date",
            "movie_id",
            F.col("fetch_id").alias("detail_fetch_id"),
            *S.MEASURES,
            "missing_fields",
            "oversized",
            "crew_size",
            "has_director",
            "director_id",
            "director_name",
            "directors",
            "language",
        )
        p = self.people.select(
            "run_date",
            F.col("person_id").alias("director_id"),
            F.col("fetch_id").alias("person_fetch_id"),
            F.col("name").alias("person_name"),
            "birthday",
            "has_birthday",
            "place_of_birth",
            "has_place",
            "birth_country",
        )
        return d.join(p, ["run_date", "director_id"], "left")

    def _with_movies(self, slots: DataFrame) -> DataFrame:
        """Rows of listing slots with the release year and their movie's columns (nulls without a usable detail)."""
        dated = slots.withColumn("release_year", X.release_year(F.col("release_date")))
        return dated.join(self.movies, ["run_date", "movie_id"], "left")

    @cached_property
    def slot_inputs(self) -> DataFrame:
        """Each slot with its chosen detail, first director and chosen person response."""
        return self._with_movies(self.slots)

    @cached_property
    def checked(self) -> DataFrame:
        """slot_inputs plus reasons: the sorted, distinct reasons the slot cannot be loaded."""
        return self._with_reasons(self.slot_inputs)

    @staticmethod
    def _with_reasons(inputs: DataFrame) -> DataFrame:
        has_detail = F.col("detail_fetch_id").isNotNull()
        has_director = F.coalesce(F.col("has_director"), F.lit(False))
        has_person = F.col("person_fetch_id").isNotNull()
        bad_birthday = (
            has_person & F.col("birthday").isNotNull() & X.iso_date(F.col("birthday")).isNull()
        )
        bad_value = (
            X.too_long(F.col("title"))
            | (has_director & X.too_long(F.col("director_name")))
            | (has_detail & X.too_long(F.col("language")))
            | (has_person & X.too_long(F.col("birth_country")))
            | bad_birthday
            | (has_detail & (F.size("oversized") > 0))
        )
        reasons = [
            (F.col("movie_id").isNull(), NULL_KEY),
            (
                (F.col("movie_id").isNotNull() & ~has_detail)
                | (has_director & (~has_person | ~F.coalesce(F.col("has_birthday"), F.lit(False)))),
                BAD_PAYLOAD,
            ),
            (has_detail & ~has_director, NO_DIRECTOR),
            (F.col("release_year").isNull(), BAD_YEAR),
            (has_detail & (F.size("missing_fields") > 0), MISSING_MEASURE),
            (bad_value, BAD_VALUE),
        ]
        listed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in reasons]))
        return inputs.withColumn("reasons", F.array_sort(F.array_distinct(listed)))

    @cached_property
    def rejected(self) -> DataFrame:
        """Slots that cannot be loaded, with all their reasons."""
        return self.checked.where(F.size("reasons") > 0).select("run_date", "page", "pos", "movie_id", "reasons")

    @cached_property
    def conformed(self) -> DataFrame:
        """Slots with an id, a usable detail and a first director, coerced to warehouse types."""
        has_person = F.col("person_fetch_id").isNotNull()
        birthday = F.when(has_person, F.col("birthday"))
        country = F.when(has_person, F.col("birth_country"))
        checks = [
            (F.col("release_date").isNotNull() & F.col("release_year").isNull(), "release_year"),
            (F.array_contains("oversized", "runtime"), "runtime"),
            (F.array_contains("oversized", "vote_count"), "vote_count"),
            (birthday.isNotNull() & X.iso_date(birthday).isNull(), "birth_date"),
            (X.too_long(F.col("title")), "title"),
            (X.too_long(F.col("director_name")), "director_name"),
            (X.too_long(F.col("language")), "language"),
            (X.too_long(country), "birth_country"),
        ]
        failed = F.array_compact(F.array(*[F.when(c, F.lit(n)) for c, n in checks]))
        return self.checked.where(
            F.col("movie_id").isNotNull() & F.col("detail_fetch_id").isNotNull() & F.col("has_director")
        ).select(
            "run_date",
            "page",
            "pos",
            "release_year",
            X.to_int32(F.col("runtime")).alias("runtime"),
            X.to_int32(F.col("vote_count")).alias("vote_count"),
            "budget",
            "revenue",
            "popularity",
            F.col("vote_average").alias("rating"),
            X.iso_date(birthday).alias("birth_date"),
            failed.alias("failed"),
        )

    @cached_property
    def enriched(self) -> DataFrame:
        """One wide, typed row per accepted slot."""
        return self._accepted(self.checked, ["page", "pos", "rank"])

    @cached_property
    def checked_counts(self) -> DataFrame:
        """The distinct checked slots without their positions, and how many slots are equal to each (copies).

        Equal slots are counted before their movie is attached, so a title that
        is listed on every page is joined once per run date.
        """
        values = ["run_date", "movie_id", "title", "release_date", "listing_rating"]
        counted = self.slots.groupBy(*values).agg(F.count(F.lit(1)).alias("copies"))
        return self._with_reasons(self._with_movies(counted))

    @cached_property
    def enriched_counts(self) -> DataFrame:
        """The distinct accepted rows without their positions, and how many slots hold each (copies)."""
        return self._accepted(self.checked_counts, ["copies"])

    @staticmethod
    def _accepted(checked: DataFrame, own: list[str]) -> DataFrame:
        """The rows without reasons in warehouse types, with the given columns of their own."""
        return checked.where(F.size("reasons") == 0).select(
            "run_date",
            *own,
            "movie_id",
            "title",
            "release_year",
            "listing_rating",
            "popularity",
            "budget",
            "revenue",
            X.to_int32(F.col("vote_count")).alias("vote_count"),
            F.col("vote_average").alias("rating"),
            X.to_int32(F.col("runtime")).alias("runtime"),
            "language",
            "director_id",
            "director_name",
            X.iso_date(F.col("birthday")).alias("birth_date"),
            "birth_country",
        )

    # Staged star tables ---------------------------------------------------------

    @cached_property
    def first_slots(self) -> DataFrame:
        """Per run date and movie, every staged value taken from its first-listed accepted slot.

        The slots of a movie differ only in what the listing gives. So the first
        slot that passes the checks on those values is taken before the movie's
        detail and director are joined and checked.
        """
        passing = self.slots.where(
            F.col("movie_id").isNotNull()
            & X.release_year(F.col("release_date")).isNotNull()
            & ~X.too_long(F.col("title"))
        )
        first = first_per_key(
            passing, ["run_date", "movie_id"], "rank", ["rank", "title", "release_date", "listing_rating"]
        )
        return self._accepted(self._with_reasons(self._with_movies(first)), ["rank"])

    @cached_property
    def dim_movie(self) -> DataFrame:
        """One row per run date and movie, from its first-listed accepted slot."""
        return self.first_slots.select(F.col("run_date").alias("snapshot_date"), *MOVIE_COLS)

    @cached_property
    def dim_director(self) -> DataFrame:
        """One row per run date and director, from the first-listed accepted slot naming them.

        That slot is the first slot of one of the director's movies, so the
        per-movie rows are enough.
        """
        values = ["director_name", "birth_date", "birth_country"]
        return first_per_key(self.first_slots, ["run_date", "director_id"], "rank", values).select(
            F.col("run_date").alias("snapshot_date"),
            "director_id",
            F.col("director_name").alias("name"),
            "birth_date",
            "birth_country",
        )

    @cached_property
    def fact(self) -> DataFrame:
        """One snapshot fact per movie, first director and run date, with the detail's measures."""
        return self.first_slots.select("movie_id", "director_id", F.col("run_date").alias("snapshot_date"), *FACT_MEASURES)

    @cached_property
    def dim_date(self) -> DataFrame:
        """One row per run date of the landed listing, whatever its listing holds."""
        return date_rows(self.listing_landed.select(F.col("run_date").alias("snapshot_date")).distinct())

    def star(self, table: str) -> DataFrame:
        """A staged star table by short name, with the stored table's columns."""
        if table == "movie":
            return self.dim_movie.select(*S.DIM_MOVIE.fieldNames())
        if table == "director":
            return self.dim_director.select(*S.DIM_DIRECTOR.fieldNames())
        if table == "fact":
            return self.fact.select(*S.FACT.fieldNames())
        return self.dim_date.select(*S.DIM_DATE.fieldNames())


def date_rows(dates: DataFrame) -> DataFrame:
    """Date dimension rows for a column snapshot_date."""
    d = F.col("snapshot_date")
    return dates.select(
        d,
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
    )
