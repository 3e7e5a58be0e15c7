"""Jobs over the whole history of landed responses and stored facts: credits, stale facts, summaries, changes of form."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload import schemas as S
from starload.jobs.staging_jobs import CHOSEN_DETAILS_SQL, DECODED_RESPONSES_SQL, STAGED_FACTS_SQL, STAGED_MOVIES_SQL
from starload.operators.checksums import differing_groups
from starload.plans.live import Landing
from starload.plans.load import materialize
from starload.plans.staging import FACT_MEASURES, Staging
from starload.session import run_dir
from starload.sources import landed as L
from starload.sources.warehouse import read_stored

# Credits -----------------------------------------------------------------------


def movie_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone credited in each staged movie, in crew and cast, with the run dates that say so."""
    return credits(Staging.from_tables(spark, tables_dir))


def _text(element: Column, member: str) -> Column:
    """A member of a parsed JSON object if it is a string."""
    value = F.try_variant_get(element, f"$.{member}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(element, f"$.{member}", "string"))


def credits(st: Staging) -> DataFrame:
    """One row per movie, credit ('crew' or 'cast'), person and role, from the chosen detail of each staging run date.

    Each element is parsed by itself, so one of another form gives no row and hides none of its neighbours.
    """
    lists = F.from_json(F.from_json("body", "credits string")["credits"], "crew string, cast string")
    element = F.try_parse_json("_text")
    people = (
        st.details_landed.where(F.col("status") == 200)
        .select("run_date", "movie_id", "fetch_id", lists.alias("_lists"))
        .select("run_date", "movie_id", "fetch_id", F.explode(F.create_map(F.lit("crew"), "_lists.crew", F.lit("cast"), "_lists.cast")).alias("credit", "_list"))
        .where(F.col("_list").startswith("["))
        .select("run_date", "movie_id", "fetch_id", "credit", F.posexplode(F.from_json("_list", "array<string>")).alias("_pos", "_text"))
        .withColumn("person_id", F.from_json("_text", "id bigint")["id"])
        .where(F.col("person_id").isNotNull())
        .withColumn("role", F.when(F.col("credit") == "crew", _text(element, "job")).otherwise(_text(element, "character")))
        .withColumn("_name", F.struct(_text(element, "name").alias("name")))
    )
    staged = st.dim_movie.select(F.col("snapshot_date").alias("run_date"), "movie_id")
    chosen = st.details.select("run_date", "movie_id", "fetch_id").join(staged, ["run_date", "movie_id"], "left_semi")
    return (
        people.join(chosen, ["run_date", "movie_id", "fetch_id"], "left_semi")
        .groupBy("movie_id", "credit", "person_id", "role")
        .agg(F.min_by("_name", F.struct("run_date", "_pos")).alias("_name"), F.min("run_date").alias("first_date"), F.max("run_date").alias("last_date"))
        .select("movie_id", "credit", "person_id", "role", "_name.name", "first_date", "last_date")
    )


# Everyone credited in the staged movies, by the chosen detail of each run date.
MOVIE_CREDITS_SQL = f"""
WITH chosen AS (
    SELECT DISTINCT c.run_date, c.movie_id, m.body FROM ({CHOSEN_DETAILS_SQL}) c
    JOIN ({STAGED_MOVIES_SQL}) s ON s.movie_id = c.movie_id AND s.snapshot_date = c.run_date
    JOIN movie_details m ON m.fetch_id = c.fetch_id
), lists AS (
    SELECT run_date, movie_id, 'crew' AS credit, 'job' AS member, json_extract(body, '$.credits.crew') AS list FROM chosen
    UNION ALL SELECT run_date, movie_id, 'cast', 'character', json_extract(body, '$.credits.cast') FROM chosen
), elements AS (
    SELECT run_date, movie_id, credit, member, unnest(json_extract(list, '$[*]')) AS e, generate_subscripts(json_extract(list, '$[*]'), 1) AS pos
    FROM lists WHERE json_type(list) = 'ARRAY'
), people AS (
    SELECT run_date, movie_id, credit, pos, CASE WHEN json_type(e, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e->>'$.id' AS BIGINT) END AS person_id,
           CASE WHEN json_type(e, '$.' || member) = 'VARCHAR' THEN json_extract_string(e, '$.' || member) END AS role,
           CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN e->>'$.name' END AS name
    FROM elements
)
SELECT movie_id, credit, person_id, role, arg_min_null(name, run_date::VARCHAR || lpad(pos::VARCHAR, 9, '0')) AS name, min(run_date) AS first_date, max(run_date) AS last_date
FROM people WHERE person_id IS NOT NULL GROUP BY movie_id, credit, person_id, role
"""

# Stored facts that responses no longer support ------------------------------------


def stale_stored_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts that differ from what the landed responses give now, or that they no longer give.

    Only run dates with a complete listing count. Of these, dates whose stored and staged facts have equal checksums are
    left out before any keys are joined.
    """
    st = Staging.from_tables(spark, tables_dir)
    complete = st.pages.groupBy("run_date").agg(F.min(F.col("fetch_id").isNotNull()).alias("_all")).where("_all")
    complete = F.broadcast(complete.select(F.col("run_date").alias("snapshot_date")))  # a row per run date
    staged = materialize(st.fact.join(complete, "snapshot_date", "left_semi"), f"{run_dir(spark, 'stale')}/staged")
    stored = read_stored(spark, tables_dir, "fact").join(complete, "snapshot_date", "left_semi")
    return unsupported_facts(staged, stored)


def unsupported_facts(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per stored key without an equal staged fact: how they differ, the staged measures and the stored copies."""
    keys = S.STAR_TABLES["fact"][1]
    dates = F.broadcast(differing_groups(staged, stored, "snapshot_date", S.FACT.fieldNames()))
    now = staged.join(dates, "snapshot_date", "left_semi").select(*keys, F.struct(*FACT_MEASURES).alias("now"))
    held = stored.join(dates, "snapshot_date", "left_semi").join(now, keys, "left")
    differs = [F.max(~F.col(m).eqNullSafe(F.col(f"now.{m}"))).alias(f"_{m}") for m in FACT_MEASURES]
    by_key = held.groupBy(*keys).agg(F.first("now").alias("now"), F.count(F.lit(1)).alias("copies"), *differs)
    named = F.array_compact(F.array(*[F.when(F.col("now").isNotNull() & F.col(f"_{m}"), F.lit(m)) for m in FACT_MEASURES]))
    found = by_key.withColumn("differs", named).withColumn("difference", F.when(F.col("now").isNull(), "unsupported").when(F.size("differs") > 0, "changed"))
    return found.where("difference is not null").select(*keys, "difference", "differs", *[f"now.{m}" for m in FACT_MEASURES], "copies")


# Stored facts of complete run dates that the staged facts lack or contradict.
STALE_FACTS_SQL = f"""
WITH flagged AS (
    SELECT d.run_date, d.request_key, bool_or(d.usable) AS served FROM ({DECODED_RESPONSES_SQL}) d WHERE d.kind = 'listing' GROUP BY ALL
), complete AS (SELECT run_date FROM flagged GROUP BY run_date HAVING bool_and(served)),
held AS (
    SELECT w.*, s.movie_id IS NOT NULL AS staged, s.rating AS r, s.vote_count AS v, s.popularity AS p, s.revenue AS e
    FROM dw_fact w LEFT JOIN ({STAGED_FACTS_SQL}) s USING (movie_id, director_id, snapshot_date)
    WHERE w.snapshot_date IN (SELECT run_date FROM complete)
), keyed AS (
    SELECT movie_id, director_id, snapshot_date, bool_and(staged) AS staged, any_value(r) AS r, any_value(v) AS v, any_value(p) AS p, any_value(e) AS e, count(*) AS copies,
           list_filter([CASE WHEN bool_or(rating IS DISTINCT FROM r) THEN 'rating' END, CASE WHEN bool_or(vote_count IS DISTINCT FROM v) THEN 'vote_count' END,
                        CASE WHEN bool_or(popularity IS DISTINCT FROM p) THEN 'popularity' END, CASE WHEN bool_or(revenue IS DISTINCT FROM e) THEN 'revenue' END], lambda x: x IS NOT NULL) AS differs
    FROM held GROUP BY movie_id, director_id, snapshot_date
)
SELECT movie_id, director_id, snapshot_date, CASE WHEN staged THEN 'changed' ELSE 'unsupported' END AS difference,
       CASE WHEN staged THEN differs ELSE [] END AS differs, r AS rating, v AS vote_count, p AS popularity, e AS revenue, copies
FROM keyed WHERE NOT staged OR len(differs) > 0
"""

# Compacted landings ------------------------------------------------------------------


def compact_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes compacted copies of the landed tables and returns a row for each response kept."""
    st, base = Staging.from_tables(spark, tables_dir), run_dir(spark, "compact")
    tables = {S.LISTING: st.listing_landed, S.MOVIE: st.details_landed, S.PERSON: st.people_landed}
    return compact(tables, Landing(spark, f"{base}/landing"), f"{base}/kept")


def compact(tables: dict[str, DataFrame], target: Landing, work_dir: str) -> DataFrame:
    """Adds to target the one response of each request that later loads need, whole and once.

    That is the chosen response, or the last one where none is usable. Which to keep is decided without the bodies;
    these are shuffled once, to drop copies. Returns kind, run_date, request_key, fetch_id, usable and landed (rows).
    """
    kept = []
    for kind, rows in tables.items():
        last = F.max_by(F.struct("fetch_id", "usable"), F.struct("usable", "fetched_at", "fetch_id")).alias("_last")
        requests = L.with_usable(rows, kind).groupBy("kind", "run_date", "request_key").agg(last, F.count(F.lit(1)).alias("landed"))
        kept.append(materialize(requests.select("kind", "run_date", "request_key", "_last.*", "landed"), f"{work_dir}/{kind}"))
        by = ["run_date", S.REQUEST_KEY[kind], "fetch_id"]
        wanted = kept[-1].select("run_date", F.col("request_key").cast(S.KEY_TYPE[kind]).alias(by[1]), "fetch_id")
        target.add(kind, rows.join(wanted, by, "left_semi").dropDuplicates(by))
    return reduce(DataFrame.unionByName, kept)


# The response of each request that is chosen or, without a usable one, landed last.
KEPT_RESPONSES_SQL = f"""
WITH landed AS (
    SELECT 'listing' AS kind, fetch_id, fetched_at FROM listing_pages
    UNION ALL SELECT 'movie', fetch_id, fetched_at FROM movie_details UNION ALL SELECT 'person', fetch_id, fetched_at FROM person_details
), copies AS (SELECT kind, fetch_id, any_value(fetched_at) AS fetched_at, count(*) AS n FROM landed GROUP BY kind, fetch_id),
ranked AS (
    SELECT d.kind, d.run_date, d.request_key, d.fetch_id, d.usable, sum(c.n) OVER (PARTITION BY d.kind, d.run_date, d.request_key)::BIGINT AS landed,
           row_number() OVER (PARTITION BY d.kind, d.run_date, d.request_key ORDER BY d.usable DESC, c.fetched_at DESC, d.fetch_id DESC) AS place
    FROM ({DECODED_RESPONSES_SQL}) d JOIN copies c ON c.kind = d.kind AND c.fetch_id = d.fetch_id
)
SELECT kind, run_date, request_key, fetch_id, usable, landed FROM ranked WHERE place = 1
"""

# Distinct movies of any period ---------------------------------------------------------

#: Registers of a day's sketch, as a power of two: about 0.8 % standard error in 8 KB.
SKETCH_BITS = 14


def listing_summaries(slots: DataFrame) -> DataFrame:
    """One small row per run date: the number of its slots and a sketch of its movie ids, which can be merged."""
    sketch = F.hll_sketch_agg("movie_id", F.lit(SKETCH_BITS)).alias("movies")
    return slots.groupBy("run_date").agg(F.count(F.lit(1)).alias("slots"), sketch)


def movies_by_period(summaries: DataFrame) -> DataFrame:
    """For each pair of summarised dates: about how many distinct movies were listed from one to the other, and the slots.

    Each period adds one day's sketch to that of the period before it.
    """
    first = summaries.select(F.col("run_date").alias("from_date"))
    pairs = summaries.withColumnRenamed("run_date", "to_date").join(F.broadcast(first), F.col("to_date") >= F.col("from_date"))
    so_far = Window.partitionBy("from_date").orderBy("to_date").rowsBetween(Window.unboundedPreceding, 0)
    distinct = F.hll_sketch_estimate(F.hll_union_agg("movies").over(so_far)).cast("double")
    return pairs.select("from_date", "to_date", distinct.alias("distinct_movies"), F.sum("slots").over(so_far).alias("slots"))


def distinct_movies_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct movies listed in every period, answered from one stored summary per run date."""
    summaries = listing_summaries(Staging.from_tables(spark, tables_dir).all_slots)
    return movies_by_period(materialize(summaries, f"{run_dir(spark, 'periods')}/summaries", "run_date"))


# Form of the responses over time ----------------------------------------------------------


def _paths(value, path: str, found: set) -> None:
    """Adds 'type path' for a parsed JSON value and all that it holds; the top level has no path."""
    if isinstance(value, dict):
        kind, inner = "object", value.items()
    elif isinstance(value, list):
        kind, inner = "array", (("[]", v) for v in value)
    else:
        kind, inner = "null" if value is None else "boolean" if isinstance(value, bool) else "string" if isinstance(value, str) else "number", ()
    if path:
        found.add(f"{kind} {path}")
    for name, member in inner:
        _paths(member, f"{path}.{name}" if path else name, found)


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces each body by a hash of its paths and types, which are given the first time that a task meets them."""
    known: set[str] = set()
    for batch in batches:
        shapes, paths = [], []
        for body in batch.column("body").to_pylist():
            found: set[str] = set()
            _paths(json.loads(body, strict=False), "", found)
            listed = sorted(found)
            shapes.append("\n".join(listed))
            paths.append(None if shapes[-1] in known else listed)
            known.add(shapes[-1])
        if len(known) > 50_000:
            known.clear()
        columns = [batch.column(c) for c in ("kind", "run_date", "fetch_id")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(shapes, pa.string()), pa.array(paths, pa.list_(pa.string()))], ["kind", "run_date", "fetch_id", "shape", "paths"])


def payload_schema_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, the fields that usable responses hold, their types, and what changed since the date before."""
    st = Staging.from_tables(spark, tables_dir)
    tables = {S.LISTING: st.listing_landed, S.MOVIE: st.details_landed, S.PERSON: st.people_landed}
    return field_history(tables, run_dir(spark, "fields"))


def field_history(tables: dict[str, DataFrame], work_dir: str) -> DataFrame:
    """kind, run_date, path, types, responses, share and change of every path in the usable responses.

    Responses of equal form are counted together before their paths are listed, and bodies are not shuffled.
    """
    bodies = reduce(DataFrame.unionByName, [L.with_usable(rows, kind).where("usable").select("kind", "run_date", "fetch_id", "body") for kind, rows in tables.items()])
    shaped = bodies.mapInArrow(_shapes, "kind string, run_date date, fetch_id long, shape string, paths array<string>").withColumn("shape", F.xxhash64("shape"))
    shaped = materialize(shaped, f"{work_dir}/shapes")
    paths = shaped.where("paths is not null").groupBy("shape").agg(F.first("paths").alias("paths"))
    counted = shaped.select("kind", "run_date", "fetch_id", "shape").distinct().groupBy("kind", "run_date", "shape").agg(F.count(F.lit(1)).alias("n"))
    # A path can have several types in one response, which must count once.
    typed = counted.join(paths, "shape").select("kind", "run_date", "shape", "n", F.explode("paths").alias("entry"))
    typed = typed.select("kind", "run_date", "shape", "n", F.substring_index("entry", " ", 1).alias("type"), F.expr("substring(entry, instr(entry, ' ') + 1)").alias("path"))
    in_shape = typed.groupBy("kind", "run_date", "path", "shape", "n").agg(F.collect_set("type").alias("types"))
    present = in_shape.groupBy("kind", "run_date", "path").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"), F.sum("n").alias("responses"))
    present = materialize(present, f"{work_dir}/present")

    dates = counted.groupBy("kind", "run_date").agg(F.sum("n").alias("total"))  # a row per kind and run date
    in_turn = Window.partitionBy("kind").orderBy("run_date")
    dates = materialize(dates.withColumns({"before": F.lag("run_date").over(in_turn), "after": F.lead("run_date").over(in_turn)}), f"{work_dir}/dates")
    earlier = present.join(F.broadcast(dates), ["kind", "run_date"]).where("after is not null")
    earlier = earlier.select("kind", F.col("after").alias("run_date"), "path", F.col("types").alias("were"))
    both = present.join(earlier, ["kind", "run_date", "path"], "full").join(F.broadcast(dates), ["kind", "run_date"])
    real = lambda types: F.array_remove(types, "null")
    retyped = (F.size(real("types")) > 0) & (F.size(real("were")) > 0) & (real("types") != real("were"))
    change = F.when(F.col("types").isNull(), "lost").when(F.col("before").isNotNull() & F.col("were").isNull(), "new").when(retyped, "retyped")
    responses = F.coalesce("responses", F.lit(0)).cast("bigint")
    return both.select("kind", "run_date", "path", F.coalesce("types", F.array().cast("array<string>")).alias("types"), responses.alias("responses"), (responses / F.col("total")).alias("share"), change.alias("change"))
