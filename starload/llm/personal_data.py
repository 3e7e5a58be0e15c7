"""Finds personal data and secrets: by exact patterns, and by the contexts in which these find it.

Matches of the patterns are seeds, as are long random-looking keys assigned to a name. The words before them ("phone:", "reach me at",
"token =") and labels in brackets behind them are contexts, and a context is trusted for a kind as far as the
identifiers seen there are known to be of that kind. Identifiers that no pattern knows are scored by the most trusted
context they appear in, since the words around a cue vary; those that score high enough count as known, and contexts are
scored again, for a few rounds. What trusted contexts then introduce is added to the result. That holds for keys too: one
that no trusted context introduces may be a checksum, and is not reported.

Only DataFrame functions are used. Positions come from splitting a text at the matches: the lengths of the
parts and of the matches add up to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.tables import read, settle

#: Patterns start where a run of their first characters starts, so long runs are scanned once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Digit groups that no letter follows, and what may stand before them in brackets: "(030) 123-456".
DIGITS = r"(?:\(\+?[0-9][0-9 ]*+\)[ -]?(?=[0-9]))?+(?![0-9.-]*+[A-Za-z@_%+])[0-9]++(?:[.-][0-9]++)*+"
#: What may be an identifier: a run of its characters with an @; numbers side by side, up to an IP address, with four
#: digits in all; or a run of its characters with at least four digits.
IDENTIFIER = (
    r"(?<![A-Za-z0-9@._%+-])(?:[A-Za-z0-9._%+-]*+@[A-Za-z0-9@._%+-]*[A-Za-z0-9]"
    rf"|(?=(?:[ ()/.+-]{{0,3}}[0-9]){{4}})\+?{DIGITS}(?:(?: ?[/-] ?| |(?=\())(?![0-9]++(?:\.[0-9]++){{3}}){DIGITS})*+"
    r"|[A-Za-z@._%+-]*+[0-9](?:[A-Za-z@._%+-]*+[0-9]){3}[A-Za-z0-9@_%+-]*+)"
)

#: Keys as programs make them: long, of letters and digits in turn. Where one is assigned to a name, it is a seed for secrets.
KEY = r"^(?=(?:[A-Za-z_-]*[0-9]){6})(?=(?:[0-9_-]*[A-Za-z]){4})[A-Za-z0-9_-]{24,}$"
ASSIGNED = r"[=:]\s*[\"']?$"

CONTEXT_CHARS = 48
ROUNDS = 3
#: A context needs this much evidence, and this share of its identifiers, to be trusted.
LEAST_SEEDS = 5
LEAST_TRUST = 0.8
UNSEEN = "unseen"
SECRET = "secret"
KINDS = [*PATTERNS, SECRET]


def _matches(text: str, kind: str, pattern: str) -> Column:
    """The matches of a pattern with the length of the gap before each, that gap's end, and how the next one begins."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern), lambda gap: F.struct(F.length(gap).alias("length"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"), F.left(gap, F.lit(CONTEXT_CHARS)).alias("begin")))
    behind = F.slice(gaps["begin"], F.lit(2), F.size(hits))
    numbered = F.transform(F.arrays_zip(hits.alias("hit"), gaps.alias("gap"), behind.alias("behind")), lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("i"), m["hit"].alias("hit"), m["gap"].alias("gap"), m["behind"].alias("behind")))
    return F.when(F.size(hits) > 0, F.slice(numbered, F.lit(1), F.size(hits)))


def _passes_luhn(digits: Column) -> Column:
    """The checksum of card numbers: from the right, every second digit is doubled and its digits added."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.cast("int"), F.lit(0)))
    weighed = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9))
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, hit: str) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    part = lambda p: F.regexp_replace(p, "^0+", "")
    ip = F.forall(F.split(hit, r"\."), lambda p: (F.length(part(p)) <= 3) & (F.coalesce(F.substring(part(p), 1, 3).try_cast("int"), F.lit(0)) <= 255))
    card = F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False)
    return F.when(F.col(kind) == "email", True).when(F.col(kind) == "ip", ip).when(F.col(kind) == "card", card).when(F.col(kind) == "phone", F.length(digits).between(9, 15))


def mentions(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row, id`` of each document and what was found in it: ``kind, start, end, instance, key, contexts``.

    Code points are counted from 0, ``end`` is exclusive. ``kind`` is a pattern's, or ``unseen`` for other
    possible identifiers that overlap none; ``key`` tells whether it is a seed for secrets. A document without any has
    one row with a null ``kind``.
    """
    docs = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kinds = {**PATTERNS, UNSEEN: IDENTIFIER}
    none = F.array().cast("array<struct<kind:string,i:int,hit:string,gap:struct<length:int,before:string,begin:string>,behind:string>>")
    found = docs.select("row", "id", F.explode_outer(F.concat(*[F.coalesce(_matches("text", k, p), none) for k, p in kinds.items()])).alias("m"))
    found = found.select("row", "id", "m.kind", "m.i", F.length("m.hit").alias("size"), F.col("m.gap.length").alias("gap"), F.xxhash64(F.lower("m.hit")).alias("instance"), F.col("m.gap.before").alias("before"), "m.behind", (F.col("m.hit").rlike(KEY) & F.col("m.gap.before").rlike(ASSIGNED)).alias("key"), _valid("m.kind", "m.hit").alias("valid"))
    cue = lambda column, pattern: F.nullif(F.lower(F.regexp_extract(column, pattern, 1)), F.lit(""))
    word = cue("before", r"([\p{L}\p{N}]{1,24}[^\p{L}\p{N}]{0,8}?)\s*$")  # with the signs behind it: 'phone:', 'token = "'
    label = cue("behind", r"^ ?(\([\p{L} ]{1,24}\))")
    found = found.withColumn("contexts", F.array_compact(F.array(word, cue("before", r"(\S{1,24}\s+\S{1,24})\s*$"), label))).drop("before", "behind")

    so_far = Window.partitionBy("row", "kind").orderBy("i")
    placed = found.repartition("row").withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far)).withColumn("start", F.col("end") - F.col("size"))
    # Unseen ones must not overlap a valid match, which may begin before or after them.
    base = F.col("valid") & (F.col("kind") != UNSEEN)
    in_order = Window.partitionBy("row").orderBy("start", "end")
    earlier = F.max(F.when(base, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(base, F.col("start"))).over(in_order.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(earlier, F.lit(0)) <= F.col("start")) & (F.coalesce(later, F.col("end")) >= F.col("end"))
    right = F.when(F.col("kind") == UNSEEN, free).otherwise(F.col("valid"))
    placed = placed.withColumn("right", F.coalesce(right, F.lit(False)))
    return placed.select("row", "id", *[F.when(F.col("right"), F.col(c)).alias(c) for c in ("kind", "start", "end", "instance", "key", "contexts")])


def learned_kinds(found: DataFrame, rounds: int = ROUNDS, least_seeds: int = LEAST_SEEDS, least_trust: float = LEAST_TRUST) -> DataFrame:
    """``instance, kind`` of the unseen identifiers that trusted contexts introduce."""
    graph = settle(found.where("kind is not null").select("instance", "kind", "key", F.explode("contexts").alias("context")).distinct())
    sown = F.when(F.col("kind") != UNSEEN, F.col("kind")).when(F.col("key"), F.lit(SECRET))
    seeds = graph.select("instance", sown.alias("kind"), F.lit(1.0).alias("score")).where("kind is not null").distinct()
    edges = graph.select("instance", "context").distinct()
    seen = edges.groupBy("context").agg(F.count("*").alias("n"))
    unseen = graph.where(F.col("kind") == UNSEEN).select("instance", "context").distinct()
    known, learned = seeds, None
    for _ in range(rounds):
        evidence = edges.join(known, "instance").groupBy("context", "kind").agg(F.sum("score").alias("sum")).where(F.col("sum") >= least_seeds)
        trust = evidence.join(seen, "context").select("context", "kind", (F.col("sum") / (F.col("n") + 1)).alias("trust"))
        trusted = trust.where(F.col("trust") >= least_trust)
        learned = settle(unseen.join(trusted, "context").groupBy("instance", "kind").agg(F.max("trust").alias("score")))
        known = seeds.unionByName(learned).groupBy("instance", "kind").agg(F.max("score").alias("score"))
    return learned.groupBy("instance").agg(F.max_by("kind", F.struct("score", "kind")).alias("learned"))


def personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, spans``, sorted structs ``start, rank, kind, end, learned``.

    ``learned`` is false for matches of the patterns. Null and empty texts have no spans, repeated rows are
    reported each, and an empty table gives an empty result.
    """
    found = settle(mentions(documents, id_col, text_col))
    unseen = F.coalesce(F.col("kind") == UNSEEN, F.lit(False))
    taught = found.where(unseen).join(learned_kinds(found), "instance", "left")
    named = found.where(~unseen).unionByName(taught, allowMissingColumns=True).withColumn("by_context", unseen)
    kind = F.when(F.col("by_context"), F.col("learned")).otherwise(F.col("kind"))
    rank = F.array_position(F.lit(KINDS), kind).cast("int")
    span = F.when(kind.isNotNull(), F.struct("start", rank.alias("rank"), kind.alias("kind"), "end", F.col("by_context").alias("learned")))
    return named.groupBy("row", "id").agg(F.array_sort(F.collect_list(span)).alias("spans")).select(F.col("id").alias(id_col), "spans")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data(read(spark, sf_dir, "documents"))
    base = F.filter("spans", lambda s: ~s["learned"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")
    counts = [number(kind).alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
