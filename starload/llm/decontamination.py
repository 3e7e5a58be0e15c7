"""Finds benchmark passages in training texts by a broadcast set of the benchmark's word windows.

A text's windows are hashed and looked up in the set; a hit is verified by comparing the words themselves.
Only DataFrame functions are used, so all of it runs inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.tables import UPPER, broadcast_if_small, read

WINDOW_WORDS = 10
#: Everything but ASCII letters and digits, and characters beyond ASCII.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    lowered = F.translate(F.col(text).cast("string"), UPPER, UPPER.lower())
    return F.coalesce(F.array_remove(F.split(lowered, NOT_WORD), ""), F.array().cast("array<string>"))


def _windows(words: str, size: int) -> Column:
    """For each word, a struct of it and those that follow it, null past the end."""
    rest = lambda k: F.slice(words, k + 1, F.greatest(F.size(words) - k, F.lit(0)))
    return F.arrays_zip(*[rest(k).alias(f"w{k}") for k in range(size)])


def _window(size: int) -> list[Column]:
    return [F.col(f"window.w{k}") for k in range(size)]


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Each distinct window once: ``size`` in words, its ``gram`` (the words) and the ``items`` that hold it.

    An item shorter than a window is one window; one without words has none.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), _words(text_col).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("size", F.least(F.size("words"), F.lit(window_words)))
    starts = items.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
    return starts.groupBy("size", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("gram")).agg(F.collect_set("item").alias("items"))


def contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``id_col, n_words, spans, items``.

    ``spans`` lists the windows found as (start, size) in words from 0, in order; ``items`` the benchmark
    items they belong to, as sorted strings. Both are empty for a clean text. Null texts have no words; each
    repeated row is reported; an empty benchmark finds nothing. Other columns are not read.
    """
    grams = benchmark_windows(benchmark, window_words)
    sizes = [r["size"] for r in grams.select("size").distinct().collect()]  # at most window_words values
    longest = max(sizes, default=1)
    docs = documents.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), _words(text_col).alias("words"))
    places = docs.select("id", "row", F.size("words").cast("long").alias("n_words"), F.posexplode_outer(_windows("words", longest)).alias("start", "window"))

    # One lookup for each window size that the benchmark has: one, unless it has very short items.
    gram = F.concat_ws(" ", *_window(longest))
    if sizes == [longest]:
        looked = places.withColumn("hash", F.when(F.col(f"window.w{longest - 1}").isNotNull(), F.xxhash64(*_window(longest)))).withColumn("size", F.lit(longest))
    else:
        tried = [F.when(F.col(f"window.w{n - 1}").isNotNull(), F.struct(F.lit(n).alias("size"), F.xxhash64(*_window(n)).alias("hash"))) for n in sorted(sizes)]
        looked = places.withColumn("try", F.explode_outer(F.array_compact(F.array(*tried)) if tried else F.array().cast("array<struct<size:int,hash:bigint>>")))
        looked = looked.select("id", "row", "n_words", "start", "window", "try.size", "try.hash")
        gram = F.array_join(F.slice(F.array(*_window(longest)), 1, F.col("size")), " ")
    words = F.split("gram", " ")
    keyed = None
    for n in sizes or [1]:
        part = grams.where(F.col("size") == n).select(F.xxhash64(*[words[k] for k in range(n)]).alias("hash"), F.col("size").alias("gram_size"), "gram", "items")
        keyed = part if keyed is None else keyed.unionByName(part)
    hits = looked.withColumnRenamed("size", "tried").alias("t").join(
        broadcast_if_small(keyed).alias("g"), (F.col("t.hash") == F.col("g.hash")) & (F.col("t.tried") == F.col("g.gram_size")), "left"
    )
    # Of windows without a hit only a text's first goes on, to keep its row.
    hits = hits.where("gram is not null or start is null or start = 0").withColumnRenamed("tried", "size")
    right = F.col("gram").isNotNull() & (gram == F.col("gram"))
    found = hits.select("id", "row", "n_words", F.when(right, F.struct("start", F.col("size"))).alias("span"), F.when(right, F.col("items")).alias("items"))
    docs = found.groupBy("row", "id").agg(F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("span")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return docs.select(F.col("id").alias(id_col), "n_words", "spans", "items")


def covered_words(spans: str) -> Column:
    """How many words lie in at least one of the sorted (start, size) spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(total: Column, span: Column) -> Column:
        end = span["start"] + span["size"]
        return F.struct(F.greatest(total["end"], end).alias("end"), (total["n"] + F.greatest(end - F.greatest(total["end"], span["start"]), F.lit(0))).alias("n"))

    return F.aggregate(spans, start, add)["n"]


def without_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    found = contaminated_spans(documents, benchmark, **options).where(F.size("spans") > 0).select("doc_id").distinct()
    return documents.join(broadcast_if_small(found), "doc_id", "left_anti")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = contaminated_spans(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        covered_words("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
