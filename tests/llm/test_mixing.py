"""Source mixing with many sources, with clashing column names, and with rows that have no id, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from starload.llm import mixing


def test_every_prefix_holds_the_target_weights(spark):
    weights = {"a": 5.0, "b": 3.0, "c": 2.0}
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.element_at(F.array(*map(F.lit, "abc")), (F.col("id") % 3 + 1).cast("int")).alias("source"))
    mixed = [r.source for r in mixing.mix_sources(rows, weights, block_rows=1, round_slots=100).orderBy("mix_position").collect()]
    seen = Counter()
    for n, source in enumerate(mixed[:1800], 1):  # source a runs out at 2,000 rows
        seen[source] += 1
        assert all(abs(seen[s] - n * w / 10) < 1 for s, w in weights.items())


def test_thousands_of_sources_stay_within_a_block_of_their_share(spark):
    sources = 12_000
    rows = spark.range(3 * sources).select(F.col("id").alias("doc_id"), (F.col("id") % sources).cast("string").alias("source"))
    mixed = mixing.mix_sources(rows, block_rows=1).cache()
    assert mixed.select("mix_position").distinct().count() == 3 * sources
    # Equal sources: each has one row in every third of the corpus.
    third = F.ntile(3).over(mixing.Window.partitionBy(F.lit(1)).orderBy("mix_position"))
    counts = mixed.withColumn("third", third).groupBy("source", "third").count()
    assert counts.agg(F.max("count")).first()[0] <= 2


def test_columns_of_any_name_come_back_unchanged(spark):
    names = ["doc_id", "source", "_group", "_before", "_share", "group", "draw", "doc", "turn", "a.b"]
    rows = [(i if i % 5 else None, f"s{i % 3}" if i % 4 else None, i, "x", 1.5, i, i, i, i, i) for i in range(60)]
    table = spark.createDataFrame([*rows, rows[7]], "doc_id long, source string, _group long, _before string, _share double, `group` long, draw long, doc long, turn long, `a.b` long")
    mixed = mixing.mix_sources(table)
    assert mixed.columns == [*names, "mix_slot", "mix_position"]
    assert sorted(map(repr, (tuple(r)[:-2] for r in mixed.collect()))) == sorted(map(repr, map(tuple, table.collect())))
    assert mixed.select("mix_position").distinct().count() == 61
    assert mixing.mix_sources(table.where("false")).count() == 0
