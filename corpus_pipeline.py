"""Documents to training shards: filter, deduplicate, decontaminate, mix and place them.

Each stage takes (spark, docs, sf_dir), docs being all that the stage before it kept, and returns the documents
that go on, with their columns. ``run`` writes each result as Parquet and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.llm import decontamination, jaccard_join, mixing, sharding, toxicity
from starload.llm.tables import read, remove_folder
from starload.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that score as toxic."""
    return toxicity.without_toxic(docs, toxicity.toxicity_model(docs, read(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate class, that with the smallest id."""
    return jaccard_join.one_per_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold a passage of the benchmark."""
    return decontamination.without_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Orders the documents so that sources alternate by their target weights, and adds each one's place in that order."""
    return mixing.in_mixed_order(docs, positions=True)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each document's training shard.

    Files are not read back in the order of their rows, so the mix gave each document its place as a column: sorted
    by ``mix_position``, each shard, like the whole corpus, is in mixed order.
    """
    return sharding.assign_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the sharded documents."""
    docs, last = read(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        written = run_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
        if last:
            remove_folder(spark, last)
        last = written
    return docs
