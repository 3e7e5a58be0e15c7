"""Interleaves the documents of several sources so that every stretch of the corpus has the target weights.

Each source's documents form blocks. A source with weight w should have supplied w * t blocks after t slots,
so its k-th block is released at slot floor(k / w) and due at slot ceil((k + 1) / w). Filling each slot with
the released block that is due first (earliest deadline first) keeps every source within one block of its
share at all times. Weights are whole shares of a round of slots, at whose end all sources are exactly on
target, so one round's order holds for every round, and each document finds its slot by itself.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.tables import read

ROUND_SLOTS = 10_000
#: With many sources a round is longer, so that weights still tell.
SLOTS_PER_SOURCE = 10
BLOCK_ROWS = 10
GROUP_ROWS = 10_000


def round_shares(weights: dict[str, float], slots: int) -> dict[str, int]:
    """Whole slots per source in a round: at least one each, the rest by largest remainder."""
    if len(weights) > slots or min(weights.values()) <= 0:
        raise ValueError("a round needs positive weights and a slot for each source")
    free, total = slots - len(weights), sum(weights.values())
    exact = {s: free * w / total for s, w in weights.items()}
    shares = {s: 1 + int(x) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))[: slots - sum(shares.values())]:
        shares[s] += 1
    return shares


def round_order(shares: dict[str, int]) -> list[str]:
    """The source that fills each slot of a round, by earliest deadline among the released blocks."""
    slots = sum(shares.values())
    later = [(0, s, 0) for s in shares]
    heapq.heapify(later)
    due, order = [], []
    for slot in range(slots):
        while later and later[0][0] <= slot:
            _, s, k = heapq.heappop(later)
            heapq.heappush(due, (-(-(k + 1) * slots // shares[s]), s, k))
        _, s, k = heapq.heappop(due)
        order.append(s)
        if k + 1 < shares[s]:
            heapq.heappush(later, ((k + 1) * slots // shares[s], s, k + 1))
    return order


def mix_sources(
    documents: DataFrame,
    weights: dict[str, float] | None = None,
    power: float = 0.7,
    block_rows: int = BLOCK_ROWS,
    round_slots: int = ROUND_SLOTS,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """All rows and columns of ``documents``, with ``mix_slot`` and ``mix_position`` (both long).

    Sorted by ``mix_position`` the corpus has the target weights. Without ``weights`` a source weighs its
    number of rows to ``power``, which lifts small sources. Every row appears once: a source that has run out
    leaves its slots empty, and the others keep their proportions to each other. Within a source the order is
    a fixed shuffle by id. Null sources count as one source named ''; a source that ``weights`` lacks is an
    error. Repeated rows get positions of their own; columns of the two added names are replaced. A round has
    ``round_slots`` slots or more, in proportion to the number of sources; its order is worked out on the driver.
    """
    spark = documents.sparkSession
    documents = documents.drop("mix_slot", "mix_position")
    own = [F.col(f"`{c}`") for c in documents.columns]
    # Rows without an id are told apart by their other values. The caller's columns travel in one, so no name can clash.
    draw = F.when(F.col(id_col).isNull(), F.xxhash64(*own)).otherwise(F.xxhash64(id_col))
    rows = documents.select(F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"), draw.alias("draw"), F.struct(*own).alias("doc"))
    totals = {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}  # a number for each source
    if not totals:
        return documents.withColumns({"mix_slot": F.lit(0).cast("long"), "mix_position": F.lit(0).cast("long")})
    if weights is not None and set(totals) - set(weights):
        raise ValueError(f"no weight for the sources {sorted(set(totals) - set(weights))[:5]}")
    round_slots = max(round_slots, SLOTS_PER_SOURCE * len(totals))
    shares = round_shares({s: weights[s] if weights else n**power for s, n in totals.items()}, round_slots)

    # A row's number within its source: sources are cut into groups of bounded size, numbered side by side.
    rows = rows.withColumn("group", F.pmod(F.xxhash64("draw"), F.lit(1 + sum(totals.values()) // GROUP_ROWS)))
    sizes = rows.groupBy("source", "group").count()
    before = sizes.select("source", "group", (F.sum("count").over(Window.partitionBy("source").orderBy("group")) - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy("source", "group").orderBy("draw")) - 1
    rows = rows.withColumn("within", within).join(before, ["source", "group"]).withColumn("number", F.col("before") + F.col("within"))

    turns: dict[str, int] = {}
    order = []
    for slot, s in enumerate(round_order(shares)):
        order.append((s, turns.get(s, 0), slot))
        turns[s] = turns.get(s, 0) + 1
    share = spark.createDataFrame(pa.table({"source": list(shares), "share": list(shares.values())}))
    order = spark.createDataFrame(pa.table(dict(zip(("source", "turn", "slot"), zip(*order, strict=True), strict=True))))
    block = F.floor(F.col("number") / block_rows)
    slotted = (
        rows.join(F.broadcast(share), "source")
        .withColumns({"turn": block % F.col("share"), "round": F.floor(block / F.col("share"))})
        .join(F.broadcast(order), ["source", "turn"])
        .withColumn("mix_slot", F.col("round") * round_slots + F.col("slot"))
        .withColumn("mix_position", F.col("mix_slot") * block_rows + F.col("number") % block_rows)
    )
    return slotted.select("doc.*", "mix_slot", "mix_position")


def in_mixed_order(documents: DataFrame, positions: bool = False, **options) -> DataFrame:
    """The same rows and columns, laid out in mixed order over the partitions and within them.

    With ``positions`` they also keep ``mix_slot`` and ``mix_position``, which tell the order once rows have moved.
    """
    mixed = mix_sources(documents, **options).orderBy("mix_position")
    return mixed if positions else mixed.select(documents.columns)


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's slot and position in the mixed corpus."""
    return mix_sources(read(spark, sf_dir, "documents")).select("doc_id", "source", "mix_slot", "mix_position")
