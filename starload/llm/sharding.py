"""Places documents on training shards through a lookup table that shards fill in turns.

Each shard prefers the slots of a table of prime size in an order of its own (a start and a step derived from
its name). Shards take turns claiming their next free slot until the table is full, so shares differ by at
most one slot. Adding or removing a shard moves few slots besides its own. A document's hashed key names a
slot, and the table, whose size is fixed, is broadcast.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.tables import read

TABLE_SLOTS = 65_537  # prime
SHARDS = [f"shard-{n:03d}" for n in range(64)]


def fill_table(shards: list[str], slots: int = TABLE_SLOTS) -> list[str]:
    """The shard of each slot. ``slots`` must be prime and at least the number of shards."""
    if not 0 < len(set(shards)) == len(shards) <= slots or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("give distinct shards, at most as many as the prime number of slots")
    wishes = []
    for shard in shards:
        digest = hashlib.sha256(shard.encode()).digest()
        wishes.append([int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1])
    table: list[str | None] = [None] * slots
    left = slots
    while left:
        for shard, wish in zip(shards, wishes, strict=True):
            while table[wish[0]] is not None:
                wish[0] = (wish[0] + wish[1]) % slots
            table[wish[0]] = shard
            left -= 1
            if not left:
                break
    return table


def assign_shards(documents: DataFrame, shards: list[str] | None = None, slots: int = TABLE_SLOTS, key_col: str = "doc_id") -> DataFrame:
    """All rows and columns of ``documents``, in their order, with ``shard_slot`` (int) and ``shard`` (string).

    Rows with equal keys, null ones included, share a shard; use a key that no large part of the rows shares.
    Columns of the same names are replaced.
    """
    table = documents.sparkSession.createDataFrame(list(enumerate(fill_table(shards or SHARDS, slots))), "shard_slot int, shard string")
    keyed = documents.drop("shard", "shard_slot").withColumn("shard_slot", F.pmod(F.xxhash64(key_col), F.lit(slots)).cast("int"))
    return keyed.join(F.broadcast(table), "shard_slot", "left").select(*[c for c in keyed.columns if c != "shard_slot"], "shard_slot", "shard")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's table slot and shard."""
    return assign_shards(read(spark, sf_dir, "documents")).select("doc_id", "shard_slot", "shard")
