"""A Merkle manifest of a dataset: one root hash vouches for every row, and a short proof ties a row to it.

Rows are leaves, in order within their group (such as a source). Each run of consecutive nodes becomes one node, level
by level, until a group has one, its subroot; the subroots are joined to the root in the same way.

Each level is one self-join: the node in slot 0 of a run computes the indices of its siblings, an equality join brings
their hashes, and the slot-0 node emits the parent. No step gathers more than one run in a place, however many rows a
group has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.tables import broadcast_if_small, settle
from starload.session import run_dir

FANOUT = 16
HASH = 64  # characters of a hash
#: Levels of at most so many nodes are joined within one task, without a shuffle.
FEW_NODES = 10_000
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"


def leaf_hash(columns: tuple[str, ...] = LEAF_COLUMNS) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and its text, or as a dash if null."""
    values = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with ``at``, their number within ``group`` in the given order, and the group's ``size``.

    Rows are sorted over all partitions, which need only know how many rows of a group lie in those before them.
    """
    order = ["group", *order]
    rows = settle(rows.repartitionByRange(*order).sortWithinPartitions(*order)).withColumn("row", F.monotonically_increasing_id())
    rows = rows.withColumn("part", F.shiftright("row", 33))
    parts = rows.groupBy("group", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("part")) - F.col("n") - F.col("first")
    parts = parts.select("group", "part", before.alias("shift"), F.sum("n").over(group).alias("size"))
    return rows.join(broadcast_if_small(parts), ["group", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The parents of ``nodes`` (group, size, at, hash), with the hashes of each one's ``run`` of children."""
    heads = nodes.where(F.pmod("at", F.lit(fanout)) == 0).select("group", "size", F.col("at").alias("head"), F.explode(F.sequence(F.col("at"), F.col("at") + fanout - 1)).alias("at"))
    members = heads.join(nodes.select("group", "at", "hash"), ["group", "at"])
    runs = members.groupBy("group", "size", "head").agg(F.array_sort(F.collect_list(F.struct("at", "hash"))).alias("members"))
    runs = runs.select("group", "size", "head", F.array_join("members.hash", "").alias("run"))
    up = lambda column: F.ceil(F.col(column) / fanout)
    return runs.select("group", up("size").alias("size"), up("head").alias("at"), "run", F.sha2(F.col("run").cast("binary"), 256).alias("hash"))


def _step(fanout: int) -> Column:
    """What stands before and after the node ``at`` in its parent's run."""
    here = F.pmod("at", F.lit(fanout)).cast("int") * HASH
    return F.struct(F.substring("run", F.lit(1), here).alias("before"), F.substring("run", here + HASH + 1, F.length("run")).alias("after"))


def _store(rows: DataFrame, path: str) -> DataFrame:
    """The same rows, read back from a new table, so that later plans know its true size and nothing is recomputed."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass
class _Tree:
    """``tops``: ``group, top`` (its last node). ``runs``: ``group, up, run, path`` for each parent of leaves, ``up``
    being its number and ``path`` the way from it to the top."""

    tops: DataFrame
    runs: DataFrame | None
    fanout: int

    def paths(self, leaves: DataFrame) -> DataFrame:
        """The leaves with ``path``, the siblings on the way to the top, lowest first; a lone leaf has none."""
        none = F.array().cast(PATH)
        if self.runs is None:
            return leaves.withColumn("path", none)
        found = leaves.withColumn("up", F.floor(F.col("at") / self.fanout)).join(self.runs, ["group", "up"], "left")
        return found.withColumn("path", F.when(F.col("run").isNull(), none).otherwise(F.concat(F.array(_step(self.fanout)), "path"))).drop("up", "run")


def _tree(leaves: DataFrame, fanout: int, path: str) -> _Tree:
    """Builds all levels over ``leaves`` (group, size, at, hash), each a table under ``path``."""
    nodes, levels = leaves.select("group", "size", "at", "hash"), []
    top = lambda: nodes.where("size = 1").select("group", F.col("hash").alias("top"))
    tops, largest = top(), leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        nodes = _store(_parents(nodes.where("size > 1"), fanout), f"{path}-{len(levels) + 1}")
        nodes = nodes.coalesce(1) if nodes.count() <= FEW_NODES else nodes
        levels.append(nodes)
        tops = tops.unionByName(top())
        largest = -(-largest // fanout)
    runs = None
    for level in reversed(levels):
        nodes = level.select("group", "at", F.col("run").alias("own"))
        above = _Tree(tops, runs, fanout).paths(nodes)
        runs = above.select("group", F.col("at").alias("up"), F.col("own").alias("run"), "path")
    return _Tree(tops, runs, fanout)


@dataclass
class Manifest:
    """The tree over a dataset's rows. ``leaves`` has ``id, leaf`` and where each stands."""

    leaves: DataFrame
    columns: tuple[str, ...]
    tree: _Tree
    groups: DataFrame  # group, top, root, and the path from top to root

    def proofs(self, leaves: DataFrame | None = None) -> DataFrame:
        """``id, leaf, subroot, root, path`` of each row, and further columns of ``leaves``.

        ``path`` lists, from the leaf up to the root, the hashes before and after it in each run.
        """
        found = self.tree.paths(self.leaves if leaves is None else leaves)
        groups = self.groups.withColumnRenamed("path", "further")
        found = found.join(broadcast_if_small(groups), "group").withColumn("path", F.concat("path", "further"))
        return found.withColumnRenamed("top", "subroot").drop("group", "at", "size", "further", "nth")


def build_manifest(rows: DataFrame, columns: tuple[str, ...] = LEAF_COLUMNS, fanout: int = FANOUT, path: str | None = None) -> Manifest:
    """Hashes all rows and builds the tree over them, in tables under ``path``, by default a new folder of the run's.

    The first of ``columns`` is the id, by which leaves ascend, the second names the group. Nulls come first in both
    orders; rows that repeat an id are ordered by their hashes. An empty table has no leaves and no root.
    """
    path = path or run_dir(rows.sparkSession, "manifest")
    group = F.coalesce(F.concat(F.lit("="), F.col(columns[1]).cast("string")), F.lit("-"))  # a null sorts before all texts
    leaves = settle(rows.select(group.alias("group"), F.col(columns[0]).alias("id"), leaf_hash(columns).alias("hash")))
    leaves = _store(_numbered(leaves, ["id", "hash"]), f"{path}/leaves")
    tree = _tree(leaves, fanout, f"{path}/level")
    tops = tree.tops.select(F.lit("").alias("group"), F.col("group").alias("member"), F.col("top").alias("hash"))
    tops = _store(_numbered(tops, ["member"]), f"{path}/subroots")
    above = _tree(tops, fanout, f"{path}/upper-level")
    root = above.tops.select("group", F.col("top").alias("root"))
    groups = above.paths(tops).join(F.broadcast(root), "group")  # one row
    groups = _store(groups.select(F.col("member").alias("group"), F.col("hash").alias("top"), "root", "path"), f"{path}/groups")
    return Manifest(leaves.withColumnRenamed("hash", "leaf"), columns, tree, groups)


def proof_hash(path: str = "path") -> Column:
    """SHA-256 of all sibling hashes of a path."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "").cast("binary"), 256)


def fold(leaf: str, path: str = "path") -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, F.col(leaf), lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]).cast("binary"), 256))


def verify(manifest: Manifest, rows: DataFrame) -> DataFrame:
    """Holds the present rows of a dataset against its manifest: the proofs with ``folded_root`` and ``verified``.

    Each row of the manifest is looked up by its id; the present row's hash is folded along the stored path. A missing
    row has a null ``folded_root`` and is not verified. Rows that repeat an id are compared in the order of their hashes,
    and rows without an id by their hashes. Rows that the manifest lacks are not reported.
    """
    name = lambda leaf: F.coalesce(F.concat(F.lit("="), F.col("id").cast("string")), F.col(leaf))
    nth = lambda leaf: F.row_number().over(Window.partitionBy("key").orderBy(leaf))
    present = rows.select(F.col(manifest.columns[0]).alias("id"), leaf_hash(manifest.columns).alias("now"))
    present = present.withColumn("key", name("now")).withColumn("nth", nth("now")).drop("id")
    known = manifest.leaves.withColumn("key", name("leaf")).withColumn("nth", nth("leaf"))
    proofs = manifest.proofs(known.join(present, ["key", "nth"], "left").drop("key"))
    return proofs.withColumn("folded_root", fold("now")).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("now")
