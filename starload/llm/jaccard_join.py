"""Exact near-duplicate classes: documents linked by the Jaccard similarity of their word shingles.

Jaccard distance is a metric, so pivots can divide the documents into regions that are joined one by one:

1. Documents with equal shingle sets are one point. Two points can only be linked if they share one of the
   few rarest shingles of each (a set that loses more than a quarter of its shingles is too far away). Where
   they first meet in the order of rarity, what each has missed before bounds how large the other may be. Points
   without a partner within these bounds are linked with nothing and need no region.
2. Around each shared rare shingle, the point that shares the most serves as pivot. Its region holds all
   points that share such a shingle with it, so points at a boundary belong to several regions, and each
   linked pair meets in at least one.
3. A point leaves a region if it is too far from all others there. That is seen from small images of the sets, one
   parity bit for each bucket of shingles: images never differ in more bits than the sets do in shingles.
4. A region that is too large for a task is divided again by the distance to its pivot. Everything within the
   link distance of the pivot is linked already; other pairs need shells whose distances to the pivot differ
   by no more than the link distance, by the triangle inequality.
5. A region's points are compared exactly, by counting shared shingles, until no two points of different
   classes are left uncompared. The links of all regions form the classes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.components import components
from starload.llm.tables import broadcast_if_small, read, settle
from starload.llm.words import hashed_words, key_runs, mix, run_hashes, small_batches

SHINGLE_WORDS = 5
LINK_PERCENT = 75
#: Shingles that one task compares at once.
REGION_SHINGLES = 2_000_000
#: Shingles among which a task looks for common ones, and the most common ones that are kept.
COUNTED_SHINGLES = 4_000_000
COMMON_SHINGLES = 1_000_000
SHELL = 0.05
#: Rare shingles are dealt by their first bits and compared by 32 more. A chance match costs a comparison, never a link.
BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS
PACKED = ["bucket", "part", "packed"]
PACKED_SHINGLES = 1_000_000
#: A rare shingle of a set; sizes are kept as logarithms in steps of about 5 %, rounded so that no partner is lost.
ENTRY = np.dtype([("rest", np.uint32), ("set", np.uint16), ("size", np.uint8), ("reach", np.uint8)])
SIZE_STEPS = 20
#: Copies beyond this number go through the search for partners like other texts.
SKIPPED_COPIES = 5_000_000
#: Larger regions are not thinned out, since that compares each pair of images.
THINNED_POINTS = 1000


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(id, set key, sorted distinct shingles) of each document of a batch (id, text)."""
    hashes, bounds = hashed_words(batch.column(1), lower=True)
    for i, doc in enumerate(batch.column(0).to_pylist()):
        shingles = np.unique(run_hashes(hashes[bounds[i] : bounds[i + 1]], words))
        yield doc, int(mix(mix(shingles + np.uint64(1)).sum(keepdims=True)).view(np.int64)[0]), shingles


def image(shingles: np.ndarray) -> bytes:
    """A parity bit for each bucket of shingles, with about as many buckets as shingles."""
    buckets = 1 << max(6, len(shingles).bit_length())
    odd = np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_link(a: tuple[int, int, int], b: tuple[int, int, int], percent: int) -> bool:
    """False if two sets, given as (shingles, buckets, image), differ in too many shingles to be linked."""
    (size_a, buckets_a, image_a), (size_b, buckets_b, image_b) = a, b
    while buckets_a != buckets_b:
        if buckets_a < buckets_b:
            buckets_a, image_a, buckets_b, image_b = buckets_b, image_b, buckets_a, image_a
        buckets_a //= 2
        image_a = (image_a >> buckets_a) ^ (image_a & ((1 << buckets_a) - 1))
    return (100 + percent) * max((image_a ^ image_b).bit_count(), abs(size_a - size_b)) <= (100 - percent) * (size_a + size_b)


def _thin_out(percent: int):
    """Drops the points of each region that are too far from all others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for region in key_runs(batches, "region"):
            count = region.num_rows
            near = np.full(count, count > THINNED_POINTS)
            if 1 < count <= THINNED_POINTS:
                images = region.column("image").to_pylist()
                points = [(n, 8 * len(i), int.from_bytes(i, "little")) for n, i in zip(region.column("n").to_pylist(), images, strict=True)]
                for i, a in enumerate(points):
                    for j in range(i):
                        if not (near[i] and near[j]) and may_link(a, points[j], percent):
                            near[i] = near[j] = True
            if near.any():
                yield from region.select(["region", "key", "node", "n"]).filter(pa.array(near)).combine_chunks().to_batches()

    return run


def _batch(names: str, *columns: np.ndarray | list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names.split())


def _fingerprints(words: int):
    """A row for each document, and one for each shingle that several texts of a task share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "key", "n", "image", "common"]
        seen: set[int] = set()
        held, size = [], 0

        def common() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate([*held, np.empty(0, np.uint64)]), return_counts=True)
            found, times = found[times > 2], times[times > 2]
            return pa.RecordBatch.from_arrays([pa.nulls(len(found), pa.int64()), pa.array(found.view(np.int64)), pa.array(times, pa.int64()), pa.nulls(len(found), pa.binary()), pa.array(np.ones(len(found), bool))], names)

        for batch in small_batches(batches):
            ids, keys, sizes, images = [], [], [], []
            for doc, key, shingles in _sets(batch, words):
                ids.append(doc)
                keys.append(key)
                sizes.append(len(shingles))
                images.append(image(shingles))
                if key not in seen:
                    seen.add(key)
                    held.append(shingles)
                    size += len(shingles)
                if size > COUNTED_SHINGLES:
                    yield common()
                    held, size = [], 0
                    seen.clear()
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(images, pa.binary()), pa.array(np.zeros(len(ids), bool))], names)
        yield common()

    return run


def _reach(size: int, before: np.ndarray, percent: int) -> np.ndarray:
    """The largest set that one of this size can be linked with, if their first common shingle has ``before`` others ahead."""
    return ((100 * size - (100 + percent) * before) / percent).clip(1)


def _rare_shingles(words: int, percent: int, common, copies):
    """The rarest shingles of each set, as many as it can lose and one more, in one order for all sets.

    They are packed by ``bucket``, the first bits of the shingle; ``part`` and a number within it stand for the set.
    Rows without a bucket name the sets of a part. Documents in ``copies`` are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = common.value
        seen: set[int] = set()
        keys: list[int] = []
        held: list[np.ndarray] = []
        size = 0

        def packed() -> Iterator[pa.RecordBatch]:
            names = np.array(keys, np.int64).tobytes()
            part = int.from_bytes(hashlib.blake2b(names, digest_size=8).digest(), "big") >> 17  # leaves room for a set's number
            found = np.concatenate(held)
            found = found[np.argsort(found["bucket"], kind="stable")]
            cuts = np.flatnonzero(np.diff(found["bucket"], prepend=-1))
            entries = [e.tobytes() for e in np.split(found["entry"], cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(found["bucket"][cuts], pa.int32()), pa.array([part] * len(cuts), pa.int64()), pa.array(entries, pa.binary())], PACKED)
            yield pa.RecordBatch.from_arrays([pa.array([-1 - part % BUCKETS], pa.int32()), pa.array([part], pa.int64()), pa.array([names], pa.binary())], PACKED)

        for batch in small_batches(batches):
            for doc, key, shingles in _sets(batch, words):
                if doc is None or key in seen or not len(shingles) or _is_copy(copies.value, doc, key):
                    continue
                seen.add(key)
                count = len(shingles) + (-percent * len(shingles)) // 100 + 1
                order = np.zeros(len(shingles), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    order = np.where(known[at] == shingles, rank[at], 0)
                rare = shingles[np.argsort(order, kind="stable")[:count]]  # shingles are sorted: ties by hash
                rows = np.empty(count, np.dtype([("bucket", np.int32), ("entry", ENTRY)]))
                rows["bucket"] = rare >> np.uint64(64 - BUCKET_BITS)
                rows["entry"]["rest"] = (rare >> np.uint64(32 - BUCKET_BITS)) & np.uint64(0xFFFFFFFF)
                rows["entry"]["set"] = len(keys)
                rows["entry"]["size"] = min(np.log(len(shingles)) * SIZE_STEPS, 255)
                rows["entry"]["reach"] = np.ceil(np.log(_reach(len(shingles), np.arange(count), percent)) * SIZE_STEPS + 1e-6).clip(max=255)
                held.append(rows)
                keys.append(key)
                size += count
                if size > PACKED_SHINGLES or len(keys) == 1 << 16:
                    yield from packed()
                    keys, held, size = [], [], 0
                    seen.clear()
        if held:
            yield from packed()

    return run


def _pair_hash(docs: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """One number for a document's id and set."""
    return mix(mix(docs.astype(np.int64).view(np.uint64)) + keys.astype(np.int64).view(np.uint64))


def _is_copy(copies: np.ndarray, doc: int, key: int) -> bool:
    if not len(copies):
        return False
    wanted = _pair_hash(np.array([doc]), np.array([key]))[0]
    return copies[min(np.searchsorted(copies, wanted), len(copies) - 1)] == wanted


def may_meet(shingle: np.ndarray, size: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Whether each row may have a partner with the same shingle, by their sizes; rows are sorted by shingle and size.

    Of two linked sets, each is within the other's reach at their first common shingle, so they always stay.
    """
    _, group = np.unique(shingle, return_inverse=True)
    at, spot = np.arange(len(group)), group.astype(np.int64) << 16
    begin = np.searchsorted(group, group)
    end = np.searchsorted(spot + size, spot + reach, "right")  # rows up to here are small enough
    furthest = np.maximum.accumulate(spot + reach)
    before = np.minimum(at, end)  # of the smaller sets, one must reach this one
    return (end > at + 1) | ((before > begin) & (furthest[before - 1] >= spot + size))


def _partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shingle, member) of sets that may have a partner with that shingle, and (member, key) of all sets."""
    for rows in key_runs(batches, "bucket"):
        bucket, parts = rows.column("bucket")[0].as_py(), rows.column("part").to_numpy()
        packed = [p.as_buffer() for p in rows.column("packed")]
        if bucket < 0:
            for part, names in zip(parts, packed, strict=True):
                key = np.frombuffer(names, np.int64)
                member = (int(part) << 16) + np.arange(len(key))
                yield pa.RecordBatch.from_arrays([pa.nulls(len(key), pa.int64()), pa.array(member), pa.array(key)], ["shingle", "member", "key"])
            continue
        entries = [np.frombuffer(p, ENTRY) for p in packed]
        member = np.repeat(parts << 16, [len(e) for e in entries])
        entry = np.concatenate(entries)
        member += entry["set"]
        shingle = (bucket << 32) + entry["rest"].astype(np.int64)
        order = np.argsort((shingle << 8) + entry["size"], kind="stable")
        shingle, member, entry = shingle[order], member[order], entry[order]
        kept = may_meet(shingle, entry["size"].astype(np.int64), entry["reach"].astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(shingle[kept]), pa.array(member[kept]), pa.nulls(int(kept.sum()), pa.int64())], ["shingle", "member", "key"])


def _packed_sets(words: int):
    """(key, n, set) of each set that a task's documents have, the set as packed 64-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in small_batches(batches):
            rows = {key: (key, len(s), s.tobytes()) for _, key, s in _sets(batch, words) if key not in seen}
            seen.update(rows)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows.values(), strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)], ["key", "n", "set"])

    return run


def linked(sizes: np.ndarray, size: int, shared: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with so many shared shingles are similar enough."""
    return 100 * shared >= percent * (sizes + size - shared)


def region_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The class of each set among these, as the index of one of its members.

    Compares one set at a time with all others through the sets' inverted index. It begins with the set that
    shares the most and goes on with sets outside the largest class; pairs within a class need no comparison.
    """
    count = len(sets)
    label = np.arange(count)
    sizes = np.array([len(s) for s in sets])
    if count == 2:
        return np.zeros(2, int) if linked(sizes[:1], sizes[1], np.array([len(np.intersect1d(*sets, assume_unique=True))]), percent)[0] else label
    owner = np.repeat(np.arange(count, dtype=np.int32), sizes)
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    posting = owner[np.argsort(token, kind="stable")]
    begin = np.concatenate([[0], np.cumsum(times)])
    at = np.concatenate([[0], np.cumsum(sizes)])
    weight = np.bincount(owner, weights=times[token], minlength=count)
    waiting = np.ones(count, bool)
    while True:
        largest = np.bincount(label, minlength=count).argmax()
        outside = waiting & (label != largest)
        if waiting.all():
            outside = waiting
        if not outside.any():
            return label
        i = int(np.where(outside, weight, -1).argmax())
        mine = token[at[i] : at[i + 1]]
        mine = mine[times[mine] > 1]
        lengths = times[mine]
        spots = np.repeat(begin[mine] - np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(mine) else begin[:0], lengths) + np.arange(lengths.sum())
        shared = np.bincount(posting[spots], minlength=count)
        near = linked(sizes, sizes[i], shared, percent)
        near[i] = True
        label[np.isin(label, label[near])] = label[i]
        waiting[i] = False


def _join_regions(percent: int):
    """Links each point of a region to the smallest node of its class there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, roots = [], []
        for region in key_runs(batches, "region"):
            node = region.column("node").to_numpy()
            if len(node) > 1:
                label = region_links([np.frombuffer(s.as_buffer(), np.uint64) for s in region.column("set")], percent)
                root = np.full(len(node), np.iinfo(np.int64).max)
                np.minimum.at(root, label, node)
                moved = root[label] != node
                nodes.append(node[moved])
                roots.append(root[label][moved])
            if len(nodes) > 1000:
                yield _batch("node root", np.concatenate(nodes), np.concatenate(roots))
                nodes, roots = [], []
        yield _batch("node root", np.concatenate([np.empty(0, np.int64), *nodes]), np.concatenate([np.empty(0, np.int64), *roots]))

    return run


def _pivot_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared = [len(np.intersect1d(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), assume_unique=True)) for a, b in zip(batch.column("set"), batch.column("pivot_set"), strict=True)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("region", "key", "node", "n", "pivot_node", "pivot_n")), pa.array(shared, pa.int64())], ["region", "key", "node", "n", "pivot_node", "pivot_n", "shared"])


def _divide(members: DataFrame, centres: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int, region_shingles: int) -> tuple[DataFrame, DataFrame]:
    """The members of too large regions in smaller ones, and the links to their pivots, the ``centres``.

    Shells around the pivot are cut into cells of at most half a region; a new region is a pair of cells. Only the sets
    of these members and pivots are moved.
    """
    pivots = centres.join(sets_of(centres).dropDuplicates(["key"]), "key").select(F.col("key").alias("region"), F.col("set").alias("pivot_set"), F.col("n").alias("pivot_n"), F.col("node").alias("pivot_node"))
    known = sets_of(members).join(broadcast_if_small(members.drop("n")), "key").join(broadcast_if_small(pivots), "region")
    known = settle(known.mapInArrow(_pivot_overlaps, "region long, key long, node long, n long, pivot_node long, pivot_n long, shared long"))
    union = F.col("n") + F.col("pivot_n") - F.col("shared")
    known = known.withColumn("inside", 100 * F.col("shared") >= percent * union).withColumn("shell", F.when(F.col("inside"), -1).otherwise(F.floor((1 - F.col("shared") / union) / SHELL)))
    links = known.where("inside and node != pivot_node").select("node", F.col("pivot_node").alias("root"))
    low = F.when(F.col("inside"), 0.0).otherwise(F.col("shell") * SHELL)
    high = F.when(F.col("inside"), 1 - percent / 100).otherwise((F.col("shell") + 1) * SHELL)
    shells = known.groupBy("region", "shell", "inside", low.alias("low"), high.alias("high")).agg(F.ceil(2 * F.sum("n") / region_shingles).alias("cells"))
    cells = shells.withColumn("cell", F.explode(F.sequence(F.lit(0), F.col("cells").cast("int") - 1)))
    a, b = cells.alias("a"), cells.alias("b")
    ordered = "a.region = b.region and (a.shell < b.shell or a.shell = b.shell and a.cell <= b.cell)"
    near = f"not (a.inside and b.inside) and b.low - a.high <= {1 - percent / 100 + 1e-9}"
    pairs = a.join(b, F.expr(f"{ordered} and {near}")).select("a.region", F.xxhash64("a.region", "a.shell", "a.cell", "b.shell", "b.cell").alias("part"), F.array_distinct(F.array(F.struct("a.shell", "a.cell"), F.struct("b.shell", "b.cell"))).alias("both"))
    pairs = pairs.select("region", "part", F.inline("both"))
    placed = known.join(shells.select("region", "shell", "cells"), ["region", "shell"]).withColumn("cell", F.pmod(F.xxhash64("key"), F.col("cells")).cast("int"))
    return placed.join(pairs, ["region", "shell", "cell"]).select(F.col("part").alias("region"), "key", "node", "n"), links


def near_duplicate_classes(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    percent: int = LINK_PERCENT,
    region_shingles: int = REGION_SHINGLES,
) -> DataFrame:
    """One row per document: ``id_col, n_shingles, component_id``.

    A document's set holds the distinct runs of ``words`` words of its whole text, A-Z lower-cased; a shorter
    text is one shingle, and a null or blank one has none and is linked with nothing. Two documents are linked
    if they share at least ``percent`` % of their shingles' union. ``component_id`` is the smallest id that
    links lead to, the document's own included. Ids are whole numbers; documents with a null id get the class
    of others with the same set, else null. Rows that repeat an id count as one document when classes are
    formed. An empty table gives an empty result; other columns are not read.

    Shingles and sets are compared by 64-bit hashes.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    scanned = settle(texts.mapInArrow(_fingerprints(words), "id long, key long, n long, image binary, common boolean"))
    rows = scanned.where("not common").select("id", "key", "n")

    # Common shingles go last in the order. That spares work, and any order gives the same links.
    common = scanned.where("common").groupBy("key").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "key").limit(COMMON_SHINGLES).toArrow()
    known, times = common.column("key").to_numpy().view(np.uint64), common.column("n").to_numpy()
    order = np.argsort(known)
    shared_order = spark.sparkContext.broadcast((known[order], times[order]))

    points = rows.where("n > 0 and id is not null").groupBy("key").agg(F.min("id").alias("node"), F.first("n").alias("n"))
    repeated = rows.where("id is not null").join(points.select("key", "node"), "key").where("id != node").select("id", "key").limit(SKIPPED_COPIES).toArrow()
    copies = spark.sparkContext.broadcast(np.sort(_pair_hash(repeated.column("id").to_numpy(), repeated.column("key").to_numpy())))

    rare = texts.mapInArrow(_rare_shingles(words, percent, shared_order, copies), "bucket int, part long, packed binary")
    met = settle(rare.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_partners, "shingle long, member long, key long"))
    names = broadcast_if_small(met.where("shingle is null").select("member", "key").join(met.where("shingle is not null").select("member").distinct(), "member", "left_semi"))
    around = met.where("shingle is not null").select("shingle", "member").join(names, "member").select("shingle", "key")
    weights = broadcast_if_small(around.groupBy("key").agg(F.count("*").alias("weight")))
    pivots = around.join(weights, "key").groupBy("shingle").agg(F.max(F.struct("weight", "key"))["key"].alias("region"))
    images = scanned.join(points.select("key", F.col("node").alias("id")), ["key", "id"]).select("key", "image", "n", F.col("id").alias("node"))
    placed = around.join(pivots, "shingle").select("region", "key").distinct().join(images, "key").repartition("region").sortWithinPartitions("region")
    members = settle(placed.select("region", "key", "node", "n", "image").mapInArrow(_thin_out(percent), "region long, key long, node long, n long"))

    large = members.groupBy("region").agg(F.sum("n").alias("n"), F.count("*").alias("points")).where(f"n > {region_shingles} and points > 2")

    def sets_of(some: DataFrame) -> DataFrame:
        """``key, n, set`` of the documents named by ``node``; of rows that repeat an id, also other sets."""
        wanted = some.select(F.col("node").alias("id")).distinct()
        return texts.join(broadcast_if_small(wanted), "id", "left_semi").mapInArrow(_packed_sets(words), "key long, n long, set binary")

    links = None
    if large.limit(1).count():
        large = broadcast_if_small(large.select("region"))
        # A large region is divided around its pivot, which may itself have left the region.
        centres = points.join(large.withColumnRenamed("region", "key"), "key", "left_semi").select("key", "node")
        parts, links = _divide(members.join(large, "region", "left_semi"), centres, sets_of, percent, region_shingles)
        members = members.join(large, "region", "left_anti").unionByName(parts)
    # Sets are by far the widest rows here: with the members broadcast, they are shuffled once, to their regions.
    members = broadcast_if_small(members.select("region", "key", "node"))
    gathered = sets_of(members).join(members, "key").select("region", "node", "set")
    found = gathered.repartition("region").sortWithinPartitions("region").mapInArrow(_join_regions(percent), "node long, root long")
    roots = components(found if links is None else found.unionByName(links))

    classes = points.join(roots, "node", "left").select("key", F.coalesce("root", "node").alias("class"))
    return rows.join(classes, "key", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("class", "id").alias("component_id"))


def one_per_class(documents: DataFrame, **options) -> DataFrame:
    """The documents that name their near-duplicate class, with all their columns; others are left out."""
    others = near_duplicate_classes(documents, **options).where("component_id != doc_id").select("doc_id").distinct()
    return documents.join(broadcast_if_small(others), "doc_id", "left_anti")


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read(spark, sf_dir, "documents"))
