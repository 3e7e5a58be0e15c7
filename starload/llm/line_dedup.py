"""Removes lines that repeat an earlier line of the corpus, exactly or with one word changed.

Two lines within one word edit have a variant in common: the line with a word left out. Lines are compared
by hashes of these variants:

* one word replaced: both lines, with a gap at the same place, are equal;
* one word more: the longer line without that word equals the shorter one.

As the place of the gap is part of the key, equal keys are themselves proof of the distance, and the earliest
line of a key stands for all others: no pairs within a key are formed. Variants are only made for lines whose
first or second half equals that of another line, since one edit leaves a half as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.tables import broadcast_if_small, read, settle
from starload.llm.words import hashed_words, mix, power, shared_keys, small_batches

#: In shorter lines one word makes too much of a difference, so these must be equal.
FEWEST_WORDS = 8
#: What a variant is: the line with a gap, with a word left out, or whole.
GAP, SHORTER, WHOLE = 0, 1, 2


class Lines:
    """The lines of some texts, and hashes of any run of their words."""

    def __init__(self, texts: pa.Array):
        split = pc.split_pattern(texts.cast(pa.large_string()), "\n")
        self.text = pc.list_parent_indices(split).to_numpy()
        self.number = np.arange(len(self.text)) - np.searchsorted(self.text, self.text)
        self.words, bounds = hashed_words(split.flatten())
        self.begin, self.end = bounds[:-1], bounds[1:]
        self.total = np.zeros(len(self.words) + 1, np.uint64)
        np.cumsum(self.words * power("up", len(self.words)), out=self.total[1:])
        self.back = power("down", len(self.words) + 1)

    def raw(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.total[end] - self.total[begin]) * self.back[begin]

    def hash(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the words from ``begin`` to ``end``, wherever they stand."""
        return mix(self.raw(begin, end) + (end - begin).astype(np.uint64))


def _hash_lines(fewest_words: int):
    """(row, line, hash, halves) of each line with a word; halves are the keys of its two halves.

    Each text also has a row with line -1, so that texts without such lines are known too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lines = Lines(batch.column("text"))
            kept = np.flatnonzero(lines.end > lines.begin)
            begin, end = lines.begin[kept], lines.end[kept]
            size = end - begin
            halves = []
            for half in (size // 2, (size - 1) // 2):  # lines that differ by one word in length have one in common
                halves += [lines.hash(begin, begin + half), lines.hash(end - half, end) + np.uint64(1)]
            halves = np.stack(halves, axis=1)[size >= fewest_words]
            texts = batch.num_rows
            offsets = np.concatenate([[0], np.cumsum(np.where(size >= fewest_words, 4, 0))])
            offsets = np.concatenate([offsets, np.full(texts, offsets[-1])])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(pa.array(np.concatenate([lines.text[kept], np.arange(texts)]))),
                    pa.array(np.concatenate([lines.number[kept], np.full(texts, -1)]), pa.int32()),
                    pa.array(np.concatenate([lines.hash(begin, end).view(np.int64), np.zeros(texts, np.int64)])),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(halves.reshape(-1).view(np.int64))),
                ],
                ["row", "line", "hash", "halves"],
            )

    return run


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, hash, role) of each variant of the wanted lines."""
    for batch in small_batches(batches):
        lines = Lines(batch.column("text"))
        first = np.searchsorted(lines.text, np.arange(batch.num_rows))
        wanted = [first[i] + np.asarray(numbers.as_py(), np.int64) for i, numbers in enumerate(batch.column("lines"))]
        wanted = np.concatenate([np.empty(0, np.int64), *wanted])
        begin, end = lines.begin[wanted], lines.end[wanted]
        size = end - begin
        whole = lines.hash(begin, end)
        owner = np.repeat(np.arange(len(wanted)), size)
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + begin[owner]
        place = at - begin[owner]
        full = lines.raw(begin, end)[owner]
        shift = power("up", int(size.max(initial=0)) + 1)[place]
        gap = mix(full - lines.words[at] * shift + mix(((size[owner] << 32) + place + 1).astype(np.uint64)))
        shorter = lines.raw(begin[owner], at) + lines.raw(at + 1, end[owner]) * shift
        left_out = mix(shorter + (size[owner] - 1).astype(np.uint64))
        keys = np.concatenate([gap, left_out, whole])
        roles = np.repeat([GAP, SHORTER, WHOLE], [len(gap), len(left_out), len(whole)])
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.concatenate([whole[owner], whole[owner], whole]).view(np.int64)), pa.array(roles, pa.int32())], ["key", "hash", "role"])


def repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """One row per document: ``id_col, n_lines, repeated`` (numbers from 0 of the lines to remove, in order).

    Lines are the parts between line feeds, compared by their words; lines without a word are not counted and
    never removed. Of equal lines the earliest stays, by document id and line number; a line of at least
    ``fewest_words`` words also goes if an earlier one, itself kept or not, differs by one word added, dropped or replaced.
    Documents with a null id come first; rows that repeat an id are told apart by their text, and equal rows are
    one document. Null and empty texts have no lines. Lines are compared by 64-bit hashes.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("row", F.struct("id", F.xxhash64("text").alias("text_hash")))
    kind = docs.schema["row"].dataType.simpleString()
    lines = settle(docs.select("row", "text").mapInArrow(_hash_lines(fewest_words), f"row {kind}, line int, hash long, halves array<long>"))
    documents, lines = lines.where("line < 0").select("row").distinct(), lines.where("line >= 0")
    distinct = settle(lines.groupBy("hash").agg(F.min(F.struct("row", "line")).alias("first"), F.count("*").alias("n"), F.first("halves").alias("halves")))

    halves = distinct.select(F.explode("halves").alias("half"), "hash").repartition("half").sortWithinPartitions("half", "hash")
    similar = halves.mapInArrow(shared_keys, "half long, hash long").select("hash").distinct()
    wanted = distinct.join(similar, "hash", "left_semi").groupBy(F.col("first.row").alias("row")).agg(F.collect_list("first.line").alias("lines"))
    variants = docs.join(broadcast_if_small(wanted), "row").select("text", "lines").mapInArrow(_variants, "key long, hash long, role int")
    shared = variants.repartition("key").sortWithinPartitions("key", "hash").mapInArrow(shared_keys, "key long, hash long, role int")
    placed = settle(shared.join(distinct.select("hash", "first"), "hash"))
    # A gap is shared among equals; a whole line and longer ones without a word stand against each other.
    first = lambda role: F.min(F.when(F.col("role") == role, F.col("first")))
    earliest = placed.groupBy("key").agg(first(GAP).alias("gap"), first(SHORTER).alias("longer"), first(WHOLE).alias("whole"))
    against = F.when(F.col("role") == GAP, F.col("gap")).when(F.col("role") == SHORTER, F.col("whole")).otherwise(F.col("longer"))
    edited = placed.join(earliest, "key").where(against < F.col("first")).select("hash").distinct()

    known = distinct.drop("halves").join(edited.withColumn("edited", F.lit(True)), "hash", "left").where("n > 1 or edited")
    judged = lines.join(known, "hash", "left").withColumn("gone", F.col("edited").isNotNull() | F.coalesce(F.struct("row", "line") != F.col("first"), F.lit(False)))
    found = judged.groupBy("row").agg(F.collect_set("line").alias("lines"), F.array_sort(F.collect_set(F.when(F.col("gone"), F.col("line")))).alias("repeated"))
    counted = documents.join(found, "row", "left").select("row.id", F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"), "repeated")
    return counted.select(F.col("id").alias(id_col), "n_lines", F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The same documents and columns, with repeated lines taken out of ``text``; needs distinct ids."""
    found = repeated_lines(documents).where(F.size("repeated") > 0).select("doc_id", F.col("repeated").alias("_repeated"))
    kept = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("_repeated", at))
    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return documents.join(found, "doc_id", "left").withColumn("text", text).select(documents.columns)


def document_line_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which of its lines repeat an earlier one of the corpus."""
    return repeated_lines(read(spark, sf_dir, "documents")).select("doc_id", "n_lines", F.size("repeated").cast("long").alias("n_repeated"), "repeated")
