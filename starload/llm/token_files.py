"""Training files of token ids: written by a compressing range coder, in blocks that can be checked and read alone.

A file is a series of blocks, each ended by a line feed:

    "TIDS"                        4 bytes
    size, crc32                   of all that follows, the line feed aside
    documents, ids, block         how many parts of documents and ids it holds, and its number in the file
    index size, index             document ids, ids per part, and kinds of part, deflated
    ids                           as ``id_coder`` writes them

All numbers are little-endian and take 4 bytes, document ids 8. A document that does not fit goes on in the next block.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.id_coder import decode_ids, encode_ids
from starload.llm.pieces import load_tokenizer, token_ids
from starload.llm.tables import read, remove_folder, settle
from starload.llm.words import small_batches
from starload.session import run_dir

BLOCK_IDS = 1 << 20
#: Text per file; the file takes about a third of that.
FILE_TEXT_BYTES = 64 << 20
MARK = b"TIDS"
#: Kinds of part: whether a document begins in it, ends in it, and has an id.
BEGINS, ENDS, NAMED = 1, 2, 4


def write_block(docs: list[tuple[int | None, int, int]], ids: np.ndarray, number: int) -> bytes:
    """A block of the documents' parts, given as (document id, ids, kind), and of all their ids."""
    names = np.array([doc or 0 for doc, _, _ in docs], "<i8")
    index = zlib.compress(names.tobytes() + np.array([n for _, n, _ in docs], "<u4").tobytes() + bytes(kind for _, _, kind in docs))
    body = struct.pack("<IIII", len(docs), len(ids), number, len(index)) + index + encode_ids(ids)
    return MARK + struct.pack("<II", len(body), zlib.crc32(body)) + body


def read_blocks(data: bytes) -> Iterator[tuple[int, list[tuple[int | None, int, int]], np.ndarray]]:
    """(number, parts, ids) of each sound block; damaged ones are passed over."""
    at = data.find(MARK)
    while at >= 0:
        size, crc = struct.unpack_from("<II", data, at + 4) if at + 12 <= len(data) else (0, 1)
        body = data[at + 12 : at + 12 + size]
        if zlib.crc32(body) != crc or len(body) != size:
            at = data.find(MARK, at + 1)
            continue
        count, total, number, index_size = struct.unpack_from("<IIII", body)
        index = zlib.decompress(body[16 : 16 + index_size])
        kinds = index[12 * count :]
        names = np.frombuffer(index, "<i8", count).tolist()
        sizes = np.frombuffer(index, "<u4", count, 8 * count).tolist()
        parts = [(name if kind & NAMED else None, n, kind) for name, n, kind in zip(names, sizes, kinds, strict=True)]
        yield number, parts, decode_ids(body[16 + index_size :], total)
        at = data.find(MARK, at + 12 + size)


def _write(vocabulary, end_id: int, block_ids: int):
    """A row for each block of a task's documents (id, text), which come in the order of the file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(vocabulary.value)
        parts, held, size, number = [], [], 0, 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([write_block(parts, np.concatenate(held), number)], pa.binary())], ["block"])

        for batch in small_batches(batches, 2000):
            ids, bounds = token_ids(batch.column(1), str(hash(vocabulary.value)), tokenizer)
            for i, doc in enumerate(batch.column(0).to_pylist()):
                rest, kind = np.append(ids[bounds[i] : bounds[i + 1]], np.uint32(end_id)), BEGINS | (0 if doc is None else NAMED)
                while len(rest):
                    now, rest = rest[: block_ids - size], rest[block_ids - size :]
                    parts.append((doc, len(now), kind | (0 if len(rest) else ENDS)))
                    held.append(now)
                    size += len(now)
                    kind &= ~BEGINS
                    if size == block_ids:
                        yield block()
                        parts, held, size, number = [], [], 0, number + 1
        if parts:
            yield block()

    return run


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", block_ids: int = BLOCK_IDS, file_bytes: int = FILE_TEXT_BYTES) -> None:
    """Encodes every whole text and writes its ids and ``end_id`` to new files under ``path``.

    Documents are in ascending order of their ids, which are whole numbers, over the files in the order of their
    names; those without an id come first. Null and empty texts have only the end id; each repeated row is written. An
    empty table gives no blocks. ``tokenizer_file`` is a JSON file of the tokenizers library on the driver's machine.
    """
    with open(tokenizer_file, "rb") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    order = ["id", F.xxhash64("text")]  # so that rows without an id, or of one, can be shared out
    placed = docs.repartitionByRange(1 + size // file_bytes, *order).sortWithinPartitions(*order)
    blocks = placed.mapInArrow(_write(vocabulary, end_id, block_ids), "block binary")
    blocks.select(F.col("block").cast("string")).write.option("lineSep", "\n").text(path)


def documents_of(data: bytes) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(document id, position of its first id in the file, ids) of each document that is whole in a file's sound blocks."""
    at, following, begun = 0, 0, None
    for number, parts, ids in read_blocks(data):
        if number != following:
            begun = None
        following, here = number + 1, 0
        for doc, size, kind in parts:
            now = ids[here : here + size]
            here += size
            if kind & BEGINS:
                begun = (at + here - size, [])
            if begun:
                begun[1].append(now)
                if kind & ENDS:
                    yield doc, begun[0], np.concatenate(begun[1])
        at += len(ids)


def _read(with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
        names = ["file", "id", "at", "n_tokens", "ids_crc32", "ids"]

        def rows(held: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)

        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                held, size = [], 0
                for doc, at, ids in documents_of(content.as_py()):
                    held.append((path.as_py(), doc, at, len(ids), zlib.crc32(ids.astype("<u4", copy=False)), ids.astype(np.int32) if with_ids else None))
                    size += len(ids)
                    if size > BLOCK_IDS or len(held) == 10_000:
                        yield rows(held)
                        held, size = [], 0
                if held:
                    yield rows(held)

    return run


def read_token_files(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """``file, id, at, n_tokens, ids_crc32, ids`` of each document in the files under ``path``.

    ``at`` counts the ids before it in its file, ``ids_crc32`` is that of all its ids as unsigned 32-bit numbers, and
    ``ids`` is null unless asked for. Documents that a damaged block holds, or a part of them, are left out. Each file
    is read whole by one task.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read(ids), "file string, id long, at long, n_tokens long, ids_crc32 long, ids array<int>")


def token_positions(documents: DataFrame) -> DataFrame:
    """Documents of ``read_token_files`` with ``start``, the ids before each in all files, instead of ``file`` and ``at``."""
    files = documents.groupBy("file").agg(F.sum("n_tokens").alias("size"))  # a row per file: small enough for one task
    in_order = Window.orderBy(F.regexp_extract("file", r"part-(\d+)", 1).cast("long"), "file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file", F.coalesce(F.sum("size").over(in_order), F.lit(0)).alias("before"))
    return documents.join(before, "file").withColumn("start", F.col("before") + F.col("at")).drop("file", "at", "before")


def document_token_files(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents as token ids, reads the files back and returns where each is and a checksum of its ids.

    ``tokenizers`` is the folder of the tokenizer's file, by default that of the environment variable TOKENIZER_DIR.
    """
    path = run_dir(spark, "tokens")
    write_token_files(read(spark, sf_dir, "documents"), path, f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=2)
    found = settle(read_token_files(spark, path, ids=False))
    remove_folder(spark, path)
    return token_positions(found).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")
