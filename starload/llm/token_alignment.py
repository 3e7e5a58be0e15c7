"""Aligns the tokens of two tokenizers: which ids of one stand where which ids of the other stand.

Both tokenizers cut the same bytes. Places where tokens of both end divide a text into groups, and tokens whose bytes
overlap are linked. Most links are between ids that stand for the same bytes. A map from each id of the first
tokenizer to that id of the second is made once, so these links are counted in an array as long as the vocabulary.
Only pairs of other ids are shuffled to be counted.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.pieces import Pieces, encoder, load_tokenizer, spread
from starload.llm.tables import read, settle
from starload.llm.words import small_batches

#: Pairs that a task counts before it hands them on, and pairs whose counts are looked up in one pass over the texts.
HELD_PAIRS = 2_000_000
LOOKED_UP_PAIRS = 4_000_000
SCORES = "row long, id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others for the characters from U+0100 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def load_piece_model(content: bytes):
    """A sentencepiece model from the content of its file."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=content)


def piece_bytes(model, number: int) -> bytes:
    """What a sentencepiece id stands for; unknown and control ids stand for nothing."""
    piece = model.id_to_piece(number)
    if model.is_byte(number):
        return bytes([int(piece[1:-1], 16)])
    return b"" if model.is_control(number) or model.is_unknown(number) else piece.replace("▁", " ").encode()


@dataclass
class Vocabularies:
    """Two tokenizers and what their ids stand for."""

    names: tuple[str, str]
    encoders: tuple
    tokens: tuple[pa.Array, pa.Array]
    sizes: tuple[np.ndarray, np.ndarray]
    same: np.ndarray  # for each id of A, the id of B with the same bytes, or -1


@functools.lru_cache(maxsize=2)
def load_vocabularies(a: bytes, b: bytes) -> Vocabularies:
    """Loads a byte-level tokenizer (JSON) and a sentencepiece model."""
    first, second = load_tokenizer(a, True), load_piece_model(b)
    value = byte_values()
    special = set(first.get_added_tokens_decoder())
    entries = [first.id_to_token(i) or "" for i in range(first.get_vocab_size())]
    bytes_a = [t.encode() if i in special else bytes(value[c] for c in t) for i, t in enumerate(entries)]
    bytes_b = [piece_bytes(second, i) for i in range(second.get_piece_size())]
    known = {t: i for i, t in reversed(list(enumerate(bytes_b))) if t and not second.is_byte(i)}
    sizes = tuple(np.array([len(t) for t in tokens], np.int64) for tokens in (bytes_a, bytes_b))
    tokens = (pa.array(bytes_a, pa.large_binary()), pa.array(bytes_b, pa.large_binary()))
    # The model puts a space before each text. A control character after it keeps it apart; both tokens are cut off.
    encode_b = lambda texts: [ids[2:] for ids in second.encode([f"\x01{t}" for t in texts], num_threads=1)]
    return Vocabularies((f"a{hash(a)}", f"b{hash(b)}"), (encoder(first), encode_b), tokens, sizes, np.array([known.get(t, -1) for t in bytes_a], np.int64))


class Alignment:
    """The alignment of each distinct piece of some texts, which begin with a space; sums over pieces give that of a text."""

    def __init__(self, texts: pa.Array, vocabularies: Vocabularies):
        self.pieces = Pieces(texts)
        count = len(self.pieces.distinct)
        ids, bounds = zip(*(self.pieces.ids(n, e) for n, e in zip(vocabularies.names, vocabularies.encoders, strict=True)), strict=True)
        owner = [np.repeat(np.arange(count), np.diff(b)) for b in bounds]
        # Pieces that a tokenizer changes have no tokens, nor have the texts that hold one.
        plain = pa.array(self.pieces.distinct, pa.large_string()).cast(pa.large_binary())
        self.changed = np.zeros(count, bool)
        for tokens, i, b in zip(vocabularies.tokens, ids, bounds, strict=True):
            joined = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(b), tokens.take(pa.array(i))), pa.scalar(b"", pa.large_binary()))
            self.changed |= pc.not_equal(joined, plain).to_numpy(zero_copy_only=False)
        kept = [~self.changed[o] for o in owner]
        self.a, self.b = (i[k].astype(np.int64) for i, k in zip(ids, kept, strict=True))
        self.owner_a, self.owner_b = (o[k] for o, k in zip(owner, kept, strict=True))
        size_a, size_b = vocabularies.sizes[0][self.a], vocabularies.sizes[1][self.b]
        end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
        # Where both tokenizers end a token, a group ends.
        self.last_a, self.last_b = np.isin(end_a, end_b, assume_unique=True), np.isin(end_b, end_a, assume_unique=True)
        first = np.searchsorted(end_b, end_a - size_a, "right")
        partners = np.searchsorted(end_b - size_b, end_a, "left") - first
        self.link_a, self.link_b = np.repeat(self.a, partners), self.b[spread(first, partners)]
        self.links = np.bincount(self.owner_a, partners, count).astype(np.int64)  # of each piece
        self.link_owner = np.repeat(self.owner_a, partners)
        self.whole = self.pieces.per_text(self.changed.astype(np.int64)) == 0

    def per_text(self, owner: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        """The sum of whole numbers of tokens or links over each text, 0 for texts without tokens."""
        total = np.zeros(len(self.changed), np.int64)
        np.add.at(total, owner, 1 if values is None else values)
        return np.where(self.whole, self.pieces.per_text(total), 0)

    def groups(self) -> pa.Array:
        """The groups of each text: ids of A, a bar and ids of B, groups separated by semicolons."""
        text = pa.large_string()
        sides = []
        for ids, last in ((self.a, self.last_a), (self.b, self.last_b)):
            ends = np.concatenate([[0], np.flatnonzero(last) + 1])
            sides.append(pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends), pa.array(ids).cast(text)), pa.scalar(",", text)))
        groups = pc.binary_join_element_wise(*sides, pa.scalar("|", text))
        ends = np.searchsorted(self.owner_a[self.last_a], np.arange(len(self.changed) + 1))
        pieces = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends), groups), pa.scalar(";", text))
        joined = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(self.pieces.bounds), pieces.take(pa.array(self.pieces.index))), pa.scalar(";", text))
        return pc.if_else(pa.array(self.whole), joined, "")

    def pairs_per_text(self) -> tuple[np.ndarray, np.ndarray]:
        """(pairs, texts): each distinct linked pair, coded as A * 2**32 + B, and how many of the texts hold it."""
        pairs, which = np.unique(self.link_a << 32 | self.link_b, return_inverse=True)
        count = len(self.changed)
        owner = np.repeat(np.arange(len(self.whole)), np.diff(self.pieces.bounds))
        held = np.unique((owner * count + self.pieces.index)[self.whole[owner]])  # distinct pieces of each text
        text, piece = held // max(1, count), held % max(1, count)
        begin = np.cumsum(self.links) - self.links
        links = which[spread(begin[piece], self.links[piece])]
        found = np.unique(np.repeat(text, self.links[piece]) * len(pairs) + links) % max(1, len(pairs))
        docs = np.bincount(found, minlength=len(pairs))
        return pairs[docs > 0], docs[docs > 0]


def _count_pairs(files):
    """Rows (pair, own, docs): the documents of a task that hold each pair, ``own`` for ids that stand for the same bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = load_vocabularies(*files.value)
        own = np.zeros(len(vocabularies.same), np.int64)
        held, size = [], 0

        def rows(pairs: np.ndarray, docs: np.ndarray, same: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(np.full(len(pairs), same)), pa.array(docs)], ["pair", "own", "docs"])

        def others() -> pa.RecordBatch:
            pairs, which = np.unique(np.concatenate([np.empty(0, np.int64), *(p for p, _ in held)]), return_inverse=True)
            docs = np.zeros(len(pairs), np.int64)
            np.add.at(docs, which, np.concatenate([np.empty(0, np.int64), *(d for _, d in held)]))
            return rows(pairs, docs, False)

        for batch in small_batches(batches, 1000):
            pairs, docs = Alignment(batch.column(0), vocabularies).pairs_per_text()
            same = vocabularies.same[pairs >> 32] == pairs & 0xFFFFFFFF
            own[pairs[same] >> 32] += docs[same]
            held.append((pairs[~same], docs[~same]))
            size += len(held[-1][0])
            if size > HELD_PAIRS:
                yield others()
                held, size = [], 0
        yield others()
        seen = np.flatnonzero(own)
        yield rows(seen, own[seen], True)

    return run


def _score(files, known):
    """The alignment of each text (row, id, text), with sums over those links whose counts are ``known``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = load_vocabularies(*files.value)
        own, best, pairs, docs = known.value
        for batch in small_batches(batches, 1000):
            found = Alignment(batch.column(2), vocabularies)
            links = found.link_a << 32 | found.link_b
            at = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1)
            counts = np.where(pairs[at] == links, docs[at], 0)
            counts = np.where(vocabularies.same[found.link_a] == found.link_b, own[found.link_a], counts)
            columns = [
                found.per_text(found.owner_a), found.per_text(found.owner_b), found.per_text(found.owner_a[found.last_a]), found.per_text(found.link_owner),
                found.per_text(found.link_owner, (counts > 0) & (counts == best[found.link_a])), found.per_text(found.link_owner, counts),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, columns), found.groups().cast(pa.string())], [c.split()[0] for c in SCORES.split(", ")])

    return run


@dataclass
class TokenPairs:
    """``pairs``: ``a, b, docs, own``, how many documents link two ids, and whether both stand for the same bytes."""

    files: object
    pairs: DataFrame


def _spaced(text_col: str) -> Column:
    """The text with a space before it, null if it is empty."""
    return F.when(F.col(text_col).cast("string") != "", F.concat(F.lit(" "), F.col(text_col).cast("string"))).alias("text")


def count_token_pairs(documents: DataFrame, tokenizer_file: str, piece_file: str, text_col: str = "text") -> TokenPairs:
    """Counts, for each id of a byte-level tokenizer and of a sentencepiece model, the documents that link them.

    Each text is encoded with a space before it and without special tokens, whose names count as plain text. Texts that a
    tokenizer changes (so that its tokens do not add up to them) have no tokens, nor have null and empty ones. Repeated
    rows count each. The files are read on the driver's machine.
    """
    content = []
    for path in (tokenizer_file, piece_file):
        with open(path, "rb") as file:
            content.append(file.read())
    files = documents.sparkSession.sparkContext.broadcast(tuple(content))
    counted = documents.select(_spaced(text_col)).mapInArrow(_count_pairs(files), "pair long, own boolean, docs long")
    counted = settle(counted.groupBy("own", "pair").agg(F.sum("docs").alias("docs")))
    a = F.when(F.col("own"), F.col("pair")).otherwise(F.shiftright("pair", 32))
    same = load_vocabularies(*content).same
    own = documents.sparkSession.createDataFrame(pa.table({"pair": np.arange(len(same)), "b": same}))
    b = F.when(F.col("own"), F.col("b")).otherwise(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    own = F.broadcast(own.withColumn("own", F.lit(True)))  # as long as the vocabulary
    return TokenPairs(files, counted.join(own, ["own", "pair"], "left").select(a.alias("a"), b.alias("b"), "docs", "own"))


def align_tokens(documents: DataFrame, counted: TokenPairs, id_col: str = "doc_id", text_col: str = "text", at_once: int = LOOKED_UP_PAIRS) -> DataFrame:
    """One row per document: ``id_col, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``.

    ``groups`` lists the groups as ids of both tokenizers, ``1,2|3;4|5,6``. ``n_best`` counts the links whose pair is the
    most common one of its A id, ties included, and ``count_sum`` adds up the documents that hold each link's pair.
    Texts without tokens have zeros and no groups. Ids are whole numbers or null.
    """
    spark = documents.sparkSession
    docs = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), _spaced(text_col))
    best = counted.pairs.groupBy("a").agg(F.max("docs").alias("best"), F.max(F.when(F.col("own"), F.col("docs"))).alias("own")).toArrow()
    size = 1 + (pc.max(best["a"]).as_py() or 0)
    vectors = []
    for name in ("own", "best"):  # as long as the vocabulary
        vectors.append(np.zeros(max(size, len(load_vocabularies(*counted.files.value).same)), np.int64))
        vectors[-1][best["a"].to_numpy()] = pc.fill_null(best[name], 0).to_numpy()
    others = settle(counted.pairs.where("not own").select((F.shiftleft("a", 32) + F.col("b")).alias("pair"), "docs"))
    # The counts are looked up in as many passes as keep each within a fixed size, usually one.
    passes = 1 + others.count() // at_once
    scored = None
    for k in range(passes):
        part = others.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == k).orderBy("pair").toArrow()
        pairs, found = (np.append(part[c].to_numpy(), -1).astype(np.int64) for c in ("pair", "docs"))
        order = np.argsort(pairs)
        own = vectors[0] if k == 0 else np.zeros_like(vectors[0])
        known = spark.sparkContext.broadcast((own, vectors[1], pairs[order], found[order]))
        now = docs.mapInArrow(_score(counted.files, known), SCORES)
        scored = now if scored is None else scored.unionByName(now)
    if passes > 1:
        same = [F.first(c).alias(c) for c in ("id", "n_a", "n_b", "n_groups", "n_links", "groups")]
        scored = scored.groupBy("row").agg(*same, F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return scored.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def document_token_alignment(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in every document, with a digest of the groups.

    ``tokenizers`` is the folder of their files, by default that of the environment variable TOKENIZER_DIR.
    """
    folder, documents = tokenizers or os.environ["TOKENIZER_DIR"], read(spark, sf_dir, "documents")
    counted = count_token_pairs(documents, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return align_tokens(documents, counted).withColumn("groups_sha256", digest).drop("groups")
