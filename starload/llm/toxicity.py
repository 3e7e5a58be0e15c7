"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the model has a short vector for each; the product of two terms' vectors is
the weight of seeing both. So it learns pairs, such as an insult together with the mention of a group, that
a sum of single weights misses.

Training takes a bounded sample of labelled documents. Scoring covers every whole text and is map-only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.tables import broadcast_if_small, read
from starload.llm.words import hashed_words, small_batches

TRAINING_ROWS = 20_000
TERM_BITS = 22
STEM_BYTES = (4, 5, 6)
FEWEST_DOCS = 4
#: Squared standard deviations by which the labels of a term's documents must differ from the average.
LEAST_SURPRISE = 16.0
MOST_TERMS = 20_000
#: Of the terms that say nothing alone, so many of the most frequent are tried in pairs; as these are many, chance
#: explains larger deviations.
PAIRED_TERMS = 1_000
LEAST_PAIR_SURPRISE = 64.0
FACTORS = 8
EPOCHS = 12


def _terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct hashed terms of each text: its words, and their beginnings, which inflected forms share."""
    kinds = []
    for first_bytes in (None, *STEM_BYTES):
        hashes, bounds = hashed_words(texts, lower=True, plain=True, first_bytes=first_bytes)
        kinds.append((hashes >> np.uint64(64 - TERM_BITS)).astype(np.int32))
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        yield np.unique(np.concatenate([kind[begin:end] for kind in kinds]))


@dataclass
class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of terms of their vectors' products)."""

    terms: np.ndarray  # sorted hashed terms that the model knows
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def known(self, terms: np.ndarray) -> np.ndarray:
        """Positions of those terms that the model knows."""
        if not len(self.terms):
            return np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return at[self.terms[at] == terms]

    def score(self, terms: np.ndarray) -> float:
        at = self.known(terms)
        v = self.vectors[at]
        pairs = 0.5 * float((v.sum(0) ** 2).sum() - (v**2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + float(self.weights[at].sum()) + pairs, -30, 30))))


def _telling_in_pairs(documents: list[np.ndarray], labels: np.ndarray, terms: np.ndarray, share: float) -> np.ndarray:
    """Those of the sorted terms that occur together with another one in documents whose labels differ from the average."""
    both, toxic = np.zeros((2, len(terms), len(terms)), np.float32)
    for begin in range(0, len(documents), 1000):
        part = documents[begin : begin + 1000]
        held = np.stack([np.isin(terms, d, assume_unique=True) for d in part]).astype(np.float32)
        both += held.T @ held
        toxic += held.T @ (held * labels[begin : begin + 1000, None].astype(np.float32))
    surprise = (toxic - share * both) ** 2 / (share * (1 - share) * np.maximum(both, 1))
    surprise[both < FEWEST_DOCS] = 0
    np.fill_diagonal(surprise, 0)
    return terms[surprise.max(1, initial=0) >= LEAST_PAIR_SURPRISE]


def fit(documents: list[np.ndarray], labels: np.ndarray, factors: int = FACTORS, epochs: int = EPOCHS, rate: float = 0.1, decay: float = 1e-4) -> FactorizationMachine:
    """Trains on each document's distinct terms and its label 0 or 1, by stochastic gradients (AdaGrad).

    Known terms are those of at least ``FEWEST_DOCS`` documents whose labels differ from the average by more than
    chance explains, ``MOST_TERMS`` at most, and frequent terms of which that is true only in pairs. The order of steps
    is fixed.
    """
    share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3))
    count, toxic = np.zeros(1 << TERM_BITS), np.zeros(1 << TERM_BITS)
    for terms, label in zip(documents, labels, strict=True):
        count[terms] += 1
        toxic[terms] += label
    terms = np.flatnonzero(count >= FEWEST_DOCS)
    count, toxic = count[terms], toxic[terms]
    surprise = (toxic - share * count) ** 2 / (share * (1 - share) * count)
    kept = np.sort(np.argsort(-surprise, kind="stable")[:MOST_TERMS])
    kept = kept[surprise[kept] >= LEAST_SURPRISE]
    silent = np.setdiff1d(np.arange(len(terms)), kept)
    frequent = np.sort(silent[np.argsort(-count[silent], kind="stable")[:PAIRED_TERMS]])
    paired = _telling_in_pairs(documents, labels, terms[frequent], share) if len(frequent) else terms[:0]
    known_terms = np.union1d(terms[kept], paired)

    draw = np.random.default_rng(7)
    model = FactorizationMachine(known_terms, float(np.log(share / (1 - share))), np.zeros(len(known_terms)), draw.normal(0, 0.01, (len(known_terms), factors)))
    known = [model.known(d) for d in documents]
    bias_square, weight_square, vector_square = 1e-3, np.full(len(known_terms), 1e-3), np.full((len(known_terms), factors), 1e-3)
    for _ in range(epochs):
        for i in draw.permutation(len(documents)):
            at = known[i]
            v = model.vectors[at]
            total = v.sum(0)
            value = model.bias + model.weights[at].sum() + 0.5 * ((total**2).sum() - (v**2).sum())
            slope = 1 / (1 + np.exp(-np.clip(value, -30, 30))) - labels[i]
            if abs(slope) < 1e-3:
                continue
            bias_square += slope**2
            model.bias -= rate * slope / bias_square**0.5
            step = slope + decay * model.weights[at]
            weight_square[at] += step**2
            model.weights[at] -= rate * step / weight_square[at] ** 0.5
            step = slope * (total - v) + decay * v
            vector_square[at] += step**2
            model.vectors[at] -= 0.2 * rate * step / vector_square[at] ** 0.5
    return model


def _collect_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        terms = [t.tobytes() for t in _terms(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.binary())], ["label", "terms"])


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> FactorizationMachine:
    """A model fitted to at most ``rows`` labelled documents, those whose hashed ids are smallest.

    Labels other than 0 and 1 and null ids are left out. Without any usable label every score is near 0.
    """
    drawn = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col), F.col(label_col).cast("int").alias("label"))
    drawn = drawn.dropDuplicates([id_col]).orderBy(F.xxhash64(id_col), id_col).limit(rows)
    texts = documents.select(id_col, F.col(text_col).cast("string").alias("text")).join(broadcast_if_small(drawn), id_col).select("label", "text")
    sample = texts.mapInArrow(_collect_terms, "label int, terms binary").toArrow()
    return fit([np.frombuffer(t.as_buffer(), np.int32) for t in sample.column("terms")], sample.column("label").to_numpy())


def score_toxicity(documents: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher: toxic likelier) for each row; a text without words gets the base rate."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = pa.array([shared.value.score(t) for t in _terms(batch.column(1))], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], [id_col, "score"])

    rows = documents.select(id_col, F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(score, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double")


def without_toxic(documents: DataFrame, model: FactorizationMachine, threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    toxic = score_toxicity(documents, model).where(F.col("score") >= threshold).select("doc_id").distinct()
    return documents.join(broadcast_if_small(toxic), "doc_id", "left_anti")


def held_out(id_col: str = "doc_id"):
    """True for the fifth of ids whose labels are kept for testing."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def toxicity_model(documents: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """The model that queries and the pipeline use; it never sees held-out labels."""
    return train(documents, labels.where(~held_out()))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out from training."""
    documents = read(spark, sf_dir, "documents")
    scored = score_toxicity(documents, toxicity_model(documents, read(spark, sf_dir, "labels")))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
