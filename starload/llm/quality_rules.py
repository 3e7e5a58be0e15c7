"""Quality rules on documents, and verdicts on whole hosts from how often their documents fail each rule.

A host with few documents says little about itself, so its rates are shrunk towards those of a typical host. The prior
of each rule is a beta distribution fitted to the hosts' rates by their mean and variance. A host is rejected if it
surely fails some rule far more often than a typical host does.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.tables import broadcast_if_small, read, settle
from starload.llm.words import hashed_words, run_hashes, small_batches

WINDOW_WORDS = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: What a document can fail. The first two decide on the document itself; all of them count for its host.
RULES = {
    "few_words": f"n_words < {FEWEST_WORDS}",
    "repeated_words": f"100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words",
    "many_symbols": "10 * n_symbols > n_words",
}
OWN_RULES = ("few_words", "repeated_words")
#: A rejected host fails a rule this many times as often as a typical host, and for at least this share of its documents.
HOST_EXCESS = 3.0
HOST_LEAST_RATE = 0.2
#: Standard deviations by which a host's rate must be above that bar.
HOST_CERTAINTY = 2.0
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: np.ndarray) -> int:
    """Words that lie in a window occurring at least twice."""
    if len(words) <= WINDOW_WORDS:
        return 0
    _, which, times = np.unique(run_hashes(words, WINDOW_WORDS), return_inverse=True, return_counts=True)
    step = np.zeros(len(words) + 1, np.int64)
    begin = np.flatnonzero(times[which] > 1)
    step[begin] += 1
    step[begin + WINDOW_WORDS] -= 1
    return int(np.count_nonzero(np.cumsum(step)))


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def _measure(names: list[str]):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, bounds = hashed_words(batch.column(2))
            rows = []
            for i, text in enumerate(batch.column(2)):
                text = text.as_py() or ""
                words = hashes[bounds[i] : bounds[i + 1]]
                rows.append((len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), _repeated_lines(text), _repeated_words(words)))
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * len(MEASURES))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)

    return measure


def text_measures(documents: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text") -> DataFrame:
    """``id_col``, ``host`` and the measures of each whole text, all whole numbers.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines equal to an
    earlier one, blank lines aside) and ``n_repeat_words`` (words in windows that occur again in the text).
    A null or empty text has zeros.
    """
    rows = documents.select(F.col(id_col), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), F.col(text_col).cast("string").alias("text"))
    schema = f"`{id_col}` {rows.schema[0].dataType.simpleString()}, host string, " + ", ".join(f"{m} long" for m in MEASURES)
    return rows.mapInArrow(_measure([id_col, "host", *MEASURES]), schema)


def host_verdicts(
    judged: DataFrame, rules: Sequence[str] = ("base_failed",), excess: float = HOST_EXCESS, least_rate: float = HOST_LEAST_RATE, certainty: float = HOST_CERTAINTY
) -> DataFrame:
    """Per ``host``: ``n_docs``, the shrunk ``rates`` by rule, the ``failed_rules`` and whether it is ``host_rejected``.

    ``judged`` has a row per document with ``host`` and a boolean column for each of ``rules``, true where it fails. A
    single host is typical by definition, so it is never rejected.
    """
    failures = [F.struct(F.lit(r).alias("rule"), F.count_if(F.col(r)).alias("n_failed")) for r in rules]
    hosts = judged.groupBy("host").agg(F.count("*").alias("n_docs"), F.array(*failures).alias("failures"))
    hosts = settle(hosts.select("host", "n_docs", F.inline("failures")).withColumn("rate", F.col("n_failed") / F.col("n_docs")))
    # Each host counts once, so one large host does not make its own rate the typical one. The variance of the rates
    # beyond what drawing n_docs documents explains is that between hosts.
    fit = hosts.groupBy("rule").agg(F.avg("rate").alias("mean"), F.coalesce(F.var_samp("rate"), F.lit(0.0)).alias("spread"), F.avg(1 / F.col("n_docs")).alias("inverse"))
    noise = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("spread") - noise * F.col("inverse"), noise / 1000)
    fit = fit.select("rule", "mean", F.when(noise > 0, F.greatest(noise / between - 1, F.lit(1.0))).otherwise(F.lit(1.0)).alias("weight"))
    total = F.col("n_docs") + F.col("weight")
    shrunk = hosts.join(F.broadcast(fit), "rule").withColumn("shrunk", (F.col("n_failed") + F.col("mean") * F.col("weight")) / total)
    surely = F.col("shrunk") - certainty * F.sqrt(F.col("shrunk") * (1 - F.col("shrunk")) / (total + 1))
    shrunk = shrunk.withColumn("failed", surely > F.greatest(F.lit(least_rate), excess * F.col("mean")))
    rates = F.map_from_entries(F.array_sort(F.collect_list(F.struct("rule", "shrunk")))).alias("rates")
    failed = F.array_sort(F.collect_list(F.when(F.col("failed"), F.col("rule")))).alias("failed_rules")
    return shrunk.groupBy("host").agg(F.first("n_docs").alias("n_docs"), rates, failed).withColumn("host_rejected", F.size("failed_rules") > 0)


def judge_documents(documents: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text", **limits: float) -> DataFrame:
    """``id_col``, the measures, ``base_failed``, ``kept``, ``host``, and the host's ``rates`` and ``failed_rules``.

    A document fails by itself with fewer than 20 words or more than 30 % of them in repeated windows. Others
    are kept unless their host is rejected; ``limits`` are those of ``host_verdicts``. Documents without a host
    count as one host; repeated rows count each.
    """
    judged = text_measures(documents, id_col, host_col, text_col).withColumns({rule: F.expr(fails) for rule, fails in RULES.items()})
    judged = settle(judged.withColumn("base_failed", reduce(Column.__or__, map(F.col, OWN_RULES))))
    hosts = host_verdicts(judged, tuple(RULES), **limits).drop("n_docs")
    joined = judged.join(broadcast_if_small(hosts), "host")
    return joined.select(id_col, *MEASURES, "base_failed", (~F.col("base_failed") & ~F.col("host_rejected")).alias("kept"), "host", "rates", "failed_rules")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict for every document, its source taken as its host."""
    return judge_documents(read(spark, sf_dir, "documents"))
