"""Block and allow rules on hosts and paths, matched to URLs by a sorted sweep.

A rule such as ``example.net/en/`` covers a host, its subdomains and the paths below one. Written from the
top-level domain down (``net.example.``), the hosts that a rule covers are one interval of the sorted hosts,
and two such intervals are nested or apart. So URLs and rules are sorted together, and a sweep keeps a stack
of the rules whose interval is open: no URL is compared with a rule that does not cover its host.

The sorted keys are cut into slices of about equal size, and a rule goes to each slice that its interval
touches. A host with a large share of all pages is cut by its paths, and one repeated URL by a salt.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starload.llm.tables import ascii_lower, read

#: (verdict, host, path)
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

LAST = "\U0010ffff"  # sorts after every character of a host
SAMPLED_PER_SLICE = 20


class PathRules:
    """The rules of one host, added in path order; finds the longest path that a URL's path starts with."""

    def __init__(self, key: str):
        self.key = key
        self.paths: list[str] = []
        self.above: list[int] = []
        self.rules: list[tuple[str, str]] = []

    def add(self, path: str, rule: str, verdict: str) -> None:
        if self.paths and self.paths[-1] == path:
            if verdict == "block":
                self.rules[-1] = (rule, verdict)
            return
        self.above.append(self._nearest(len(self.paths) - 1, path))
        self.paths.append(path)
        self.rules.append((rule, verdict))

    def _nearest(self, at: int, path: str) -> int:
        while at >= 0 and not path.startswith(self.paths[at]):
            at = self.above[at]
        return at

    def match(self, path: str) -> tuple[str, str] | None:
        at = self._nearest(bisect_right(self.paths, path) - 1, path)
        return self.rules[at] if at >= 0 else None


def _place(bounds: list[str]):
    """Gives each URL its slice, and each rule a row for every slice that its interval touches."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            took, slices = [], []
            for i, (key, order, rule) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("key", "order", "rule")), strict=True)):
                first = bisect_right(bounds, key if rule is not None else order)
                last = bisect_right(bounds, key + LAST) if rule is not None else first
                took.extend([i] * (last - first + 1))
                slices.extend(range(first, last + 1))
            rows = batch.take(pa.array(took, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), *rows.columns], ["slice", *batch.schema.names])

    return place


def _sweep(default: str, schema: pa.Schema):
    """Walks each slice in order with the stack of open rules."""

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, open_rules = None, []
        for batch in batches:
            out = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("slice", "key", "path", "rule", "verdict", "id", "host")), strict=True):
                cut, key, path, rule, verdict, page, host = row
                if cut != here:
                    here, open_rules = cut, []
                while open_rules and not key.startswith(open_rules[-1].key):
                    open_rules.pop()
                if rule is not None:
                    if not open_rules or open_rules[-1].key != key:
                        open_rules.append(PathRules(key))
                    open_rules[-1].add(path, rule, verdict)
                    continue
                found = [m for rules in reversed(open_rules) if (m := rules.match(path))]
                best = max(found, key=lambda m: len(m[0]), default=(None, default))
                out.append((page, host, path, *best))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * 5, schema.types, strict=True)], schema.names)

    return sweep


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """The rule and verdict for each page's URL: columns ``id_col, host, path, rule, verdict``.

    ``rules`` has the string columns verdict, host and path. The longest matching rule wins, of equally long
    ones that with the longer host, and of two verdicts for one rule ``block``. Pages without a matching rule
    get ``default`` and a null rule. A null URL, or one without ``://``, has an empty host and path, which no
    rule covers. Repeated rows and null ids give one row each; empty tables an empty result. Other columns of
    ``pages`` are not read.
    """
    spark = pages.sparkSession
    ids = pages.schema[id_col].dataType
    reversed_host = F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))
    urls = (
        pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col).cast("string"), F.lit("")).alias("url"))
        .select("id", F.regexp_extract("url", "://([^/?#]*)", 1).alias("host"), F.regexp_extract("url", "://[^/?#]*([^?#]*)", 1).alias("path"))
        .withColumn("host", ascii_lower("host"))
        .withColumn("key", reversed_host)
        .withColumn("order", F.concat_ws("\0", "key", "path", F.hex(F.xxhash64("id"))))
        .select("id", "host", "path", "key", "order", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    )
    covered = rules.where("host is not null and path is not null and verdict is not null").select(
        F.lit(None).cast(ids).alias("id"), ascii_lower("host").alias("host"), "path", "verdict", F.concat("host", "path").alias("rule")
    )
    covered = covered.withColumn("key", reversed_host).withColumn("order", F.col("key")).select(urls.columns)

    # Where the slices begin: an even sample of the keys. It decides the layout only, not any verdict.
    slices = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sample = urls.select(F.substring("order", 1, 200).alias("order"), F.xxhash64("order").alias("draw")).orderBy("draw").limit(slices * SAMPLED_PER_SLICE)
    keys = sorted(row["order"] for row in sample.collect())
    bounds = sorted(set(keys[SAMPLED_PER_SLICE::SAMPLED_PER_SLICE]))

    rows = urls.unionByName(covered)
    placed = rows.mapInArrow(_place(bounds), "slice int, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema))
    swept = placed.repartition("slice").sortWithinPartitions("slice", "key", F.col("rule").isNull(), "path")
    out = f"`{id_col}` {ids.simpleString()}, host string, path string, rule string, verdict string"
    schema = pa.schema([(id_col, to_arrow_type(ids)), *((c, pa.string()) for c in ("host", "path", "rule", "verdict"))])
    return swept.mapInArrow(_sweep(default, schema), out)


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's URL judged by the standing block and allow rules."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(read(spark, sf_dir, "pages"), rules)
