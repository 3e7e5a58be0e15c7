"""Key-based table operators: first row per key, whole-row distinct, key
violations, match markers and the insert-only delta.

All of them are aggregations or equi-joins. Per-key choices use ``min_by``
rather than a window partitioned by the key, so a key that holds a large
share of the rows is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: Column | str, values: list[str]) -> DataFrame:
    """One row per key: the values of the row with the smallest order (ties: smallest values)."""
    order_col = F.col(order) if isinstance(order, str) else order
    picked = F.min_by(F.struct(*values), F.struct(order_col.alias("_o"), *[F.col(v) for v in values]))
    return df.groupBy(*keys).agg(picked.alias("_first")).select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition comparing keys null-safely, so a null key matches a stored null key."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def distinct_keys(stored: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct key tuples of a table, reading only the key columns."""
    return stored.select(*keys).distinct()


def new_rows(batch: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of batch whose key does not occur in stored; a batch row with a null key counts as new.

    Only the key columns of stored are read, and shuffled at most once. Stored
    keys repeated any number of times filter the same way as a single copy.
    """
    return batch.join(stored.select(*keys), keys, "left_anti").select(*batch.columns)


def match_marker(batch: DataFrame, stored: DataFrame, keys: list[str], out: str = "match") -> DataFrame:
    """batch plus a column 'both' when its key is stored and 'left_only' when not.

    A null key is never stored. Stored keys are shuffled once: made distinct and joined on the same columns.
    """
    existing = distinct_keys(stored, keys).withColumn("_hit", F.lit(True))
    marked = batch.join(existing, keys, "left").withColumn(out, F.when(F.col("_hit"), F.lit("both")).otherwise(F.lit("left_only")))
    return marked.select(*batch.columns, out)


def row_counts(df: DataFrame, cols: list[str], group: list[str] | None = None, copies: str | None = None) -> DataFrame:
    """Distinct whole rows (nulls equal to nulls) with their number of copies.

    copies names a column that says how many rows each row of df stands for.
    """
    by = [*(group or []), *cols]
    return df.groupBy(*by).agg((F.sum(copies) if copies else F.count(F.lit(1))).alias("copies"))


def key_variants(
    df: DataFrame, keys: list[str], cols: list[str], group: list[str] | None = None, copies: str | None = None
) -> DataFrame:
    """Per key: variants (distinct whole rows) and rows (all rows), pre-aggregated per distinct row."""
    g = [*(group or [])]
    per_row = row_counts(df, list(dict.fromkeys([*keys, *cols])), g, copies)
    return per_row.groupBy(*g, *keys).agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("copies").alias("rows"),
    )
