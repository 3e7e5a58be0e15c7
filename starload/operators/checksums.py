"""Checksums of row groups that do not depend on the order of rows and can be added up.

A group's checksum is its number of rows and the sum of their 64-bit hashes. Equal groups have equal checksums, so a
comparison of two tables can leave them out and join the rows of the others only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checksums(rows: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """``by, rows, hashes`` for each group; checksums of parts of a table can be summed."""
    return rows.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("hashes"))


def differing_groups(left: DataFrame, right: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """The values of ``by`` whose rows differ between two tables; a group that one of them lacks differs."""
    both = checksums(left, by, columns).unionByName(checksums(right, by, columns))
    seen = both.groupBy(by).agg(F.count(F.lit(1)).alias("sides"), F.count_distinct("rows", "hashes").alias("sums"))
    return seen.where("sides = 1 or sums = 2").select(by)
