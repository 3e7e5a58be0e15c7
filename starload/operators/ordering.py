"""Positions in an ordered, paged sequence without funnelling it through one task.

A listing is read in page order and then in-page order, and a slot's rank is
one plus the number of items before it. A window over a whole run date would
put every page of that date in one task; instead the pages are cut into
blocks of consecutive page numbers, the per-block item totals (a table that is
smaller by the block size) get a running sum, and each page adds its offset
inside its block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Pages per block: the largest window partition holds this many pages.
PAGES_PER_BLOCK = 1024


def exclusive_offsets(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    size_col: str,
    out_col: str,
    block: int = PAGES_PER_BLOCK,
) -> DataFrame:
    """Add out_col: the sum of size_col over the rows of the same group with a smaller order_col.

    order_col must be an integer that is unique within a group.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(block)))
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("bigint")
    totals = blocked.groupBy(*group_cols, "_block").agg(F.sum(size).alias("_block_total"))
    before_block = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = totals.select(
        *group_cols,
        "_block",
        F.coalesce(F.sum("_block_total").over(before_block), F.lit(0)).alias("_block_offset"),
    )
    within = Window.partitionBy(*group_cols, "_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local_offset", F.coalesce(F.sum(size).over(within), F.lit(0)))
    return (
        local.join(block_offsets, [*group_cols, "_block"])
        .withColumn(out_col, F.col("_block_offset") + F.col("_local_offset"))
        .drop("_block", "_block_offset", "_local_offset")
    )
