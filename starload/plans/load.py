"""Insert-only incremental loads of staged star tables into a warehouse.

A load appends, for each table, exactly the staged rows whose key the
warehouse does not hold yet, dimensions before facts. It is safe to rerun: a
second run over the same input adds nothing, and a rerun after a stop part way
through finishes the load without duplicates.

Each delta is written to the run's own folder before it is appended, so that it
is fixed: recomputing an anti-join after appending to its own right side would
give an empty delta.

Several run dates load in one pass. Because stored rows never change, the rows
day k adds are the staged rows of day k whose key is neither stored at the
start nor staged on an earlier day, so each key is added on its first staged
date. The deltas of all days are computed once and then appended one date at a
time, in date order (tables with nothing new that day are skipped), so a stop
leaves the warehouse as after some day.
"""

from __future__ import annotations

import datetime as dt
import math
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas as S
from starload.operators.keys import first_per_key, new_rows
from starload.plans.quarantine import quarantine_changes, stored_changes
from starload.plans.staging import Staging
from starload.sources.warehouse import Warehouse

ALL_TABLES = list(S.LOAD_ORDER)
# Rows per file written by an append: a day's slice is coalesced to about this many rows per file.
ROWS_PER_FILE = 1_000_000


def materialize(df: DataFrame, path: str, partition: str | None = None) -> DataFrame:
    """Write df as Parquet and read it back, cutting its lineage."""
    writer = df.write.mode("errorifexists")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def in_parallel(tasks: list) -> list:
    """Run independent Spark actions as concurrent jobs from driver threads; re-raise the first failure."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def first_staged(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per table, the staged rows a run in date order would add to an empty warehouse.

    Dimension rows are taken on each key's earliest staged date; facts and
    dates are distinct per date already. Each result keeps the date the row is
    added on as load_date.
    """
    out = {}
    for t in ("movie", "director"):
        schema, keys, _ = S.STAR_TABLES[t]
        values = [c for c in schema.fieldNames() if c not in keys]
        df = staged[t]
        if "snapshot_date" not in df.columns:
            raise ValueError("staged dimension rows need their snapshot_date")
        picked = first_per_key(df, keys, "snapshot_date", ["snapshot_date", *values])
        out[t] = picked.withColumnRenamed("snapshot_date", "load_date")
    out["fact"] = staged["fact"].withColumn("load_date", F.col("snapshot_date"))
    out["date"] = staged["date"].withColumn("load_date", F.col("snapshot_date"))
    return out


def _staged_with_dates(st: Staging) -> dict[str, DataFrame]:
    movie = st.dim_movie.select("snapshot_date", *S.DIM_MOVIE.fieldNames())
    director = st.dim_director.select("snapshot_date", *S.DIM_DIRECTOR.fieldNames())
    return {"movie": movie, "director": director, "fact": st.fact, "date": st.dim_date}


@dataclass
class LoadResult:
    """What a load did: per table and load date, rows staged and rows added."""

    staged: DataFrame  # load_date, table_name, staged
    added: DataFrame  # load_date, table_name, added
    deltas: dict[str, DataFrame]  # fixed rows appended, per table, with load_date
    rejected: DataFrame  # run_date, rejected


def load(
    st: Staging,
    warehouse: Warehouse,
    work_dir: str,
    dates: list | None = None,
    load_id: int | None = None,
) -> LoadResult:
    """Load the staged run dates into the warehouse, insert-only, in date order.

    dates fixes the load order; by default every staged run date, ascending.
    Slots that cannot be loaded enter the warehouse's quarantine once all else
    is stored, and those set aside before that were loaded now are marked as
    resolved. load_id numbers the load there and must grow from load to load;
    by default it is the time in milliseconds.
    Raises ListingIncomplete, before writing anything, when a listing page of a
    run date has no usable response.
    """
    st.check_listing()
    in_parallel([lambda n=n: st.fix(n, materialize(getattr(st, n), f"{work_dir}/{n}")) for n in ("slots", "movies")])
    staged = _staged_with_dates(st)
    warehouse.create_all()
    candidates = first_staged(staged)
    staged_dates = [r.snapshot_date for r in staged["date"].select("snapshot_date").distinct().orderBy("snapshot_date").collect()]

    def fix_delta(t: str):
        stored = warehouse.keys(t)
        if t == "fact":  # facts of other dates cannot match; naming the dates prunes their partitions
            stored = stored.where(F.col("snapshot_date").isin(staged_dates))
        delta = new_rows(candidates[t], stored, S.STAR_TABLES[t][1])
        return materialize(delta, f"{work_dir}/delta/{t}", "load_date")

    deltas = dict(zip(ALL_TABLES, in_parallel([lambda t=t: fix_delta(t) for t in ALL_TABLES])))
    if dates is None:
        dates = staged_dates
    added_counts = materialize(_counts(deltas, "added"), f"{work_dir}/added_counts")
    sizes = {(r.load_date, r.table_name): r.added for r in added_counts.where(F.col("added") > 0).collect()}
    nonempty = set(sizes)

    def append(t: str, d) -> None:
        day = d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))
        files = max(1, math.ceil(sizes[(day, t)] / ROWS_PER_FILE))
        rows = deltas[t].where(F.col("load_date") == F.lit(d).cast("date")).coalesce(files)
        warehouse.append(t, rows)

    for d in dates:
        day = d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))
        dims = [t for t in ALL_TABLES if t != "fact" and (day, t) in nonempty]
        in_parallel([lambda t=t: append(t, d) for t in dims])
        if (day, "fact") in nonempty:
            append("fact", d)
    st.fix("rejected", materialize(st.rejected, f"{work_dir}/rejected"))
    changes = quarantine_changes(st, stored_changes(warehouse, dates), time.time_ns() // 1_000_000 if load_id is None else load_id)
    changes = materialize(changes, f"{work_dir}/quarantine")
    if not changes.isEmpty():
        warehouse.append("quarantine", changes)
    staged_counts = _counts(
        {t: df.withColumn("load_date", F.col("snapshot_date")) for t, df in staged.items()}, "staged"
    )
    rejected = st.rejected.groupBy("run_date").agg(F.count(F.lit(1)).alias("rejected"))
    return LoadResult(staged_counts, added_counts, deltas, rejected)


def _counts(tables: dict[str, DataFrame], name: str) -> DataFrame:
    parts = [
        df.groupBy("load_date").agg(F.count(F.lit(1)).alias(name)).withColumn("table_name", F.lit(t))
        for t, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("load_date", "table_name", name)


def run_snapshot(
    st: Staging,
    warehouse: Warehouse,
    work_dir: str,
    run_date,
) -> DataFrame:
    """One day's load: a report row per table with staged, added, present and rejected."""
    result = load(st, warehouse, work_dir, dates=[run_date])
    return day_report(warehouse.spark, result, run_date)


def day_report(spark: SparkSession, result: LoadResult, run_date) -> DataFrame:
    """staged, added, present and rejected per table for one run date of a load."""
    d = F.lit(run_date).cast("date")
    grid = spark.range(1).select(d.alias("load_date"), F.explode(F.array(*[F.lit(t) for t in ALL_TABLES])).alias("table_name"))
    rejected = result.rejected.withColumnRenamed("run_date", "load_date")
    out = (
        grid.join(result.staged, ["load_date", "table_name"], "left")
        .join(result.added, ["load_date", "table_name"], "left")
        .join(rejected, ["load_date"], "left")
    )
    staged_c = F.coalesce(F.col("staged"), F.lit(0)).cast("bigint")
    added_c = F.coalesce(F.col("added"), F.lit(0)).cast("bigint")
    return out.select(
        "table_name",
        staged_c.alias("staged"),
        added_c.alias("added"),
        (staged_c - added_c).alias("present"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
    )


def failing_dates(st: Staging) -> list:
    """Run dates with a listing page that has landed rows but no usable response."""
    rows = st.incomplete_pages().select("run_date").distinct().collect()
    return sorted(r.run_date for r in rows)


def backfill(
    spark: SparkSession,
    st: Staging,
    warehouse: Warehouse,
    work_dir: str,
) -> DataFrame:
    """Load every staged run date in ascending order; stop before the first date whose listing fails.

    Returns one row per loaded (snapshot_date, table_name) with the rows added.
    Running it again over the same warehouse adds nothing.
    """
    all_dates = sorted(r.run_date for r in st.listing_landed.select("run_date").distinct().collect())
    bad = failing_dates(st)
    if bad:
        all_dates = [d for d in all_dates if d < bad[0]]
    if not all_dates:
        return spark.createDataFrame([], "snapshot_date date, table_name string, added bigint")
    limited = Staging(st.listing_landed, st.details_landed, st.people_landed, run_dates=all_dates, limit=st.limit)
    result = load(limited, warehouse, work_dir, dates=all_dates)
    grid = spark.createDataFrame([(d, t) for d in all_dates for t in ALL_TABLES], "snapshot_date date, table_name string")
    added = result.added.withColumnRenamed("load_date", "snapshot_date")
    return grid.join(added, ["snapshot_date", "table_name"], "left").select(
        "snapshot_date", "table_name", F.coalesce(F.col("added"), F.lit(0)).cast("bigint").alias("added")
    )

