"""The stored quarantine: listing slots that loads set aside, and when a later load took them up.

Stored rows are never changed. Each load appends only what changed for the run dates it loads: slots it rejects that
were not open for the same reasons, and open slots that it accepts. So a rerun over the same responses appends nothing,
and a load that stopped before this step is made up for by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.plans.staging import Staging
from starload.sources.warehouse import Warehouse

SLOT = ["run_date", "page", "pos"]
OPEN, RESOLVED = "open", "resolved"


def quarantined(changes: DataFrame) -> DataFrame:
    """Every slot ever set aside: movie_id, reasons (an array) and state by its latest change, first_load and load_id."""
    latest = F.max_by(F.struct("movie_id", "reasons", "state"), "load_id").alias("latest")
    slots = changes.groupBy(*SLOT).agg(latest, F.min("load_id").alias("first_load"), F.max("load_id").alias("load_id"))
    reasons = F.split("latest.reasons", ",").alias("reasons")
    return slots.select(*SLOT, "latest.movie_id", reasons, "latest.state", "first_load", "load_id")


def quarantine_changes(staging: Staging, changes: DataFrame, load_id: int) -> DataFrame:
    """What a load of the staged run dates adds to the stored changes.

    staging.rejected and staging.slots should be tables, since both are read several times. A slot that is no longer
    listed stays as it was.
    """
    before = quarantined(changes)
    rejected = staging.rejected.select(*SLOT, "movie_id", "reasons")
    known = before.where(F.col("state") == OPEN).select(*SLOT, F.col("reasons").alias("known"))
    entered = rejected.join(known, SLOT, "left").where(F.col("known").isNull() | (F.col("known") != F.col("reasons")))
    waiting = before.where(F.col("state") == OPEN).join(staging.slots.select(*SLOT), SLOT, "left_semi")
    accepted = waiting.join(rejected, SLOT, "left_anti")
    row = lambda rows, state: rows.select(*SLOT, "movie_id", F.array_join("reasons", ",").alias("reasons"), F.lit(state).alias("state"), F.lit(load_id).cast("bigint").alias("load_id"))
    return row(entered, OPEN).unionByName(row(accepted, RESOLVED))


def stored_changes(warehouse: Warehouse, dates: list | None = None) -> DataFrame:
    """The stored changes of the given run dates, or of all; creates the table if absent."""
    warehouse.create_if_absent("quarantine")
    rows = warehouse.read("quarantine")
    return rows if dates is None else rows.where(F.col("run_date").isin([F.lit(d).cast("date") for d in dates]))
