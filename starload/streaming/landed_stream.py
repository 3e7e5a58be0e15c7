"""Structured Streaming over landed responses as they arrive.

Each micro-batch decodes its landed rows, adds them to a store partitioned by
run date, and then stages the run dates it touched again, with the batch code of
the daily load. So a body is parsed once, however often its date is staged. The staged rows of each date are written as a new version, also when
there are none, and readers take the newest version of every date. So late,
changed and repeated responses give what a batch job over all responses gives,
however late they land. Beyond decoding its own rows, a micro-batch costs a read
of the decoded fields of the dates it touches: let a trigger take all that has
landed, not one file, where many files land at a time.

Progress lives in the checkpoint folder. Everything a micro-batch writes is
named by its batch id and written whole when the batch is replayed, so a
stopped query restarts where it left off.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas as S
from starload.operators.keys import first_per_key, new_rows
from starload.plans.staging import Staging
from starload.session import exists
from starload.sources import landed as L

KINDS = [S.LISTING, S.MOVIE, S.PERSON]


class LandedStore:
    """Decoded responses of all kinds, in a folder per run date and batch; each kind's payload has a column of its own."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.schema = self._decoded({kind: spark.createDataFrame([], S.landed_schema(kind)) for kind in KINDS}).schema

    @staticmethod
    def _decoded(landed: dict[str, DataFrame]) -> DataFrame:
        parts = [
            L.decode(rows, kind).select("kind", "request_key", "fetch_id", "fetched_at", "usable", F.col("payload").alias(kind), "run_date")
            for kind, rows in landed.items()
        ]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def write(self, rows: DataFrame, batch_id: int) -> list:
        """Add a micro-batch's rows and return its run dates; rows without one belong to no snapshot."""
        dated = rows.where(F.col("run_date").isNotNull())
        landed = {
            kind: dated.where(F.col("kind") == kind).select(
                *[F.col("request_key" if f.name == S.REQUEST_KEY[kind] else f.name).cast(f.dataType).alias(f.name)
                  for f in S.landed_schema(kind)]
            )
            for kind in KINDS
        }
        decoded = self._decoded(landed).withColumn("batch", F.lit(batch_id).cast("bigint"))
        writer = decoded.hint("rebalance", "run_date").write.mode("overwrite").partitionBy("run_date", "batch")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        return [r.run_date for r in dated.select("run_date").distinct().collect()]

    def decoded(self, dates: list) -> dict[str, DataFrame]:
        """All responses of the given run dates by kind, as far as choosing among them needs; only those dates' folders are read."""
        folders = [f"{self.path}/run_date={d}" for d in dates]
        rows = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders)
        return {kind: rows.where(F.col("kind") == kind).withColumn("payload", F.col(kind)).drop(*KINDS) for kind in KINDS}


class DateVersions:
    """Staged rows kept per snapshot date in versions, the newest of which counts."""

    def __init__(self, spark: SparkSession, path: str, schema, key: str):
        self.spark = spark
        self.path = path
        self.columns = [f for f in schema if f.name != "snapshot_date"]
        self.key = key

    def write(self, rows: DataFrame, dates: list, batch_id: int) -> None:
        """Write the given dates' rows as one version; a date without rows gets one row with a null key."""
        all_dates = self.spark.createDataFrame([(d,) for d in dates], "snapshot_date date")
        version = all_dates.join(rows, ["snapshot_date"], "left").select("snapshot_date", *[f.name for f in self.columns])
        version.hint("rebalance", "snapshot_date").write.mode("overwrite").partitionBy("snapshot_date").parquet(
            f"{self.path}/batch={batch_id}"
        )

    def newest(self) -> DataFrame:
        """The rows of every date's newest version, with their snapshot_date."""
        names = [f.name for f in self.columns]
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.columns)
        schema = f"{fields}, batch bigint, snapshot_date date"
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema).select("snapshot_date", *names)
        stored = self.spark.read.schema(schema).parquet(self.path)
        last = stored.groupBy("snapshot_date").agg(F.max("batch").alias("batch"))
        return stored.where(F.col(self.key).isNotNull()).join(last, ["snapshot_date", "batch"]).select("snapshot_date", *names)


def landed_rows(stream: DataFrame, kind: str) -> DataFrame:
    """A landed table's rows with the columns that all kinds share."""
    key = F.col(S.REQUEST_KEY[kind]).cast("bigint").alias("request_key")
    return stream.select(F.lit(kind).alias("kind"), "run_date", key, "fetch_id", "status", "fetched_at", "body")


class _StagedStream:
    """Lands streamed responses and keeps versions of what ``staged_rows`` gives for each run date."""

    def __init__(self, spark: SparkSession, work_dir: str, schema):
        base = work_dir.rstrip("/")
        self.spark = spark
        self.store = LandedStore(spark, f"{base}/landed")
        self.versions = DateVersions(spark, f"{base}/staged", schema, "movie_id")

    def staged_rows(self, decoded: dict[str, DataFrame], dates: list) -> DataFrame:
        raise NotImplementedError

    def _on_batch(self, rows: DataFrame, batch_id: int) -> None:
        dates = self.store.write(rows, batch_id)
        if dates:
            self.versions.write(self.staged_rows(self.store.decoded(dates), dates), dates, batch_id)

    def _start(self, streams: dict[str, DataFrame], checkpoint: str, trigger: dict | None):
        rows = reduce(DataFrame.unionByName, [landed_rows(df, kind) for kind, df in streams.items()])
        writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self._on_batch)
        return writer.trigger(**(trigger or {"availableNow": True})).start()


class SnapshotFactStream(_StagedStream):
    """Snapshot facts kept up to date as movie detail and person responses land.

    listing: the landed listing pages (a batch table).
    """

    def __init__(self, spark: SparkSession, listing: DataFrame, work_dir: str):
        super().__init__(spark, work_dir, S.FACT)
        self.listing = listing

    def staged_rows(self, decoded: dict[str, DataFrame], dates: list) -> DataFrame:
        listing = L.decode(self.listing.where(F.col("run_date").isin(dates)), S.LISTING)
        return Staging.from_decoded(listing, decoded[S.MOVIE], decoded[S.PERSON]).fact

    def start(self, details: DataFrame, people: DataFrame, checkpoint: str, trigger: dict | None = None):
        """Start the query over streaming details and people; returns the StreamingQuery."""
        return self._start({S.MOVIE: details, S.PERSON: people}, checkpoint, trigger)

    def facts(self) -> DataFrame:
        """The facts of all run dates, as far as responses have landed."""
        return self.versions.newest().select(*S.FACT.fieldNames())


class NewMovieStream(_StagedStream):
    """Movies that a stored movie table lacks, kept up to date as responses stream in.

    stored: the movie table, which stays as it is. An added movie carries the
    values of the earliest run date that stages it.
    """

    def __init__(self, spark: SparkSession, stored: DataFrame, work_dir: str):
        super().__init__(spark, work_dir, S.DIM_MOVIE)
        self.stored = stored

    def staged_rows(self, decoded: dict[str, DataFrame], dates: list) -> DataFrame:
        return Staging.from_decoded(*[decoded[kind] for kind in KINDS]).dim_movie

    def start(self, listing: DataFrame, details: DataFrame, people: DataFrame, checkpoint: str, trigger: dict | None = None):
        """Start the query over the three streaming landed tables; returns the StreamingQuery."""
        return self._start({S.LISTING: listing, S.MOVIE: details, S.PERSON: people}, checkpoint, trigger)

    def added(self) -> DataFrame:
        """The movies to add to the stored table, as far as responses have landed."""
        values = [c for c in S.DIM_MOVIE.fieldNames() if c != "movie_id"]
        first = first_per_key(self.versions.newest(), ["movie_id"], "snapshot_date", values)
        return new_rows(first.select(*S.DIM_MOVIE.fieldNames()), self.stored, ["movie_id"])

    def table(self) -> DataFrame:
        """The movie table: stored rows unchanged, then the added ones, with their origin."""
        return self.stored.select(*S.DIM_MOVIE.fieldNames(), F.lit("stored").alias("origin")).unionByName(
            self.added().withColumn("origin", F.lit("added"))
        )
