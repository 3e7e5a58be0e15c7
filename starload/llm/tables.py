"""Small helpers shared by the corpus operators: reading tables, cutting lineage, checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.session import shared_dir

#: What may be broadcast; beyond it Spark shuffles both sides.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 100 << 20

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    Several later steps can read them, and a lost executor costs no recomputation of what led to them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller made in this run, on whatever file system it is."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS, size: int = BROADCAST_BYTES) -> DataFrame:
    """A broadcast hint for a side of at most ``rows`` rows and ``size`` bytes; a larger side is left to a shuffled join.

    The side is settled before it is measured, so what leads to it runs once.
    """
    df = settle(df)
    width = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    count, total = df.agg(F.count("*"), F.coalesce(F.sum(width), F.lit(0))).first()
    return F.broadcast(df) if count <= rows and total <= size else df


def ascii_lower(column: str):
    """A-Z lower-cased, every other letter as it is."""
    return F.translate(F.col(column), UPPER, UPPER.lower())
