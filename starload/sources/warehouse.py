"""The star-schema warehouse: create tables if absent, scan keys, append.

Two storage kinds share one interface:

* Parquet folders under a root path (the default). Each table is read with its
  declared schema; facts are stored partitioned by ``snapshot_date``, so a
  filter on dates prunes whole folders.
* A JDBC database. Key scans push the key projection into the database query,
  and appends go through Spark's JDBC writer with bounded parallelism.

With ``buckets``, the Parquet movie and director tables are split by a hash of their key when written. They are then
joined on that key where they lie: a load shuffles its own rows to them, however many are stored.

Writes are appends only: a stored row is never rewritten or deleted. Only one
writer may load a table at a time, since an anti-join followed by an append is
not atomic.
"""

from __future__ import annotations

import zlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas as S
from starload.session import exists

#: The tables that grow with every load and are joined on their key alone.
BUCKETED = ("movie", "director")


class Warehouse:
    """The four star tables at a Parquet root, or in a JDBC database when url is given."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        url: str | None = None,
        properties: dict | None = None,
        table_names: dict | None = None,
        write_partitions: int = 8,
        read_partitions: int = 8,
        buckets: int | None = None,
    ):
        if (root is None) == (url is None):
            raise ValueError("give exactly one of root (Parquet) or url (JDBC)")
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.url = url
        self.properties = dict(properties or {})
        self.names = {t: t for t in S.WAREHOUSE_TABLES} | (table_names or {})
        self.write_partitions = write_partitions
        self.read_partitions = read_partitions
        #: Fixed when the tables are created; every later load must give the same number.
        self.buckets = buckets if root else None

    # Layout ---------------------------------------------------------------

    def path(self, table: str) -> str:
        return f"{self.root}/{self.names[table]}"

    def _bucketed(self, table: str) -> str | None:
        """The name under which this session's catalog knows a bucketed table; None for others."""
        if not self.buckets or table not in BUCKETED:
            return None
        name = f"starload_{table}_{zlib.crc32(self.path(table).encode()):08x}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema(table).fields)
        keys = ", ".join(self.key_columns(table))
        location = self.path(table).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        return name

    @staticmethod
    def schema(table: str):
        return S.WAREHOUSE_TABLES[table][0]

    @staticmethod
    def key_columns(table: str) -> list[str]:
        return S.WAREHOUSE_TABLES[table][1]

    @staticmethod
    def partition_column(table: str) -> str | None:
        return S.WAREHOUSE_TABLES[table][2]

    # Create ---------------------------------------------------------------

    def create_if_absent(self, table: str) -> None:
        """Create an empty table with the declared schema; an existing table is left as it is."""
        if self.url is None and exists(self.spark, self.path(table)):
            return
        empty = self.spark.createDataFrame([], self.schema(table))
        self._write(table, empty)

    def create_all(self) -> None:
        for t in S.LOAD_ORDER:
            self.create_if_absent(t)

    # Read -----------------------------------------------------------------

    def read(self, table: str) -> DataFrame:
        """The stored rows with the declared column types."""
        schema = self.schema(table)
        if bucketed := self._bucketed(table):
            return self.spark.table(bucketed)
        if self.url is None:
            df = self.spark.read.schema(schema).parquet(self.path(table))
        else:
            df = self.spark.read.jdbc(self.url, self.names[table], properties=self.properties)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def keys(self, table: str) -> DataFrame:
        """Only the key columns of the stored rows (repeats kept)."""
        cols = self.key_columns(table)
        if self.url is None:
            return self.read(table).select(*cols)
        query = f"(SELECT {', '.join(cols)} FROM {self.names[table]}) stored_keys"
        df = self._read_ranges(query, cols[0])
        schema = self.schema(table)
        return df.select(*[F.col(c).cast(schema[c].dataType).alias(c) for c in cols])

    def _read_ranges(self, query: str, column: str) -> DataFrame:
        """A database query read by several tasks, each taking a range of the column's values."""
        ends = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {query}) ends"
        low, high = self.spark.read.jdbc(self.url, ends, properties=self.properties).first()
        if low is None or low == high:
            return self.spark.read.jdbc(self.url, query, properties=self.properties)
        return self.spark.read.jdbc(
            self.url, query, column=column, lowerBound=str(low), upperBound=str(high), numPartitions=self.read_partitions, properties=self.properties
        )

    def count(self, table: str) -> int:
        return self.read(table).count()

    # Append ---------------------------------------------------------------

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows (cast to the declared schema) to a table; creates it if absent."""
        schema = self.schema(table)
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        self._write(table, typed)

    def _write(self, table: str, df: DataFrame) -> None:
        part = self.partition_column(table)
        if bucketed := self._bucketed(table):  # one task and file for each bucket
            df.repartition(self.buckets, *self.key_columns(table)).write.insertInto(bucketed)
        elif self.url is None:
            writer = df.write.mode("append")
            if part:
                writer = writer.partitionBy(part)
            writer.parquet(self.path(table))
        else:
            df.coalesce(self.write_partitions).write.jdbc(
                self.url, self.names[table], mode="append", properties=self.properties
            )

    def copy_from(self, tables: dict[str, DataFrame]) -> None:
        """Create the tables and append the given rows of each, dimensions before facts."""
        self.create_all()
        dims = [t for t in S.LOAD_ORDER if t in tables and t != "fact"]
        with ThreadPoolExecutor(max_workers=max(1, len(dims))) as pool:
            for f in [pool.submit(self.append, t, tables[t]) for t in dims]:
                f.result()
        if "fact" in tables:
            self.append("fact", tables["fact"])


def read_stored(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A stored star table kept as Parquet in a tables folder (``dw_movie`` and so on)."""
    schema = S.STAR_TABLES[table][0]
    return spark.read.schema(schema).parquet(f"{tables_dir}/{S.STORED_NAMES[table]}.parquet")


def read_stored_all(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: read_stored(spark, tables_dir, t) for t in S.STAR_TABLES}
