"""Stored state: keyed status tables and append-only run ledgers on Parquet.

Parquet has no MERGE, so a keyed table is kept log-structured: every write
adds the changed rows under ``seq=<n>`` and the current view keeps, per key,
the row of the highest ``seq``.  A write is an overwrite of its own ``seq``
partition only, so repeating a write (a retried task, a replayed stream batch
with the same id) leaves the table as it was.  Writes cost the changed rows,
not the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

SEQ = "seq"


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet data under ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


BASES = T.StructType([T.StructField(SEQ, T.LongType())])


class KeyedTable:
    """A table with one current row per key, written as batches of changed rows.

    ``compact()`` writes the current rows as a new base batch; reads then
    only consider batches from the latest base on (partition pruning on
    ``seq``), so reading stays proportional to the table, not its history.
    """

    def __init__(self, spark: SparkSession, path: str, key: str | list[str], schema: T.StructType):
        self.spark = spark
        self.path = path
        self.key = [key] if isinstance(key, str) else list(key)
        self.schema = schema
        self._base_seq: int | None = None
        self._base_read = False

    def _all(self) -> DataFrame | None:
        full = T.StructType(list(self.schema.fields) + [T.StructField(SEQ, T.LongType())])
        return read_stored(self.spark, f"{self.path}/batches", full)

    def _base(self) -> int | None:
        """The latest base batch, looked up once per table object and kept by ``compact``."""
        if not self._base_read:
            bases = read_stored(self.spark, f"{self.path}/bases", BASES)
            self._base_seq = None if bases is None else bases.agg(F.max(SEQ)).first()[0]
            self._base_read = True
        return self._base_seq

    def _stored(self) -> DataFrame | None:
        stored = self._all()
        base = self._base() if stored is not None else None
        return stored if base is None else stored.where(F.col(SEQ) >= base)

    def next_seq(self) -> int:
        stored = self._stored()
        if stored is None:
            return 0
        top = stored.agg(F.max(SEQ)).first()[0]
        return 0 if top is None else int(top) + 1

    def write(self, rows: DataFrame, seq: int | None = None) -> int:
        """Store ``rows`` (full rows of changed keys) as batch ``seq``."""
        if seq is None:
            seq = self.next_seq()
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        (rows.select(*cols).withColumn(SEQ, F.lit(seq).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(SEQ).parquet(f"{self.path}/batches"))
        return seq

    def compact(self, seq: int | None = None) -> int:
        """Store the current rows as a base batch that later reads start from."""
        current = self.read()
        seq = self.write(current, seq)
        self.spark.createDataFrame([(seq,)], BASES).write.mode("append").parquet(f"{self.path}/bases")
        self._base_seq, self._base_read = seq, True
        return seq

    def batch(self, seq: int) -> DataFrame:
        """The rows written as batch ``seq``."""
        stored = self._all()
        if stored is None:
            return self.spark.createDataFrame([], self.schema)
        return stored.where(F.col(SEQ) == seq).drop(SEQ)

    def read(self) -> DataFrame:
        """Current rows: per key, the row of the latest batch."""
        stored = self._stored()
        if stored is None:
            return self.spark.createDataFrame([], self.schema)
        others = [f.name for f in self.schema.fields if f.name not in self.key]
        latest = stored.groupBy(*self.key).agg(
            F.max_by(F.struct(*others), F.col(SEQ)).alias("_row"))
        return latest.select(*self.key, *[F.col("_row")[c].alias(c) for c in others])


LEDGER_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("log_id", T.LongType()),
    T.StructField("updated_on", T.TimestampNTZType()),
    T.StructField("recs", T.LongType()),
    T.StructField("time_ms", T.LongType()),
    T.StructField("run_stamp", T.LongType()),
])


class Ledger:
    """Append-only bookmark ledger: one row per feed and capture run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        stored = read_stored(self.spark, self.path, LEDGER_SCHEMA)
        return stored if stored is not None else self.spark.createDataFrame([], LEDGER_SCHEMA)

    def append(self, rows: DataFrame) -> None:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in rows.columns
                else F.lit(None).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields]
        rows.select(*cols).coalesce(1).write.mode("append").parquet(self.path)

    def latest(self, feed: str, column: str = "log_id"):
        """Offset of the most recent run of ``feed`` (not the highest offset), or None."""
        row = (self.read().where(F.col("feed") == feed)
               .agg(F.max_by(F.col(column), F.col("run_stamp"))).first())
        return None if row is None else row[0]

    def claim_run(self) -> int:
        """A number for a new run, higher than those of all recorded ones.

        The run owns the number because it created the file of that name, which
        only one driver can do, whatever its clock says.
        """
        jvm, number = self.spark._jvm, (self.read().agg(F.max("run_stamp")).first()[0] or 0) + 1
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.path}-runs")
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        files.mkdirs(folder)
        while not files.createNewFile(jvm.org.apache.hadoop.fs.Path(folder, str(number))):
            number += 1
        return number
