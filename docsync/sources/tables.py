"""Reading source tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from docsync.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``name`` from ``root`` with its declared schema when it has one.

    The declared schema lets Spark skip inference and prune columns; Parquet
    filters on the declared columns are pushed to the scan.
    """
    path = table_path(root, name)
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


def _comparable(kind: T.DataType) -> str:
    # Nullability is not something a stored file guarantees.
    return kind.simpleString()


def read_checked(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``name`` and fail when the stored schema differs from the declared one."""
    path = table_path(root, name)
    declared = SCHEMAS[name]
    stored = spark.read.parquet(path).schema
    want = [(f.name, _comparable(f.dataType)) for f in declared.fields]
    have = [(f.name, _comparable(f.dataType)) for f in stored.fields]
    if want != have:
        missing = sorted(set(want) - set(have))
        extra = sorted(set(have) - set(want))
        raise SchemaMismatch(f"{name}: declared-only {missing}, stored-only {extra}")
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).offers``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
