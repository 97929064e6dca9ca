"""Small source tables made from the few columns a test cares about."""

from __future__ import annotations

from pyspark.sql import SparkSession

from docsync.sources.schemas import SCHEMAS
from docsync.sources.tables import Tables


def made_tables(spark: SparkSession, root: str, **rows: list[dict]) -> Tables:
    """Store every source table under ``root``: the given rows, with nulls for columns left out."""
    for name, schema in SCHEMAS.items():
        filled = [tuple(row.get(field.name) for field in schema.fields) for row in rows.get(name, [])]
        unknown = {key for row in rows.get(name, []) for key in row} - set(schema.names)
        assert not unknown, unknown
        spark.createDataFrame(filled, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return Tables(spark, root)
