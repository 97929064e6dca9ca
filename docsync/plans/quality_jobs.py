"""Named jobs that validate sources and export documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docsync.operators.integrity import integrity_report
from docsync.operators.publish import json_documents
from docsync.session import new_run_dir
from docsync.sources.schemas import SOURCE_TABLES
from docsync.sources.tables import Tables, read_checked


def source_integrity_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Row counts, copies, repeated and null keys and dangling references of
    the twelve source tables, read with their declared schemas.

    Fails when a stored table differs from its declared schema; the report is
    written as a Parquet table and returned from there.
    """
    tables = {name: read_checked(spark, root, name) for name in SOURCE_TABLES}
    path = out or f"{new_run_dir(spark, 'source_integrity_report')}/report"
    report = integrity_report(tables)
    report.write.mode("overwrite").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def offer_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Offer rows as JSON documents: nulls kept, decimals as numbers, times as text."""
    return json_documents(Tables(spark, root).offers, "offer_id")
