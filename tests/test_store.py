"""Keyed status tables: latest row per key, idempotent batches, compaction."""

from __future__ import annotations

from pyspark.sql import types as T

from docsync.session import new_run_dir
from docsync.store import KeyedTable

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def test_latest_batch_wins_and_rewrites_are_idempotent(spark):
    table = KeyedTable(spark, new_run_dir(spark, "test_store"), "k", SCHEMA)
    assert table.read().count() == 0
    table.write(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    table.write(spark.createDataFrame([(2, "c")], SCHEMA))
    table.write(spark.createDataFrame([(2, "c")], SCHEMA), seq=1)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "c")]
    base = table.compact()
    table.write(spark.createDataFrame([(3, "d")], SCHEMA))
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "c"), (3, "d")]
    assert table._stored().where(f"seq < {base}").count() == 0
