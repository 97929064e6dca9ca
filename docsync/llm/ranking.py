"""Gapless numbering of rows within a key, without one task per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``key``.

    ``rows`` must be a stored table with the columns ``part`` (the partition
    that wrote the row) and ``row`` (unique).  A key may hold most of the
    table: rows are numbered inside (key, part), and only the counts of those
    cells are summed over a whole key.
    """
    cell = Window.partitionBy(key, "part")
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(key, "part").agg(F.count("*").alias("cell_rows"))
              .select(key, "part", F.coalesce(F.sum("cell_rows").over(before), F.lit(0)).alias("cell_start")))
    return (rows.withColumn("cell_rank", F.row_number().over(cell.orderBy("row")) - 1)
            .join(starts, [key, "part"])
            .withColumn(name, (F.col("cell_start") + F.col("cell_rank")).cast("long"))
            .drop("cell_start", "cell_rank"))


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Add ``row`` and ``part``; store the result before using either twice."""
    return (rows.withColumn("row", F.monotonically_increasing_id())
            .withColumn("part", F.shiftright("row", 33).cast("int")))
