"""Change capture: log scans, compaction, status upserts, dirty-key selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from docsync.functions.time import ntz

EPOCH = dt.datetime(1970, 1, 1)

# Buckets a key keeps for life, and the shards buckets map to.
DEFAULT_BUCKETS = 64
DEFAULT_SHARDS = 16
DEFAULT_BATCH_SIZE = 100


def log_range_scan(log: DataFrame, lo, hi, column: str = "log_id") -> DataFrame:
    """Rows with ``lo < column <= hi``; a NULL bound gives no rows."""
    if lo is None or hi is None:
        return log.where(F.lit(False))
    return log.where((F.col(column) > ntz(lo)) & (F.col(column) <= ntz(hi)))


def time_range_scan(table: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= column < hi`` (closed start, open end)."""
    return table.where((F.col(column) >= ntz(lo)) & (F.col(column) < ntz(hi)))


def high_water_mark(table: DataFrame, column: str):
    """The highest value of ``column``, read once so that a scan range is fixed."""
    return table.agg(F.max(column)).first()[0]


def first_offset_since(log: DataFrame, since, column: str = "log_id",
                       time_column: str = "logged_at"):
    """Lowest offset whose time is at or after ``since`` (None when there is none)."""
    return log.where(F.col(time_column) >= ntz(since)).agg(F.min(column)).first()[0]


def feed_high_water_marks(change_log: DataFrame, order_lines: DataFrame) -> DataFrame:
    """One row per feed: highest log id of each log feed and highest order time."""
    spark = change_log.sparkSession
    feeds = spark.createDataFrame([("product",), ("offer",)], "feed string")
    logs = change_log.groupBy("feed").agg(F.max("log_id").alias("high_log_id"))
    log_marks = feeds.join(logs, "feed", "left").select(
        "feed", "high_log_id", F.lit(None).cast("timestamp_ntz").alias("high_time"))
    orders = order_lines.agg(F.max("ordered_at").alias("high_time")).select(
        F.lit("orders").alias("feed"), F.lit(None).cast("bigint").alias("high_log_id"), "high_time")
    return log_marks.unionByName(orders)


def compact_changes(log: DataFrame) -> DataFrame:
    """One row per changed product: latest log id, that row's time, number of rows."""
    return (log.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.max("log_id").alias("last_log_id"),
                 F.max_by("logged_at", "log_id").alias("last_logged_at"),
                 F.count(F.lit(1)).alias("changes")))


def reparent_changes(log: DataFrame) -> DataFrame:
    """Keys touched by offer changes, old and new product alike, with their latest log id."""
    keys = F.array_distinct(F.filter(F.array("old_product_id", "product_id"),
                                     lambda k: k.isNotNull()))
    return (log.where(F.col("feed") == "offer")
            .select(F.explode(keys).alias("product_id"), "log_id")
            .groupBy("product_id").agg(F.max("log_id").alias("last_log_id")))


def product_feed_changes(log: DataFrame) -> DataFrame:
    """Products of the 'product' feed with their latest log id."""
    return (log.where((F.col("feed") == "product") & F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.max("log_id").alias("last_log_id")))


def logged_keys(log: DataFrame) -> DataFrame:
    """Every product id the log names, as new or old key."""
    keys = F.filter(F.array("product_id", "old_product_id"), lambda k: k.isNotNull())
    return log.select(F.explode(keys).alias("product_id")).distinct()


def key_versions(log: DataFrame) -> DataFrame:
    """Per product named as new or old key, the highest log id naming it."""
    keys = F.array_distinct(F.filter(F.array("product_id", "old_product_id"),
                                     lambda k: k.isNotNull()))
    return (log.select(F.explode(keys).alias("product_id"), "log_id")
            .groupBy("product_id").agg(F.max("log_id").alias("source_log_id")))


def unlogged_keys(products: DataFrame, log: DataFrame) -> DataFrame:
    """Products never named by the log, with version 1 for a one-off backfill."""
    return (products.select("product_id")
            .join(logged_keys(log), "product_id", "left_anti")
            .select("product_id", F.lit(1).cast("bigint").alias("version")))


def upsert_sources(status: DataFrame, changes: DataFrame, key: str,
                   sources: dict[str, str], defaults: dict[str, Column]) -> DataFrame:
    """Merge change rows into a status table, touching only the given sources.

    ``sources`` maps a status column to the change column holding its new
    value; the stored value only rises (``greatest``), so replaying a batch
    changes nothing.  Keys absent from the status get ``defaults`` for every
    other column.  Returns the full rows of the changed keys only.
    """
    cols = [c for c in status.columns if c != key]
    joined = changes.alias("c").join(status.alias("s"), key, "left")
    out = [F.col(key)]
    for col in cols:
        if col in sources:
            new = F.col(f"c.{sources[col]}")
            out.append(F.greatest(F.col(f"s.{col}"), new).alias(col))
        else:
            out.append(F.coalesce(F.col(f"s.{col}"), defaults[col]).alias(col))
    return joined.select(*out)


def dirty_keys(status: DataFrame, key: str, pairs: list[tuple[str, str]]) -> DataFrame:
    """Keys where any source version (a number or a time) is ahead of its target, with sources as read."""
    cond = None
    for source, target in pairs:
        timed = isinstance(status.schema[source].dataType, T.TimestampNTZType)
        c = F.col(source) > F.coalesce(F.col(target), ntz(EPOCH) if timed else F.lit(0))
        cond = c if cond is None else (cond | c)
    return status.where(cond).select(key, *[s for s, _ in pairs])


def shard_keys(keys: DataFrame, key: str = "product_id", buckets: int = DEFAULT_BUCKETS,
               shards: int = DEFAULT_SHARDS) -> DataFrame:
    """A lasting bucket derived from the key, and the shard the bucket maps to."""
    bucket = F.pmod(F.col(key), F.lit(buckets)).cast("int")
    return keys.select(key, bucket.alias("bucket"),
                       F.pmod(bucket, F.lit(shards)).cast("int").alias("shard"))


# Keys are ranked inside blocks of this many consecutive ids, so no window
# partition holds more than this many keys however the shards are skewed.
RANK_BLOCK = 1 << 16


def payload_batches(sharded: DataFrame, key: str = "product_id",
                    size: int = DEFAULT_BATCH_SIZE, block: int = RANK_BLOCK) -> DataFrame:
    """Per shard, batches of at most ``size`` keys in descending key order.

    A key's rank in its shard is the number of shard keys in higher id blocks
    plus its rank inside its own block.  The per-block counts are a small
    table, and each rank window covers one block, so a shard holding most of
    the keys is still ranked by many tasks.
    """
    blocked = sharded.select("shard", key, F.floor(F.col(key) / block).alias("_block"))
    counts = blocked.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(
        Window.partitionBy("shard").orderBy(F.col("_block").desc())
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("shard", "_block", before.alias("_before"))
    local = F.row_number().over(Window.partitionBy("shard", "_block").orderBy(F.col(key).desc()))
    ranked = blocked.select("shard", key, "_block", local.alias("_local")).join(offsets, ["shard", "_block"])
    ranked = ranked.select("shard", key, ((F.col("_before") + F.col("_local") - 1) / size).cast("int")
                           .alias("batch_no"))
    return (ranked.groupBy("shard", "batch_no")
            .agg(F.sort_array(F.collect_list(key), asc=False).alias("keys"))
            .select("shard", "batch_no", "keys", F.size("keys").alias("n_keys")))


def reset_targets(status: DataFrame, selection: DataFrame, key: str,
                  targets: dict[str, Column]) -> DataFrame:
    """Set the given target columns for selected keys that have a status row."""
    picked = selection.select(key).distinct().withColumn("_picked", F.lit(True))
    joined = status.join(picked, key, "left")
    out = []
    for col in status.columns:
        if col in targets:
            out.append(F.when(F.col("_picked"), targets[col]).otherwise(F.col(col)).alias(col))
        else:
            out.append(F.col(col))
    return joined.select(*out)
