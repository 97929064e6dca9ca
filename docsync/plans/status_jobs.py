"""Named jobs over indexer replies and the publish status table.

Replies are saved to the run folder before they are read, so a retried
publish that returned different bodies cannot acknowledge the same batch
twice differently: every later step reads the saved copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.operators import acks as A
from docsync.operators import capture as K
from docsync.operators import changes as C
from docsync.session import new_run_dir
from docsync.sources.tables import Tables
from docsync.store import KeyedTable


def _saved_replies(spark: SparkSession, root: str, run: str) -> DataFrame:
    replies = Tables(spark, root).push_responses
    path = f"{run}/replies"
    replies.write.mode("overwrite").parquet(path)
    return spark.read.schema(replies.schema).parquet(path)


def _status_table(spark: SparkSession, run: str, schema=K.ACK_STATUS) -> KeyedTable:
    return KeyedTable(spark, f"{run}/status", "product_id", schema)


def reconcile_acks(spark: SparkSession, root: str) -> DataFrame:
    """One success or failure per key sent in each reply's batch."""
    return A.reconcile_acks(Tables(spark, root).push_responses).drop("sent_at")


def _acks(spark: SparkSession, root: str, job: str):
    run = new_run_dir(spark, job)
    return run, A.reconcile_acks(_saved_replies(spark, root, run))


def merge_successes(spark: SparkSession, root: str) -> DataFrame:
    """Acknowledged keys marked published at the version sent."""
    run, acks = _acks(spark, root, "merge_successes")
    stored = A.logged_status(Tables(spark, root).change_log)
    merged = A.merge_successes(stored.drop("last_error"), acks)
    table = _status_table(spark, run, K.ACK_STATUS)
    table.write(merged.withColumn("last_error", F.lit("")))
    return table.read().select("product_id", "source_log_id", "target_log_id",
                               (F.col("source_log_id") > F.col("target_log_id")).alias("dirty"))


def merge_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failed keys keep their versions and store their latest error."""
    run, acks = _acks(spark, root, "merge_failures")
    stored = A.logged_status(Tables(spark, root).change_log)
    table = _status_table(spark, run)
    table.write(A.merge_failures(stored, acks))
    return table.read()


def _status_after(spark: SparkSession, root: str, run: str) -> KeyedTable:
    """Apply every reply, in (sent_at, response_id) order, to the logged status."""
    acks = A.reconcile_acks(_saved_replies(spark, root, run))
    stored = A.logged_status(Tables(spark, root).change_log)
    table = _status_table(spark, run)
    table.write(A.apply_ack_events(stored, A.ack_events(acks)).drop("dirty"))
    return table


def _with_dirty(status: DataFrame) -> DataFrame:
    return status.withColumn("dirty", F.col("source_log_id") > F.col("target_log_id"))


def status_after_acks(spark: SparkSession, root: str) -> DataFrame:
    """Status table after every reply: successes publish, failures store their error."""
    run = new_run_dir(spark, "status_after_acks")
    return _with_dirty(_status_after(spark, root, run).read())


def _dirty(spark: SparkSession, root: str, job: str) -> DataFrame:
    run = new_run_dir(spark, job)
    status = _status_after(spark, root, run).read()
    selected = C.dirty_keys(status, "product_id", [("source_log_id", "target_log_id")])
    # The selection is stored once per pass: shaping and acknowledging read
    # this copy, so a change arriving meanwhile cannot alter what is acknowledged.
    path = f"{run}/dirty"
    selected.write.mode("overwrite").parquet(path)
    return spark.read.schema(selected.schema).parquet(path)


def dirty_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose source version is ahead of the published one, source as read."""
    return _dirty(spark, root, "dirty_keys")


def shard_keys(spark: SparkSession, root: str, buckets: int = C.DEFAULT_BUCKETS,
               shards: int = C.DEFAULT_SHARDS) -> DataFrame:
    """A lasting bucket per dirty key and the shard it maps to."""
    return C.shard_keys(_dirty(spark, root, "shard_keys"), "product_id", buckets, shards)


def payload_batches(spark: SparkSession, root: str, size: int = C.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Per shard, publish batches of at most ``size`` dirty keys in descending order."""
    sharded = C.shard_keys(_dirty(spark, root, "payload_batches"))
    return C.payload_batches(sharded, "product_id", size)


def stuck_publish_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys that the indexer keeps refusing: since when, how often and why."""
    replies = Tables(spark, root).push_responses
    return A.refused_keys(A.reconcile_acks(replies).join(replies.select("response_id", "feed"), "response_id"))


def publish_delays(spark: SparkSession, root: str) -> DataFrame:
    """How long changes took to reach each search feed, by month, and how many still wait."""
    t = Tables(spark, root)
    feeds = sorted(r[0] for r in t.push_responses.select("feed").where("feed IS NOT NULL").distinct().collect())
    acks = A.reconcile_acks(t.push_responses).join(t.push_responses.select("response_id", "feed").distinct(), "response_id")
    return A.publish_delays(t.change_log, acks, feeds)
