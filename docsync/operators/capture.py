"""Capture runs: fix the range, compact, upsert the status table, record the run.

Each run reads its last bookmark, fixes the high-water mark before scanning,
merges compacted changes into a keyed status table and only then appends a
bookmark row (offset, compacted row count, elapsed milliseconds).  A crash
between the merge and the bookmark replays the range, which changes nothing
because stored source versions only rise.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from docsync.functions.time import ntz

from docsync.operators import changes as C
from docsync.store import KeyedTable, Ledger

_TS = T.TimestampNTZType()

PRODUCT_STATUS = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("source_dt", _TS),
    T.StructField("target_dt", _TS), T.StructField("bucket", T.IntegerType()),
    T.StructField("last_error", T.StringType())])

CATALOG_STATUS = T.StructType([
    T.StructField(c, T.LongType()) for c in (
        "product_id", "source_base_log_id", "source_offer_log_id",
        "target_base_log_id", "target_offer_log_id")])

CATALOG_PAIRS = [("source_base_log_id", "target_base_log_id"), ("source_offer_log_id", "target_offer_log_id")]
# How often the index refused a key's document, and its latest error.
REFUSALS = [T.StructField("refusals", T.IntegerType()), T.StructField("last_error", T.StringType())]
CATALOG_SYNC_STATUS = T.StructType([*CATALOG_STATUS.fields, *REFUSALS])
# Versions are the times of the latest change behind a document, direct or not.
DATED_PAIRS = [("source_dt", "target_dt")]
DATED_STATUS = T.StructType([T.StructField("product_id", T.LongType()), T.StructField("source_dt", _TS),
                             T.StructField("target_dt", _TS), *REFUSALS])

ORDER_STATUS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("source_order_updated_on", _TS),
    T.StructField("target_order_updated_on", _TS)])

ACK_STATUS = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("source_log_id", T.LongType()),
    T.StructField("target_log_id", T.LongType()), T.StructField("last_error", T.StringType())])


@dataclass
class StatusStore:
    """The status table and bookmark ledger of one pipeline, under one folder."""

    spark: SparkSession
    path: str
    schema: T.StructType
    key: str = "product_id"

    @cached_property
    def status(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/status", self.key, self.schema)

    @cached_property
    def ledger(self) -> Ledger:
        return Ledger(self.spark, f"{self.path}/ledger")


def _record(spark: SparkSession, ledger: Ledger, rows: list[tuple]) -> None:
    stamp = ledger.claim_run()
    df = spark.createDataFrame(
        [(feed, log_id, updated_on, recs, ms, stamp) for feed, log_id, updated_on, recs, ms in rows],
        "feed string, log_id bigint, updated_on timestamp_ntz, recs bigint, time_ms bigint, "
        "run_stamp bigint")
    ledger.append(df)


def capture_products(store: StatusStore, log: DataFrame, products: DataFrame,
                     buckets: int = C.DEFAULT_BUCKETS, feed: str = "product") -> dict:
    """Product feed into a (source_dt, target_dt) status table.

    Keys must still exist in ``products``; the version is the latest log time.
    """
    started = time.monotonic()
    lo = store.ledger.latest(feed) or 0
    hi = C.high_water_mark(log, "log_id")
    hi = lo if hi is None or hi < lo else hi
    changes = (C.log_range_scan(log, lo, hi)
               .where(F.col("product_id").isNotNull())
               .join(products.select("product_id"), "product_id", "left_semi")
               .groupBy("product_id").agg(F.max("logged_at").alias("source_dt")))
    defaults = {"target_dt": ntz(C.EPOCH),
                "bucket": F.pmod(F.col("product_id"), F.lit(buckets)).cast("int"),
                "last_error": F.lit("")}
    merged = C.upsert_sources(store.status.read(), changes, "product_id",
                              {"source_dt": "source_dt"}, defaults)
    seq = store.status.write(merged)
    recs = store.status.batch(seq).count()
    elapsed = int((time.monotonic() - started) * 1000)
    _record(store.spark, store.ledger, [(feed, hi, None, recs, elapsed)])
    return {"lo": lo, "hi": hi, "recs": recs}


def _feed_marks(log: DataFrame) -> dict:
    return {r["feed"]: r["hi"] for r in log.groupBy("feed").agg(F.max("log_id").alias("hi")).collect()}


def capture_catalog(store: StatusStore, log: DataFrame) -> dict:
    """Product and offer feeds into a two-feed status table.

    An offer change counts against both its old and its new product.  Each
    feed has its own bookmark and high-water mark, fixed before the scans.
    """
    started = time.monotonic()
    marks = _feed_marks(log)
    plan = {}
    for feed, log_feed in (("base", "product"), ("offer", "offer")):
        lo = store.ledger.latest(feed) or 0
        hi = marks.get(log_feed)
        plan[feed] = (lo, lo if hi is None or hi < lo else hi)
    zero = F.lit(0).cast("bigint")
    defaults = {c: zero for c in ("source_base_log_id", "source_offer_log_id",
                                  "target_base_log_id", "target_offer_log_id")}
    feeds = {
        "base": (C.product_feed_changes, "source_base_log_id"),
        "offer": (C.reparent_changes, "source_offer_log_id"),
    }
    rows = []
    for feed, (compact, column) in feeds.items():
        lo, hi = plan[feed]
        changes = compact(C.log_range_scan(log, lo, hi))
        merged = C.upsert_sources(store.status.read(), changes, "product_id",
                                  {column: "last_log_id"}, defaults)
        seq = store.status.write(merged)
        rows.append((feed, hi, None, store.status.batch(seq).count()))
    elapsed = int((time.monotonic() - started) * 1000)
    _record(store.spark, store.ledger, [r + (elapsed,) for r in rows])
    return {feed: {"lo": plan[feed][0], "hi": hi, "recs": recs} for feed, hi, _, recs in rows}


def publish_all(store: StatusStore, pairs: list[tuple[str, str]]) -> None:
    """Mark every key as published: each target takes its source's value."""
    current = store.status.read()
    cols = []
    targets = {t: s for s, t in pairs}
    for name in current.columns:
        cols.append(F.col(targets[name]).alias(name) if name in targets else F.col(name))
    store.status.write(current.select(*cols))


def seed_missing(store: StatusStore, seeds: DataFrame) -> None:
    """Insert ``seeds`` rows for keys that have no status row; leave the rest."""
    fresh = seeds.join(store.status.read().select(store.key), store.key, "left_anti")
    store.status.write(fresh)


def capture_orders(store: StatusStore, lines: DataFrame, offers: DataFrame, start=None) -> dict:
    """Order activity in [last bookmark, high-water time) to product keys.

    The bookmark defaults to ``start`` (or the epoch); lines at exactly the
    high-water time wait for a later run.
    """
    started = time.monotonic()
    lo = store.ledger.latest("orders", "updated_on")
    if lo is None:
        lo = start if start is not None else C.EPOCH
    hi = C.high_water_mark(lines, "ordered_at")
    hi = lo if hi is None or hi < lo else hi
    window = C.time_range_scan(lines, "ordered_at", lo, hi)
    latest = window.groupBy("offer_id").agg(F.max("ordered_at").alias("ordered_at"))
    changes = (latest.join(offers.where(F.col("product_id").isNotNull())
                           .select("offer_id", "product_id"), "offer_id")
               .groupBy("product_id").agg(F.max("ordered_at").alias("ordered_at")))
    defaults = {"target_order_updated_on": ntz(C.EPOCH)}
    merged = C.upsert_sources(store.status.read(), changes, "product_id",
                              {"source_order_updated_on": "ordered_at"}, defaults)
    seq = store.status.write(merged)
    recs = store.status.batch(seq).count()
    elapsed = int((time.monotonic() - started) * 1000)
    _record(store.spark, store.ledger, [("orders", None, hi, recs, elapsed)])
    return {"lo": lo, "hi": hi, "recs": recs}
