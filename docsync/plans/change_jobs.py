"""Named jobs over the change log: scans, compaction and capture runs.

Capture jobs keep their status table and bookmark ledger in a fresh folder
under the session's shared folder (``spark.checkpoint.dir``), run the
capture and return the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from docsync.functions.time import ntz

from docsync.operators import capture as K
from docsync.operators import changes as C
from docsync.operators import offers as O
from docsync.operators import products as PR
from docsync.operators.staleness import indirect_changes
from docsync.plans.offer_jobs import OFFER_ROLLUP_SQL, TOP_OFFERS_SQL, rollup_for
from docsync.plans.params import (DEFAULT_AS_OF, DEFAULT_LOG_SINCE, DEFAULT_MERGE_SPLIT,
                                  DEFAULT_ORDERS_FROM, DEFAULT_ORDERS_UNTIL, DEFAULT_QUARTER)
from docsync.session import new_run_dir
from docsync.sources.tables import Tables

_CATALOG_PAIRS = [("source_base_log_id", "target_base_log_id"),
                  ("source_offer_log_id", "target_offer_log_id")]


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Highest offset of each feed: log ids of 'product' and 'offer', order time of 'orders'."""
    t = Tables(spark, root)
    return C.feed_high_water_marks(t.change_log, t.order_lines)


def latest_bookmark(spark: SparkSession, root: str,
                    feeds=("marketplace", "catalog", "places")) -> DataFrame:
    """Offset of each feed's most recent run in a run ledger, 0 without a run.

    The publish replies serve as the ledger: each reply is one run of its feed,
    ordered by response id, reaching the highest version it sent.
    """
    runs = Tables(spark, root).push_responses.select(
        "feed", F.col("response_id").alias("run"), F.array_max("sent_versions").alias("offset"))
    latest = runs.groupBy("feed").agg(F.max_by("offset", "run").alias("log_id"))
    wanted = spark.createDataFrame([(f,) for f in feeds], "feed string")
    return wanted.join(latest, "feed", "left").select(
        "feed", F.coalesce("log_id", F.lit(0)).cast("bigint").alias("log_id"))


def _log_window(log: DataFrame, since) -> DataFrame:
    lo = C.first_offset_since(log, since)
    hi = C.high_water_mark(log, "log_id")
    return C.log_range_scan(log, lo, hi)


def log_window_scan(spark: SparkSession, root: str, since=DEFAULT_LOG_SINCE) -> DataFrame:
    """Log rows after the first offset logged at or after ``since``, up to the high-water mark."""
    return _log_window(Tables(spark, root).change_log, since)


def order_window_scan(spark: SparkSession, root: str, lo=DEFAULT_ORDERS_FROM,
                      hi=DEFAULT_ORDERS_UNTIL) -> DataFrame:
    """Order lines with lo <= ordered_at < hi, copies kept."""
    return C.time_range_scan(Tables(spark, root).order_lines, "ordered_at", lo, hi)


def compact_changes(spark: SparkSession, root: str) -> DataFrame:
    """One row per changed product: latest log id, its time, number of changes."""
    return C.compact_changes(Tables(spark, root).change_log)


def offer_reparent_changes(spark: SparkSession, root: str) -> DataFrame:
    """Old and new products of offer changes with their latest log id."""
    return C.reparent_changes(Tables(spark, root).change_log)


def changed_products_scan(spark: SparkSession, root: str, since=DEFAULT_LOG_SINCE) -> DataFrame:
    """Products whose key changed in the log window; each product once."""
    t = Tables(spark, root)
    keys = _log_window(t.change_log, since).where(F.col("product_id").isNotNull()) \
        .select("product_id")
    return t.products.join(keys, "product_id", "left_semi")


def unlogged_products(spark: SparkSession, root: str) -> DataFrame:
    """Products the log never names, at version 1 for a one-off backfill."""
    t = Tables(spark, root)
    return C.unlogged_keys(t.products, t.change_log)


def eligible_marketplace_products(spark: SparkSession, root: str) -> DataFrame:
    """Products that may head a marketplace document."""
    return PR.eligible_products(Tables(spark, root).products).select("product_id")


def marketplace_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """Deletion records for logged keys that no longer produce a document."""
    t = Tables(spark, root)
    requested = t.change_log.where(F.col("product_id").isNotNull()).select("product_id")
    return PR.tombstones(requested, PR.eligible_products(t.products))


def changed_product_offer_summary(spark: SparkSession, root: str, since=DEFAULT_LOG_SINCE,
                                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """For each changed product: its sellers, lowest price and last week's sales.

    The changed keys are applied to offers, lines and special prices before
    any measure is computed, so the work follows the number of changed keys.
    """
    t = Tables(spark, root)
    products = changed_products_scan(spark, root, since).select("product_id")
    offers = t.offers.join(products, "product_id", "left_semi")
    rollup = rollup_for(t, products, offers, as_of)
    top = O.top_offers(offers).join(offers.select("offer_id", "seller_id"), "offer_id")
    agg = top.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("int").alias("offer_count"),
        F.array_sort(F.collect_set("seller_id")).alias("sellers"))
    j = rollup.join(agg, "product_id", "left")
    return j.select(
        "product_id", F.coalesce("offer_count", F.lit(0)).cast("int").alias("offer_count"),
        F.coalesce("sellers", F.array().cast("array<bigint>")).alias("sellers"),
        "min_price", "order_count", "order_quantity", "order_gsv")


def _store(spark: SparkSession, job: str, schema) -> K.StatusStore:
    return K.StatusStore(spark, new_run_dir(spark, job), schema)


def product_change_capture(spark: SparkSession, root: str) -> DataFrame:
    """Capture product changes since the last bookmark into the product status table."""
    t = Tables(spark, root)
    store = _store(spark, "product_change_capture", K.PRODUCT_STATUS)
    K.capture_products(store, t.change_log, t.products)
    return store.status.read()


def catalog_change_capture(spark: SparkSession, root: str) -> DataFrame:
    """Capture product and offer changes into a two-feed status table."""
    store = _store(spark, "catalog_change_capture", K.CATALOG_STATUS)
    K.capture_catalog(store, Tables(spark, root).change_log)
    return store.status.read()


def record_run(spark: SparkSession, root: str) -> DataFrame:
    """The bookmark rows a catalog capture run appends: offset, row count, elapsed time."""
    store = _store(spark, "record_run", K.CATALOG_STATUS)
    K.capture_catalog(store, Tables(spark, root).change_log)
    return store.ledger.read().select("feed", F.coalesce("log_id", F.lit(0)).alias("log_id"),
                                      "recs", "time_ms")


def merge_changes(spark: SparkSession, root: str, split=DEFAULT_MERGE_SPLIT) -> DataFrame:
    """Upsert a batch of changes into a published two-feed status table.

    The status is first captured from the log before ``split`` and marked as
    published; a second capture run then merges the rest of the log.
    """
    log = Tables(spark, root).change_log
    store = _store(spark, "merge_changes", K.CATALOG_STATUS)
    m = log.where(F.col("logged_at") < ntz(split)).agg(F.max("log_id")).first()[0]
    if m is not None:
        K.capture_catalog(store, log.where(F.col("log_id") <= F.lit(m)))
        K.publish_all(store, _CATALOG_PAIRS)
    K.capture_catalog(store, log)
    return store.status.read()


def seed_status(spark: SparkSession, root: str) -> DataFrame:
    """Backfill never-logged products into the captured status; no bookmark is written."""
    t = Tables(spark, root)
    store = _store(spark, "seed_status", K.CATALOG_STATUS)
    K.capture_catalog(store, t.change_log)
    zero = F.lit(0).cast("bigint")
    seeds = C.unlogged_keys(t.products, t.change_log).select(
        "product_id", F.col("version").alias("source_base_log_id"),
        zero.alias("source_offer_log_id"), zero.alias("target_base_log_id"),
        zero.alias("target_offer_log_id"))
    K.seed_missing(store, seeds)
    return store.status.read()


def order_change_capture(spark: SparkSession, root: str, start=DEFAULT_ORDERS_FROM) -> DataFrame:
    """Order activity since the last time bookmark to product keys to rebuild."""
    t = Tables(spark, root)
    store = _store(spark, "order_change_capture", K.ORDER_STATUS)
    K.capture_orders(store, t.order_lines, t.offers, start)
    return store.status.read().select("product_id", "source_order_updated_on")


def invalidate_by_query(spark: SparkSession, root: str) -> DataFrame:
    """Reset the published version of products with an offer that overrides shipping."""
    t = Tables(spark, root)
    store = _store(spark, "invalidate_by_query", K.PRODUCT_STATUS)
    K.capture_products(store, t.change_log, t.products)
    selection = t.offers.where(F.col("shipping_override").isNotNull()).select("product_id")
    current = store.status.read()
    picked = current.join(selection, "product_id", "left_semi")
    store.status.write(C.reset_targets(picked, selection, "product_id",
                                       {"target_dt": ntz(C.EPOCH)}))
    return store.status.read()


# Reference SQL (DuckDB dialect) stating what the jobs above return at the
# default parameters; the tests compare each job with its statement.

HIGH_WATER_MARK_SQL = """
SELECT f.feed, (SELECT max(log_id) FROM change_log c WHERE c.feed = f.feed) high_log_id,
       NULL::TIMESTAMP high_time
FROM (VALUES ('product'), ('offer')) f(feed)
UNION ALL
SELECT 'orders', NULL::BIGINT, (SELECT max(ordered_at) FROM order_lines)
"""

LATEST_BOOKMARK_SQL = """
SELECT f.feed,
       coalesce((SELECT list_max(sent_versions) FROM push_responses p WHERE p.feed = f.feed
                 ORDER BY response_id DESC LIMIT 1), 0)::BIGINT log_id
FROM (VALUES ('marketplace'), ('catalog'), ('places')) f(feed)
"""

LOG_WINDOW_SQL = """
SELECT * FROM change_log
WHERE log_id > (SELECT min(log_id) FROM change_log WHERE logged_at >= TIMESTAMP '2024-10-01 00:00:00')
  AND log_id <= (SELECT max(log_id) FROM change_log)
"""

ORDER_WINDOW_SQL = """
SELECT * FROM order_lines
WHERE ordered_at >= TIMESTAMP '2024-12-01 00:00:00' AND ordered_at < TIMESTAMP '2024-12-31 00:00:00'
"""

COMPACT_CHANGES_SQL = """
SELECT product_id, max(log_id) last_log_id, arg_max(logged_at, log_id) last_logged_at, count(*) changes
FROM change_log WHERE product_id IS NOT NULL GROUP BY product_id
"""

REPARENT_CHANGES_SQL = """
SELECT k product_id, max(log_id) last_log_id FROM (
  SELECT log_id, product_id k FROM change_log WHERE feed = 'offer' AND product_id IS NOT NULL
  UNION ALL
  SELECT log_id, old_product_id FROM change_log WHERE feed = 'offer' AND old_product_id IS NOT NULL)
GROUP BY k
"""

CHANGED_PRODUCTS_SQL = f"""
SELECT * FROM products
WHERE product_id IN (SELECT product_id FROM ({LOG_WINDOW_SQL}) w WHERE product_id IS NOT NULL)
"""

UNLOGGED_PRODUCTS_SQL = """
SELECT product_id, 1::BIGINT version FROM products
WHERE product_id NOT IN (SELECT product_id FROM change_log WHERE product_id IS NOT NULL)
  AND product_id NOT IN (SELECT old_product_id FROM change_log WHERE old_product_id IS NOT NULL)
"""

ELIGIBLE_PRODUCTS_SQL = """
SELECT product_id FROM products WHERE lower(rtrim(model)) = 'grouped' AND description IS NOT NULL
"""

TOMBSTONES_SQL = f"""
SELECT DISTINCT product_id, 0::BIGINT base_product_id, true is_deleted FROM change_log
WHERE product_id IS NOT NULL AND product_id NOT IN ({ELIGIBLE_PRODUCTS_SQL})
"""

PRODUCT_CAPTURE_SQL = """
SELECT product_id, max(logged_at) source_dt, TIMESTAMP '1970-01-01 00:00:00' target_dt,
       (product_id % 64)::INT bucket, '' last_error
FROM change_log
WHERE product_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)
GROUP BY product_id
"""


def _catalog_capture_sql(where: str = "true") -> str:
    return f"""
WITH l AS (SELECT * FROM change_log WHERE {where}),
b AS (SELECT product_id, max(log_id) v FROM l WHERE feed = 'product' AND product_id IS NOT NULL GROUP BY product_id),
o AS (SELECT k product_id, max(log_id) v FROM (
        SELECT log_id, product_id k FROM l WHERE feed = 'offer' AND product_id IS NOT NULL
        UNION ALL
        SELECT log_id, old_product_id FROM l WHERE feed = 'offer' AND old_product_id IS NOT NULL) GROUP BY k),
k AS (SELECT product_id FROM b UNION SELECT product_id FROM o)
SELECT k.product_id, coalesce(b.v, 0)::BIGINT source_base_log_id, coalesce(o.v, 0)::BIGINT source_offer_log_id,
       0::BIGINT target_base_log_id, 0::BIGINT target_offer_log_id
FROM k LEFT JOIN b USING (product_id) LEFT JOIN o USING (product_id)
"""


CATALOG_CAPTURE_SQL = _catalog_capture_sql()

_SPLIT = "(SELECT max(log_id) FROM change_log WHERE logged_at < TIMESTAMP '2024-07-01 00:00:00')"

MERGE_CHANGES_SQL = f"""
WITH s AS ({_catalog_capture_sql(f"log_id <= {_SPLIT}")}),
n AS ({_catalog_capture_sql(f"log_id > {_SPLIT}")})
SELECT product_id,
       greatest(coalesce(s.source_base_log_id, 0), coalesce(n.source_base_log_id, 0)) source_base_log_id,
       greatest(coalesce(s.source_offer_log_id, 0), coalesce(n.source_offer_log_id, 0)) source_offer_log_id,
       coalesce(s.source_base_log_id, 0) target_base_log_id,
       coalesce(s.source_offer_log_id, 0) target_offer_log_id
FROM s FULL JOIN n USING (product_id)
"""

SEED_STATUS_SQL = f"""
WITH c AS ({CATALOG_CAPTURE_SQL})
SELECT * FROM c
UNION ALL
SELECT product_id, 1, 0, 0, 0 FROM ({UNLOGGED_PRODUCTS_SQL}) u
WHERE product_id NOT IN (SELECT product_id FROM c)
"""

ORDER_CAPTURE_SQL = """
SELECT o.product_id, max(l.ordered_at) source_order_updated_on
FROM order_lines l JOIN offers o ON o.offer_id = l.offer_id
WHERE o.product_id IS NOT NULL AND l.ordered_at >= TIMESTAMP '2024-12-01 00:00:00'
  AND l.ordered_at < (SELECT max(ordered_at) FROM order_lines)
GROUP BY o.product_id
"""

INVALIDATE_SQL = f"""
SELECT c.product_id, c.source_dt,
       CASE WHEN c.product_id IN (SELECT product_id FROM offers WHERE shipping_override IS NOT NULL)
            THEN TIMESTAMP '1970-01-01 00:00:00' ELSE c.target_dt END target_dt,
       c.bucket, c.last_error
FROM ({PRODUCT_CAPTURE_SQL}) c
"""

CHANGED_SUMMARY_SQL = f"""
WITH k AS (SELECT product_id FROM ({CHANGED_PRODUCTS_SQL}) c),
t AS ({TOP_OFFERS_SQL}), r AS ({OFFER_ROLLUP_SQL}),
a AS (SELECT t.product_id, count(*)::INT n, list_sort(list(DISTINCT o.seller_id)) s
      FROM t JOIN offers o USING (offer_id) GROUP BY t.product_id)
SELECT k.product_id, coalesce(a.n, 0) offer_count, coalesce(a.s, []) sellers, r.min_price,
       r.order_count, r.order_quantity, r.order_gsv
FROM k JOIN r USING (product_id) LEFT JOIN a USING (product_id)
"""


INDIRECT_CHANGES_SQL = r"""
WITH RECURSIVE up AS (
  SELECT category_id, category_id above FROM categories
  UNION SELECT up.category_id, c.parent_id FROM up JOIN categories c ON c.category_id = up.above WHERE c.parent_id > 0),
s AS (
  SELECT p.product_id, TRY_CAST(trim(x, E' \t\n\r') AS BIGINT) thing
  FROM products p, unnest(string_split(coalesce(p.configurable_with, ''), ',')) t(x) WHERE p.is_configurable = 1
    AND regexp_matches(trim(x, E' \t\n\r'), '^[+-]?[0-9]+$')),
e AS (
  SELECT s.product_id, 'sibling' cause, thing, modified_at moment FROM s JOIN products v ON v.product_id = thing
  WHERE thing <> s.product_id
  UNION ALL SELECT l.product_id, 'category', above, modified_at FROM product_categories l JOIN up USING (category_id)
  JOIN categories c ON c.category_id = above
  UNION ALL SELECT product_id, 'seller', seller_id, s.modified_at FROM offers JOIN sellers s USING (seller_id)
  UNION ALL SELECT product_id, 'review', review_id, added_at FROM reviews
  UNION ALL SELECT product_id, 'review', review_id, modified_at FROM reviews
  UNION ALL SELECT product_id, 'price_end', special_id, try_cast(date_end AS TIMESTAMP)
  FROM special_prices JOIN offers USING (offer_id)
  WHERE regexp_full_match(date_end, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')),
g AS (SELECT product_id FROM change_log WHERE logged_at >= '2024-04-01' AND logged_at < '2024-07-01'
      UNION SELECT old_product_id FROM change_log WHERE logged_at >= '2024-04-01' AND logged_at < '2024-07-01')
SELECT product_id, cause, count(DISTINCT thing) changes, max(moment) last_changed_at,
       product_id IN (SELECT product_id FROM g WHERE product_id IS NOT NULL) logged
FROM e WHERE moment >= '2024-04-01' AND moment < '2024-07-01' AND product_id IN (SELECT product_id FROM products)
GROUP BY product_id, cause
"""


def indirect_document_changes(spark: SparkSession, root: str, window=DEFAULT_QUARTER) -> DataFrame:
    """Products whose document went stale through a sibling, category, seller, review or price end."""
    return indirect_changes(Tables(spark, root), *window)
