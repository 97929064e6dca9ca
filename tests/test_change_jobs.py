"""Change-log jobs compared with reference SQL, plus capture run properties."""

from __future__ import annotations

import datetime as dt

import pytest

from docsync.operators import capture as K
from docsync.operators import changes as C
from docsync.plans import change_jobs as J
from docsync.session import new_run_dir
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_views

CASES = {
    "high_water_mark": (J.high_water_mark, J.HIGH_WATER_MARK_SQL),
    "latest_bookmark": (J.latest_bookmark, J.LATEST_BOOKMARK_SQL),
    "log_window_scan": (J.log_window_scan, J.LOG_WINDOW_SQL),
    "order_window_scan": (J.order_window_scan, J.ORDER_WINDOW_SQL),
    "compact_changes": (J.compact_changes, J.COMPACT_CHANGES_SQL),
    "offer_reparent_changes": (J.offer_reparent_changes, J.REPARENT_CHANGES_SQL),
    "changed_products_scan": (J.changed_products_scan, J.CHANGED_PRODUCTS_SQL),
    "unlogged_products": (J.unlogged_products, J.UNLOGGED_PRODUCTS_SQL),
    "eligible_marketplace_products": (J.eligible_marketplace_products, J.ELIGIBLE_PRODUCTS_SQL),
    "marketplace_tombstones": (J.marketplace_tombstones, J.TOMBSTONES_SQL),
    "product_change_capture": (J.product_change_capture, J.PRODUCT_CAPTURE_SQL),
    "catalog_change_capture": (J.catalog_change_capture, J.CATALOG_CAPTURE_SQL),
    "merge_changes": (J.merge_changes, J.MERGE_CHANGES_SQL),
    "seed_status": (J.seed_status, J.SEED_STATUS_SQL),
    "order_change_capture": (J.order_change_capture, J.ORDER_CAPTURE_SQL),
    "invalidate_by_query": (J.invalidate_by_query, J.INVALIDATE_SQL),
    "changed_product_offer_summary": (J.changed_product_offer_summary, J.CHANGED_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    df = job(spark, root)
    want = duck_rows(duck_views(root), sql, df.columns)
    assert_same_rows(spark_rows(df), want, name)


def test_record_run_counts(spark, sf001):
    con = duck_views(sf001)
    got = {r.feed: r for r in J.record_run(spark, sf001).collect()}
    base_hi, base_n = con.execute(
        "SELECT coalesce(max(log_id), 0), count(DISTINCT product_id) FROM change_log WHERE feed = 'product'").fetchone()
    offer_hi = con.execute("SELECT coalesce(max(log_id), 0) FROM change_log WHERE feed = 'offer'").fetchone()[0]
    offer_n = len(con.execute(J.REPARENT_CHANGES_SQL).fetchall())
    assert (got["base"].log_id, got["base"].recs) == (base_hi, base_n)
    assert (got["offer"].log_id, got["offer"].recs) == (offer_hi, offer_n)
    assert got["base"].time_ms >= 0 and got["offer"].time_ms >= 0


def _log(spark, rows):
    return spark.createDataFrame(rows, "log_id bigint, feed string, product_id bigint, "
                                       "old_product_id bigint, offer_id bigint, logged_at timestamp_ntz")


def test_scan_bounds(spark):
    log = _log(spark, [(i, "product", i, None, None, dt.datetime(2024, 1, i)) for i in (1, 2, 3)])
    assert sorted(r.log_id for r in C.log_range_scan(log, 1, 3).collect()) == [2, 3]
    got = C.time_range_scan(log, "logged_at", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3))
    assert sorted(r.log_id for r in got.collect()) == [1, 2]


def test_reparent_marks_old_and_new(spark):
    t = dt.datetime(2024, 1, 1)
    log = _log(spark, [(5, "offer", 2, 1, 9, t), (6, "offer", 2, None, 9, t), (7, "offer", 3, 3, 9, t)])
    got = sorted((r.product_id, r.last_log_id) for r in C.reparent_changes(log).collect())
    assert got == [(1, 5), (2, 6), (3, 7)]


def test_capture_replay_and_bookmarks(spark):
    t = dt.datetime(2024, 1, 1)
    log = _log(spark, [(1, "product", 1, None, None, t), (2, "offer", 2, 1, 5, t),
                       (3, "product", 1, None, None, t)])
    products = spark.createDataFrame([(1,), (2,)], "product_id bigint")
    store = K.StatusStore(spark, new_run_dir(spark, "test_capture"), K.CATALOG_STATUS)
    first = K.capture_catalog(store, log)
    before = sorted(store.status.read().collect())
    again = K.capture_catalog(store, log)
    assert sorted(store.status.read().collect()) == before
    assert first["base"]["recs"] == 1 and again["base"]["recs"] == 0
    assert store.ledger.latest("base") == 3 and store.ledger.latest("offer") == 2
    # A range replayed from the start changes nothing either: sources only rise.
    replay = K.StatusStore(spark, store.path, K.CATALOG_STATUS)
    K.seed_missing(replay, store.status.read())
    assert sorted(store.status.read().collect()) == before
    pstore = K.StatusStore(spark, new_run_dir(spark, "test_capture_p"), K.PRODUCT_STATUS)
    K.capture_products(pstore, log, products)
    assert {r.product_id for r in pstore.status.read().collect()} == {1, 2}


def test_bookmark_is_latest_run_not_highest(spark):
    from docsync.store import Ledger
    ledger = Ledger(spark, new_run_dir(spark, "test_ledger"))
    ledger.append(spark.createDataFrame([("f", 9, 1)], "feed string, log_id bigint, run_stamp bigint"))
    ledger.append(spark.createDataFrame([("f", 5, 2)], "feed string, log_id bigint, run_stamp bigint"))
    assert ledger.latest("f") == 5 and ledger.latest("g") is None
