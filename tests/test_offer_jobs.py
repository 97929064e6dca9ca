"""Offer and product measures compared with reference SQL at sf0.01, plus edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from docsync.operators import pricing as P
from docsync.operators import sales as S
from docsync.plans import offer_jobs as J
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_views

CASES = {
    "offer_trailing_sales": (J.offer_trailing_sales, J.TRAILING_SALES_SQL),
    "offer_trailing_cart": (J.offer_trailing_cart, J.TRAILING_CART_SQL),
    "offer_order_margin": (J.offer_order_margin, J.ORDER_MARGIN_SQL),
    "offer_order_baskets": (J.offer_order_baskets, J.ORDER_BASKETS_SQL),
    "unexpired_special_prices": (J.unexpired_special_prices, J.UNEXPIRED_PRICES_SQL),
    "offer_price_classes": (J.offer_price_classes, J.PRICE_CLASSES_SQL),
    "offer_price_lists": (J.offer_price_lists, J.PRICE_LISTS_SQL),
    "offer_lowest_price": (J.offer_lowest_price, J.LOWEST_PRICE_SQL),
    "cod_denied_sellers": (J.cod_denied_sellers, J.COD_DENIED_SELLERS_SQL),
    "offer_cod_eligibility": (J.offer_cod_eligibility, J.COD_ELIGIBILITY_SQL),
    "offer_discount_metrics": (J.offer_discount_metrics, J.DISCOUNT_METRICS_SQL),
    "offer_margins": (J.offer_margins, J.MARGINS_SQL),
    "offer_schedule": (J.offer_schedule, J.SCHEDULE_SQL),
    "offer_master_overlay": (J.offer_master_overlay, J.MASTER_OVERLAY_SQL),
    "seller_next_day_delivery": (J.seller_next_day_delivery, J.NEXT_DAY_DELIVERY_SQL),
    "offer_seller_enrichment": (J.offer_seller_enrichment, J.SELLER_ENRICHMENT_SQL),
    "seller_phone_lists": (J.seller_phone_lists, J.PHONE_LISTS_SQL),
    "top_offers_per_product": (J.top_offers_per_product, J.TOP_OFFERS_SQL),
    "product_offer_rollup": (J.product_offer_rollup, J.OFFER_ROLLUP_SQL),
    "product_default_prices": (J.product_default_prices, J.DEFAULT_PRICES_SQL),
    "product_review_stats": (J.product_review_stats, J.REVIEW_STATS_SQL),
    "product_approved_reviews": (J.product_approved_reviews, J.APPROVED_REVIEWS_SQL),
    "product_active_seller_names": (J.product_active_seller_names, J.ACTIVE_SELLER_NAMES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    df = job(spark, root)
    want = duck_rows(duck_views(root), sql, df.columns)
    assert_same_rows(spark_rows(df), want, name)


def _offers(spark, rows):
    cols = ("offer_id bigint, product_id bigint, seller_id bigint, list_price decimal(18,4), "
            "offer_price decimal(18,4), transfer_price decimal(18,4), cost_price decimal(18,4), "
            "billing_price decimal(18,4), promo_price decimal(18,4), status int")
    return spark.createDataFrame(rows, cols)


def test_margin_null_rules(spark):
    offers = _offers(spark, [(1, 1, 1, None, Decimal(10), None, Decimal(7), Decimal(6), None, 1),
                             (2, 1, 1, None, Decimal(10), None, Decimal(7), None, None, 1),
                             (3, 1, 1, None, Decimal(10), None, None, Decimal(6), None, 1)])
    got = {r.offer_id: r.margin for r in P.margins(offers).collect()}
    assert got == {1: Decimal("4.0000"), 2: Decimal("3.0000"), 3: None}


def test_discounts_and_take_rate(spark):
    offers = _offers(spark, [(1, 1, 1, Decimal(200), Decimal(150), Decimal(120), None, None, None, 1),
                             (2, 1, 1, Decimal(0), Decimal(150), None, None, None, None, 1)])
    got = {r.offer_id: (r.default_discount_percent, r.take_rate)
           for r in P.discount_metrics(offers).collect()}
    assert got == {1: (25.0, 25.0), 2: (0.0, 0.0)}


def test_last_price_wins_and_lowest(spark):
    specials = spark.createDataFrame(
        [(1, 7, Decimal(80), 1, None, "0000-00-00 00:00:00", None, None),
         (2, 7, Decimal(90), 2, None, "0000-00-00 00:00:00", 0, 0)],
        "special_id bigint, offer_id bigint, price decimal(18,4), priority int, "
        "date_start timestamp_ntz, date_end string, flash_sale_id bigint, is_promo_price int")
    classes = P.price_classes(P.unexpired_prices(specials, dt.datetime(2025, 1, 1)))
    offers = _offers(spark, [(7, 1, 1, Decimal(100), Decimal(95), None, None, None, None, 1)])
    low = P.lowest_price(offers, classes).collect()[0]
    assert classes.collect()[0].selling_price == Decimal(90)
    assert low.min_price == Decimal(90)


def test_validity_ends(spark):
    as_of = dt.datetime(2025, 1, 1)
    specials = spark.createDataFrame(
        [(1, 7, Decimal(1), 1, None, "0000-00-00 00:00:00", None, None),
         (2, 7, Decimal(1), 1, None, None, None, None),
         (3, 7, Decimal(1), 1, None, "2025-01-01 00:00:00", None, None),
         (4, 7, Decimal(1), 1, dt.datetime(2026, 1, 1), "2026-02-01 00:00:00", None, None)],
        "special_id bigint, offer_id bigint, price decimal(18,4), priority int, "
        "date_start timestamp_ntz, date_end string, flash_sale_id bigint, is_promo_price int")
    kept = sorted(r.special_id for r in P.unexpired_prices(specials, as_of).collect())
    assert kept == [1, 4]


def test_cod_limit_and_deny_list(spark):
    low = spark.createDataFrame([(1, Decimal("11999.99")), (2, Decimal(12000)), (3, Decimal(10)),
                                 (4, Decimal(10)), (5, None)], "offer_id bigint, min_price decimal(18,4)")
    offers = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 3), (5, 1)], "offer_id bigint, seller_id bigint")
    sellers = spark.createDataFrame([(1, 50), (2, 99), (3, None)], "seller_id bigint, crm_seller_id bigint")
    denied = spark.createDataFrame([(99,)], "crm_seller_id bigint")
    got = {r.offer_id: r.is_cod for r in P.cod_eligibility(low, offers, sellers, denied).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True, 5: None}


def test_deny_list_keys_or_values(spark):
    settings = spark.createDataFrame(
        [(1, "config_cod_sellers", None, 'a:2:{i:0;s:2:"17";i:1;s:2:"42";}'),
         (2, "config_cod_sellers", None, "   "), (3, "config_cod_sellers", None, None)],
        "setting_id bigint, kind string, field string, value string")
    keys = sorted(r.crm_seller_id for r in P.cod_denied_sellers(settings).collect())
    values = sorted(r.crm_seller_id for r in P.cod_denied_sellers(settings, "values").collect())
    assert keys == [0, 1] and values == [17, 42]


def test_sales_margin_and_discount(spark):
    lines = spark.createDataFrame(
        [(1, 10, 5, 2, Decimal(90), Decimal(10), 3, "complete", dt.datetime(2024, 12, 30)),
         (1, 10, 5, 2, Decimal(90), Decimal(10), 3, "complete", dt.datetime(2024, 12, 30))],
        "line_id bigint, order_id bigint, offer_id bigint, quantity int, price decimal(18,4), "
        "discount decimal(18,4), points_earned int, order_status string, ordered_at timestamp_ntz")
    offers = _offers(spark, [(5, 1, 1, None, None, Decimal(30), None, None, None, 1)])
    sales = S.trailing_sales(offers, lines, dt.datetime(2025, 1, 1))
    row = sales.collect()[0]
    assert row.order_gsv == Decimal(90) and abs(row.order_discount_pct_avg - 10.0) < 1e-9
    assert S.order_margin(sales, offers).collect()[0].order_margin == pytest.approx(15.0)


def test_basket_includes_itself(spark):
    lines = spark.createDataFrame(
        [(1, 1, 7, 2, Decimal(5), None, None, "complete", dt.datetime(2024, 1, 1)),
         (2, 1, 7, 5, Decimal(6), None, None, "complete", dt.datetime(2024, 1, 1)),
         (3, 1, 9, 1, Decimal(7), None, None, "complete", dt.datetime(2024, 1, 1))],
        "line_id bigint, order_id bigint, offer_id bigint, quantity int, price decimal(18,4), "
        "discount decimal(18,4), points_earned int, order_status string, ordered_at timestamp_ntz")
    got = {r.offer_id: (r.quantity, r.item_set) for r in S.order_baskets(lines).collect()}
    assert got[7] == (2, [7, 9])


def test_approx_median_within_rank_error(spark, sf001):
    exact = {r.product_id: r for r in J.product_default_prices(spark, sf001).collect()}
    approx = {r.product_id: r for r in J.product_default_prices_approx(spark, sf001).collect()}
    offers = [r for r in spark.read.parquet(f"{sf001}/offers.parquet").collect()
              if r.product_id is not None and r.offer_price is not None]
    by_product = {}
    for r in offers:
        by_product.setdefault(r.product_id, []).append(float(r.offer_price))
    for pid, row in approx.items():
        prices = sorted(by_product.get(pid, []))
        if not prices:
            assert row.default_customer_price == 0.0
            continue
        n = len(prices)
        v = row.default_customer_price
        lo = prices.index(v) + 1
        hi = n - prices[::-1].index(v)
        mid = (n + 1) / 2
        # With an even count of distinct prices no element sits at rank
        # (n+1)/2; the nearest elements are half a rank away.
        slack = 0.01 * n + 0.5
        assert lo - slack - 1e-9 <= mid <= hi + slack + 1e-9, pid
        assert row.default_display_price == exact[pid].default_display_price


def test_bought_together_joins_lines_and_offers_once(spark):
    """Repeated lines, lines without an order and offers without a product included."""
    offers = spark.createDataFrame([(10, 1), (11, 1), (20, 2), (30, 3), (40, 4), (50, None)], "offer_id long, product_id long")
    lines = spark.createDataFrame(
        [(1, 10), (1, 10), (1, 20), (2, 10), (2, 11), (2, 20), (2, 30), (3, 11), (3, 50), (3, 99), (4, 40),
         (None, 10), (None, 10), (None, 20), (5, None)], "order_id long, offer_id long")
    pairs = S.bought_together(lines, offers)
    assert sorted(map(tuple, pairs.collect())) == [
        (1, 2, 1, 2, 2 / 4), (1, 3, 2, 1, 1 / 4), (2, 1, 1, 2, 2 / 3), (2, 3, 2, 1, 1 / 3), (3, 1, 1, 1, 1.0), (3, 2, 2, 1, 1.0)]
    assert "offer_id" not in pairs._jdf.queryExecution().optimizedPlan().toString()
    assert S.bought_together(lines.where("order_id > 9"), offers).count() == 0
