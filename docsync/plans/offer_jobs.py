"""Named jobs over offers, sellers, special prices and order lines.

Each job takes a session and the folder holding the source tables and
returns a DataFrame; the parameters default to the values in
``docsync.plans.params``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docsync.operators import offers as O
from docsync.operators import pricing as P
from docsync.operators import products as PR
from docsync.operators import sales as S
from docsync.operators.price_timeline import price_timeline
from docsync.plans.params import DEFAULT_AS_OF, DEFAULT_YEAR
from docsync.sources.tables import Tables


def offer_trailing_sales(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Last week's sales per offer: orders, quantity, value, discount, points, time."""
    t = Tables(spark, root)
    return S.trailing_sales(t.offers, t.order_lines, as_of)


def offer_trailing_cart(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Two calendar months of cart activity per offer, zero when none."""
    t = Tables(spark, root)
    return S.trailing_cart(t.offers, t.order_lines, as_of)


def offer_order_margin(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-unit margin of an offer's recent sales over its transfer price."""
    t = Tables(spark, root)
    return S.order_margin(S.trailing_sales(t.offers, t.order_lines, as_of), t.offers)


def offer_order_baskets(spark: SparkSession, root: str) -> DataFrame:
    """For each (offer, order): quantity, price, time and the offers bought together."""
    return S.order_baskets(Tables(spark, root).order_lines)


def unexpired_special_prices(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Special prices still valid at ``as_of`` (open-ended or ending later)."""
    return P.unexpired_prices(Tables(spark, root).special_prices, as_of)


def offer_price_classes(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Effective flash, promo and selling prices per offer."""
    return P.price_classes(P.unexpired_prices(Tables(spark, root).special_prices, as_of))


def offer_price_lists(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All valid flash, promo and selling prices of each offer, with dates and priority."""
    t = Tables(spark, root)
    return P.price_lists(t.offers, P.unexpired_prices(t.special_prices, as_of))


def _lowest(t: Tables, as_of) -> DataFrame:
    return P.lowest_price(t.offers, P.price_classes(P.unexpired_prices(t.special_prices, as_of)))


def offer_lowest_price(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lowest current price of each offer."""
    return _lowest(Tables(spark, root), as_of)


def cod_denied_sellers(spark: SparkSession, root: str) -> DataFrame:
    """CRM seller ids on the stored cash-on-delivery deny lists."""
    return P.cod_denied_sellers(Tables(spark, root).settings)


def offer_cod_eligibility(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cash on delivery per offer: lowest price below the limit, seller not denied."""
    t = Tables(spark, root)
    return P.cod_eligibility(_lowest(t, as_of), t.offers, t.sellers,
                             P.cod_denied_sellers(t.settings))


def offer_discount_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Default and promo discount percents and take rate per offer."""
    return P.discount_metrics(Tables(spark, root).offers)


def offer_margins(spark: SparkSession, root: str) -> DataFrame:
    """Offer price minus the lower of billing price and cost."""
    return P.margins(Tables(spark, root).offers)


def offer_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Two fixed price entries per offer: default and promo."""
    offers = Tables(spark, root).offers
    return P.offer_schedule(offers, P.discount_metrics(offers))


def offer_master_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Deletion state, transfer price, COD prior and effective shipping charge per offer."""
    t = Tables(spark, root)
    return P.master_overlay(t.offers, t.products)


def seller_next_day_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Next-day delivery flag and city per seller."""
    return O.next_day_delivery(Tables(spark, root).sellers)


def offer_seller_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Seller fields and next-day flags on every offer."""
    t = Tables(spark, root)
    return O.seller_enrichment(t.offers, t.sellers)


def seller_phone_lists(spark: SparkSession, root: str) -> DataFrame:
    """Clean phone number lists per seller."""
    return PR.phone_lists(Tables(spark, root).sellers)


def top_offers_per_product(spark: SparkSession, root: str, k: int = O.OFFERS_PER_PRODUCT) -> DataFrame:
    """At most ``k`` offers per product, active first, then highest id."""
    return O.top_offers(Tables(spark, root).offers, k)


def rollup_for(t: Tables, products: DataFrame, offers: DataFrame, as_of) -> DataFrame:
    """Offer roll-up restricted to ``products`` and ``offers`` (already narrowed)."""
    top = O.top_offers(offers)
    kept = offers.join(top.select("offer_id"), "offer_id", "left_semi")
    lines = t.order_lines.join(kept.select("offer_id"), "offer_id", "left_semi")
    sales = S.trailing_sales(kept, lines, as_of)
    margin = S.order_margin(sales, kept)
    specials = t.special_prices.join(kept.select("offer_id"), "offer_id", "left_semi")
    low = P.lowest_price(kept, P.price_classes(P.unexpired_prices(specials, as_of)))
    return O.offer_rollup(products, top, sales, margin, low)


def product_offer_rollup(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per product: summed sales, latest order time, max discount and margin, lowest price."""
    t = Tables(spark, root)
    return rollup_for(t, t.products, t.offers, as_of)


def product_default_prices(spark: SparkSession, root: str) -> DataFrame:
    """Exact median offer price, highest list price and the discount between them."""
    t = Tables(spark, root)
    return O.default_prices(t.products, t.offers)


def product_default_prices_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median offer price for very large offer sets."""
    t = Tables(spark, root)
    return O.default_prices_approx(t.products, t.offers)


def product_review_stats(spark: SparkSession, root: str) -> DataFrame:
    """Average rating, count and latest edit of approved reviews per product."""
    t = Tables(spark, root)
    return PR.review_stats(t.products, t.reviews)


def product_approved_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Approved reviews nested per product."""
    t = Tables(spark, root)
    return PR.approved_reviews(t.products, t.reviews)


def product_active_seller_names(spark: SparkSession, root: str) -> DataFrame:
    """Seller names of each product's active top offers."""
    t = Tables(spark, root)
    return O.active_seller_names(t.products, O.top_offers(t.offers), t.offers, t.sellers)


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the jobs above return at the default parameters.  The tests compare
# each job with its statement.

_DEDUPED_LINES_SQL = "SELECT DISTINCT * FROM order_lines"

TRAILING_SALES_SQL = f"""
WITH l AS ({_DEDUPED_LINES_SQL}), w AS (SELECT * FROM l WHERE ordered_at > TIMESTAMP '2024-12-25 00:00:00'),
a AS (
  SELECT offer_id, count(DISTINCT order_id) oc, sum(quantity) q, sum(price) g, sum(discount) d,
         sum(points_earned) p, max(ordered_at) t,
         avg(coalesce(CASE WHEN price = 0 THEN 0.0
                           ELSE 100.0 * discount::DOUBLE / nullif((price + discount)::DOUBLE, 0) END, 0.0)) pct
  FROM w GROUP BY offer_id)
SELECT o.offer_id, coalesce(oc, 0)::BIGINT order_count, coalesce(q, 0)::BIGINT order_quantity,
       coalesce(g, 0)::DECIMAL(38,4) order_gsv, coalesce(d, 0)::DECIMAL(38,4) order_discount_amount,
       coalesce(p, 0)::BIGINT order_loyalty_earned, t order_last_dt, coalesce(pct, 0.0) order_discount_pct_avg
FROM offers o LEFT JOIN a USING (offer_id)
"""

TRAILING_CART_SQL = f"""
WITH l AS ({_DEDUPED_LINES_SQL}),
a AS (SELECT offer_id, count(DISTINCT order_id) oc, sum(price) g, sum(quantity) q
      FROM l WHERE ordered_at > TIMESTAMP '2024-11-01 00:00:00' GROUP BY offer_id)
SELECT o.offer_id, coalesce(oc, 0)::BIGINT order_count, coalesce(g, 0)::DECIMAL(38,4) gsv,
       coalesce(q, 0)::BIGINT quantity_sold
FROM offers o LEFT JOIN a USING (offer_id)
"""

ORDER_MARGIN_SQL = f"""
WITH s AS ({TRAILING_SALES_SQL})
SELECT o.offer_id,
       CASE WHEN s.order_gsv > 0 AND s.order_quantity > 0 AND o.transfer_price > 0
            THEN s.order_gsv::DOUBLE / s.order_quantity - o.transfer_price::DOUBLE ELSE 0.0 END order_margin
FROM offers o JOIN s USING (offer_id)
"""

ORDER_BASKETS_SQL = f"""
WITH l AS ({_DEDUPED_LINES_SQL}),
p AS (SELECT offer_id, order_id, min(quantity) quantity, max(price) offer_price FROM l GROUP BY offer_id, order_id),
o AS (SELECT order_id, max(ordered_at) ordered_at, list_sort(list(DISTINCT offer_id)) item_set FROM l GROUP BY order_id)
SELECT p.offer_id, p.order_id, p.quantity, p.offer_price, o.ordered_at, o.item_set
FROM p JOIN o USING (order_id)
"""

UNEXPIRED_PRICES_SQL = """
SELECT special_id, offer_id, price, priority, date_start,
       CASE WHEN date_end = '0000-00-00 00:00:00' THEN NULL
            ELSE try_strptime(date_end, '%Y-%m-%d %H:%M:%S') END date_end_at,
       coalesce(date_end = '0000-00-00 00:00:00', false) open_ended, flash_sale_id, is_promo_price
FROM special_prices
WHERE date_end = '0000-00-00 00:00:00'
   OR try_strptime(date_end, '%Y-%m-%d %H:%M:%S') > TIMESTAMP '2025-01-01 00:00:00'
"""

PRICE_CLASSES_SQL = f"""
WITH v AS ({UNEXPIRED_PRICES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY offer_id ORDER BY priority, price, special_id) rn FROM v),
k AS (SELECT *, CASE WHEN coalesce(flash_sale_id, 0) <> 0 THEN 'flash'
                     WHEN coalesce(is_promo_price, 0) <> 0 THEN 'promo' ELSE 'selling' END cls
      FROM r WHERE rn <= 100 AND price > 0),
e AS (SELECT *, row_number() OVER (PARTITION BY offer_id, cls
                                   ORDER BY priority DESC, price DESC, special_id DESC) rd FROM k)
SELECT offer_id,
       max(price) FILTER (WHERE cls = 'flash' AND rd = 1) flash_price,
       max(flash_sale_id) FILTER (WHERE cls = 'flash' AND rd = 1) flash_sale_id,
       max(price) FILTER (WHERE cls = 'promo' AND rd = 1) promo_price,
       max(price) FILTER (WHERE cls = 'selling' AND rd = 1) selling_price,
       (count(*) FILTER (WHERE cls = 'flash'))::INT n_flash,
       (count(*) FILTER (WHERE cls = 'promo'))::INT n_promo,
       (count(*) FILTER (WHERE cls = 'selling'))::INT n_selling
FROM e GROUP BY offer_id
"""

LOWEST_PRICE_SQL = f"""
WITH c AS ({PRICE_CLASSES_SQL})
SELECT o.offer_id,
       CASE WHEN o.list_price IS NULL THEN NULL
            ELSE least(o.list_price, coalesce(c.flash_price, o.list_price),
                       coalesce(c.promo_price, o.list_price), coalesce(c.selling_price, o.list_price))
       END::DECIMAL(18,4) min_price
FROM offers o LEFT JOIN c USING (offer_id)
"""

COD_DENIED_SELLERS_SQL = """
SELECT DISTINCT unnest(regexp_extract_all(value, 'i:([0-9]+);s:[0-9]+:"[^"]*";', 1))::BIGINT crm_seller_id
FROM settings WHERE kind = 'config_cod_sellers' AND trim(coalesce(value, '')) <> ''
"""

COD_ELIGIBILITY_SQL = f"""
WITH lp AS ({LOWEST_PRICE_SQL}), d AS ({COD_DENIED_SELLERS_SQL})
SELECT o.offer_id,
       CASE WHEN lp.min_price IS NULL THEN NULL
            ELSE trunc(lp.min_price) < 12000
                 AND NOT EXISTS (SELECT 1 FROM sellers s JOIN d ON d.crm_seller_id = s.crm_seller_id
                                 WHERE s.seller_id = o.seller_id) END is_cod
FROM offers o JOIN lp USING (offer_id)
"""

DISCOUNT_METRICS_SQL = """
SELECT offer_id,
       CASE WHEN list_price > 0 THEN 100.0 * (list_price - offer_price)::DOUBLE / list_price::DOUBLE ELSE 0.0 END default_discount_percent,
       CASE WHEN list_price > 0 THEN 100.0 * (list_price - promo_price)::DOUBLE / list_price::DOUBLE ELSE 0.0 END promo_discount_percent,
       CASE WHEN transfer_price > 0 THEN 100.0 * (offer_price - transfer_price)::DOUBLE / transfer_price::DOUBLE ELSE 0.0 END take_rate
FROM offers
"""

MARGINS_SQL = """
SELECT offer_id,
       (offer_price - CASE WHEN billing_price < cost_price THEN billing_price ELSE cost_price END)::DECIMAL(18,4) margin
FROM offers
"""

SCHEDULE_SQL = f"""
WITH m AS ({DISCOUNT_METRICS_SQL})
SELECT o.offer_id, [
  {{'name': 'default', 'discount_percent': m.default_discount_percent, 'price': o.offer_price,
    'valid_from': TIMESTAMP '1970-01-01 00:00:00', 'valid_thru': TIMESTAMP '9999-12-31 00:00:00'}},
  {{'name': 'promo', 'discount_percent': m.promo_discount_percent, 'price': o.promo_price,
    'valid_from': o.promo_from, 'valid_thru': o.promo_to}}] offers
FROM offers o JOIN m USING (offer_id)
"""

MASTER_OVERLAY_SQL = """
SELECT o.offer_id,
       (o.is_deleted = 1 OR o.product_id IS NULL OR p.product_id IS NULL OR p.is_deleted = 1) is_deleted,
       o.transfer_price, o.is_cod > 0 is_cod_apriori, coalesce(o.shipping_override, o.shipping_charge) shipping_charge
FROM offers o LEFT JOIN products p ON p.product_id = o.product_id
"""

NEXT_DAY_DELIVERY_SQL = """
SELECT seller_id, CASE WHEN starts_with(seller_name, 'NDD ') THEN 1 ELSE 0 END is_ndd,
       CASE WHEN starts_with(seller_name, 'NDD ') THEN substr(seller_name, 5) END ndd_city
FROM sellers
"""

SELLER_ENRICHMENT_SQL = f"""
WITH n AS ({NEXT_DAY_DELIVERY_SQL})
SELECT o.offer_id, o.seller_id, s.store_name, s.seller_name, s.city, s.crm_seller_id,
       coalesce(n.is_ndd, 0) is_ndd, n.ndd_city
FROM offers o LEFT JOIN sellers s ON s.seller_id = o.seller_id LEFT JOIN n ON n.seller_id = s.seller_id
"""

PHONE_LISTS_SQL = r"""
SELECT seller_id,
       list_filter(list_transform(string_split(coalesce(phones, ''), ','),
                                  lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                   lambda x: x <> '') phone_list
FROM sellers
"""

TOP_OFFERS_SQL = """
SELECT product_id, offer_id, rank, status FROM (
  SELECT product_id, offer_id, status,
         row_number() OVER (PARTITION BY product_id ORDER BY status DESC, offer_id DESC)::INT rank
  FROM offers WHERE product_id IS NOT NULL) WHERE rank <= 100
"""

OFFER_ROLLUP_SQL = f"""
WITH t AS ({TOP_OFFERS_SQL}), s AS ({TRAILING_SALES_SQL}), m AS ({ORDER_MARGIN_SQL}), lp AS ({LOWEST_PRICE_SQL}),
a AS (
  SELECT t.product_id, sum(s.order_count) oc, sum(s.order_quantity) q, sum(s.order_gsv) g,
         sum(s.order_loyalty_earned) p, max(s.order_last_dt) t, max(s.order_discount_pct_avg) pct,
         max(coalesce(m.order_margin, 0.0)) mg, min(lp.min_price) mp
  FROM t JOIN s USING (offer_id) JOIN m USING (offer_id) JOIN lp USING (offer_id) GROUP BY t.product_id)
SELECT p.product_id, coalesce(oc, 0)::BIGINT order_count, coalesce(q, 0)::BIGINT order_quantity,
       coalesce(g, 0)::DECIMAL(38,4) order_gsv, coalesce(a.p, 0)::BIGINT order_loyalty_earned,
       t order_last_dt, coalesce(pct, 0.0) order_discount_pct_avg, coalesce(mg, 0.0) order_margin,
       mp::DECIMAL(18,4) min_price
FROM products p LEFT JOIN a USING (product_id)
"""

DEFAULT_PRICES_SQL = """
WITH a AS (SELECT product_id, median(offer_price::DOUBLE) c, max(list_price)::DOUBLE d
           FROM offers WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.product_id, coalesce(c, 0.0) default_customer_price, coalesce(d, 0.0) default_display_price,
       CASE WHEN coalesce(d, 0.0) > 0 THEN (coalesce(d, 0.0) - coalesce(c, 0.0)) * 100.0 / coalesce(d, 0.0)
            ELSE 0.0 END default_discount_percent
FROM products p LEFT JOIN a USING (product_id)
"""

REVIEW_STATS_SQL = """
WITH a AS (SELECT product_id, avg(rating) r, count(*) n, max(modified_at) m
           FROM reviews WHERE status = 1 GROUP BY product_id)
SELECT p.product_id, r avg_rating, coalesce(n, 0)::BIGINT review_count, m max_review_modified_dt
FROM products p LEFT JOIN a USING (product_id)
"""

APPROVED_REVIEWS_SQL = """
WITH a AS (SELECT product_id,
                  list({'id': review_id, 'author': author, 'text': text, 'rating': rating,
                        'added_at': added_at, 'modified_at': modified_at} ORDER BY review_id) rs
           FROM reviews WHERE status = 1 GROUP BY product_id)
SELECT p.product_id, coalesce(rs, []) reviews, len(coalesce(rs, []))::INT n_reviews
FROM products p LEFT JOIN a USING (product_id)
"""

ACTIVE_SELLER_NAMES_SQL = f"""
WITH t AS ({TOP_OFFERS_SQL}),
a AS (SELECT t.product_id, list(s.seller_name ORDER BY t.rank) names
      FROM t JOIN offers o USING (offer_id) LEFT JOIN sellers s ON s.seller_id = o.seller_id
      WHERE t.status = 1 GROUP BY t.product_id)
SELECT p.product_id, coalesce(names, []) seller_names FROM products p LEFT JOIN a USING (product_id)
"""


BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT l.order_id, o.product_id FROM order_lines l JOIN offers o USING (offer_id)
              WHERE o.product_id IS NOT NULL),
pairs AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT product_id, other_product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, other_product_id) AS rank,
       orders_together,
       orders_together / (SELECT count(*) FROM held h WHERE h.product_id = pairs.product_id) AS share
FROM pairs QUALIFY rank <= 10
"""


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For each product, the ten others most often bought in the same orders."""
    t = Tables(spark, root)
    return S.bought_together(t.order_lines, t.offers)


PRICE_TIMELINE_SQL = r"""
WITH r AS (
  SELECT offer_id, price, priority, special_id,
         CASE WHEN coalesce(flash_sale_id, 0) <> 0 THEN 1 WHEN coalesce(is_promo_price, 0) <> 0 THEN 2 ELSE 3 END kind,
         greatest(coalesce(date_start, TIMESTAMP '2024-01-01'), TIMESTAMP '2024-01-01') since,
         least(CASE WHEN date_end = '0000-00-00 00:00:00' THEN TIMESTAMP '9999-12-31'
                    WHEN regexp_full_match(date_end, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                    THEN try_cast(date_end AS TIMESTAMP) END, TIMESTAMP '2025-01-01') until,
         date_end
  FROM special_prices WHERE price > 0),
ok AS (SELECT * FROM r WHERE since < until AND (date_end = '0000-00-00 00:00:00' OR (
         regexp_full_match(date_end, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND try_cast(date_end AS TIMESTAMP) IS NOT NULL))),
m AS (SELECT offer_id, TIMESTAMP '2024-01-01' moment FROM offers UNION SELECT offer_id, since FROM ok
      UNION SELECT offer_id, until FROM ok WHERE until < TIMESTAMP '2025-01-01'),
k AS (SELECT m.offer_id, moment, arg_max(price, (priority, price, special_id)) price
      FROM m JOIN ok ON ok.offer_id = m.offer_id AND since <= moment AND moment < until GROUP BY m.offer_id, moment, kind),
p AS (SELECT m.offer_id, m.moment, least(any_value(list_price), min(k.price)) price
      FROM m JOIN offers o ON o.offer_id = m.offer_id LEFT JOIN k ON k.offer_id = m.offer_id AND k.moment = m.moment
      WHERE list_price IS NOT NULL GROUP BY m.offer_id, m.moment),
c AS (SELECT * FROM p QUALIFY lag(price) OVER (PARTITION BY offer_id ORDER BY moment) IS DISTINCT FROM price)
SELECT offer_id, moment valid_from,
       coalesce(lead(moment) OVER (PARTITION BY offer_id ORDER BY moment), TIMESTAMP '2025-01-01') valid_to, price
FROM c
"""


def offer_price_timeline(spark: SparkSession, root: str, year=DEFAULT_YEAR) -> DataFrame:
    """Each offer's lowest price over a year, as periods that do not overlap."""
    t = Tables(spark, root)
    return price_timeline(t.offers, t.special_prices, *year)

_PRICE_LIST = """coalesce((
    SELECT list({{{fields}}} ORDER BY priority NULLS FIRST, price, special_id)
    FROM valid v WHERE v.offer_id = o.offer_id AND v.class = '{name}'), [])"""
_DATED = "'price': price, 'start_date': date_start, 'end_date': end_date, 'priority': priority"

PRICE_LISTS_SQL = f"""
WITH valid AS (
    SELECT *, CASE WHEN NOT open_ended THEN date_end_at END end_date,
           CASE WHEN coalesce(flash_sale_id, 0) <> 0 THEN 'flash' WHEN coalesce(is_promo_price, 0) <> 0 THEN 'promo'
                ELSE 'selling' END class
    FROM ({UNEXPIRED_PRICES_SQL}) WHERE price > 0)
SELECT offer_id, {_PRICE_LIST.format(name="flash", fields="'id': flash_sale_id, " + _DATED)} flash_sales,
       {_PRICE_LIST.format(name="promo", fields=_DATED)} promo_prices,
       {_PRICE_LIST.format(name="selling", fields=_DATED)} selling_prices
FROM offers o
"""
