"""Grocery jobs: one function of (spark, root) for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.grocery import documents as D
from docsync.grocery import operators as G
from docsync.plans.params import DEFAULT_AS_OF
from docsync.sources.tables import Tables

ITEM_CATALOG_SQL = """
WITH z AS (
  SELECT z.zone_id, c.name city, s.name state, n.name country,
         list_filter(list_transform(string_split(coalesce(postal_codes, ''), ';'),
                                    lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '') postal_codes,
         list_filter(list_concat(list_sort(list_transform(list_filter(coalesce(areas, []), lambda a: a.status = 1),
                                                          lambda a: a.place_gid)), [place_gid]),
                     lambda g: g IS NOT NULL) areas
  FROM grocery_zones z JOIN places c ON c.gid = z.city_gid JOIN places s ON s.gid = z.state_gid
  JOIN places n ON n.gid = z.country_gid),
c AS (
  SELECT item_id, count(DISTINCT order_id) order_count, sum(total_price) gsv, sum(quantity) quantity_sold
  FROM grocery_cart_lines WHERE added_at > TIMESTAMP '2024-11-01 00:00:00' GROUP BY item_id),
e AS (
  SELECT item_id, x.listing_id, x.customer_price listing_price
  FROM (SELECT item_id, unnest(listings) x, generate_subscripts(listings, 1) place FROM grocery_items)
  WHERE x.serial_no > 0 AND x.listing_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id, x.listing_id ORDER BY place) = 1),
i AS (SELECT *, CASE WHEN billing_price < cost_price THEN billing_price ELSE cost_price END basis FROM grocery_items)
SELECT i.item_id, e.listing_id, variant_id, zone_id, city, state, country, customer_price, display_price,
       customer_price - basis margin,
       CASE WHEN display_price > 0
            THEN round((100 * (display_price - customer_price))::DOUBLE / display_price::DOUBLE, 1) ELSE 0 END discount_percent,
       listing_price, listing_price - basis listing_margin, coalesce(order_count, 0) order_count,
       coalesce(gsv, 0) gsv, coalesce(quantity_sold, 0) quantity_sold, postal_codes, areas,
       coalesce(list_filter(coalesce(delivery_days, []), lambda d: d.status = 1 AND d.days IS NOT NULL)[1].days, 0) delivery_days,
       list_sort(list_distinct(list_transform(coalesce(storefronts, []), lambda s: s.storefront_id))) storefronts
FROM i JOIN z USING (zone_id) LEFT JOIN e USING (item_id) LEFT JOIN c USING (item_id)
"""


def grocery_item_catalog(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every item with a known place, once per alternative price listing in use."""
    t = Tables(spark, root)
    rows = G.with_cart(G.item_locations(t.grocery_items, t.grocery_zones, t.places), t.grocery_cart_lines, as_of)
    rows = rows.select("*", F.explode_outer(G.listings_in_use(F.col("listings"))).alias("listing"))
    price = F.col("listing.customer_price")
    return rows.select(
        "item_id", "listing.listing_id", "variant_id", "zone_id", "city", "state", "country", "customer_price",
        "display_price", G.margin(F.col("customer_price")).alias("margin"),
        G.discount_percent(F.col("display_price"), F.col("customer_price")).alias("discount_percent"),
        price.alias("listing_price"), G.margin(price).alias("listing_margin"), "order_count", "gsv", "quantity_sold",
        "postal_codes", "areas", G.first_delivery_days(F.col("delivery_days")).alias("delivery_days"),
        G.storefront_ids(F.col("storefronts")).alias("storefronts"))


def item_delivery_locations(spark: SparkSession, root: str) -> DataFrame:
    """Where each item is delivered: its login's zone, city, state and country."""
    t = Tables(spark, root)
    return G.item_locations(t.grocery_items, t.grocery_zones, t.places).select(
        "item_id", "login_id", "zone_id", "zone_code", "zone_status", "city", "state", "country")


def alternate_listings(spark: SparkSession, root: str) -> DataFrame:
    """Every item with its alternative price listings; items without one have a row, too."""
    rows = Tables(spark, root).grocery_items.select("*", F.explode_outer(G.listings_in_use(F.col("listings"))).alias("x"))
    return rows.select("item_id", "x.listing_id", "x.serial_no", "x.vendor_id", "x.average_price", "x.display_price",
                       "x.customer_price", G.margin(F.col("x.customer_price")).alias("margin"),
                       F.when(F.col("x").isNotNull(), G.discount_percent(F.col("x.display_price"), F.col(
                           "x.customer_price"))).alias("discount_percent"), "x.status")


def zone_service_areas(spark: SparkSession, root: str) -> DataFrame:
    """The places that each delivery zone serves, its own place last."""
    return Tables(spark, root).grocery_zones.select(
        "zone_id", G.service_areas(F.col("areas"), F.col("place_gid")).alias("areas"))


def first_delivery_days(spark: SparkSession, root: str) -> DataFrame:
    """The delivery time shown for each item."""
    return Tables(spark, root).grocery_items.select(
        "item_id", G.first_delivery_days(F.col("delivery_days")).alias("delivery_days"))


def brand_category_priority(spark: SparkSession, root: str) -> DataFrame:
    """Search scores of every brand, of every category, and of each brand in its categories.

    A null category_id marks a brand's own score, a null brand_id a category's.
    """
    t = Tables(spark, root)
    none = F.lit(None).cast("bigint")
    brands = t.grocery_variants.where("brand_id IS NOT NULL").select("brand_id", "product_id").distinct()
    pairs = brands.join(t.product_categories, "product_id").select("brand_id", "category_id")
    scopes = (brands.select("brand_id", none.alias("category_id"))
              .unionByName(t.categories.select(none.alias("brand_id"), "category_id")).unionByName(pairs).distinct())
    return G.attach_score(scopes, G.priority_scores(t.grocery_variants), F.col("brand_id"), F.col("category_id"), "score")


def decayed_category_priority(spark: SparkSession, root: str) -> DataFrame:
    """Category trees of the grocery products, levels two to five taking half of their parent's score."""
    t = Tables(spark, root)
    return D.category_hierarchy(t, t.grocery_variants)


def grocery_order_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Every grocery order with the items bought in it."""
    return G.order_baskets(Tables(spark, root).grocery_cart_lines)


def grocery_documents(spark: SparkSession, root: str) -> DataFrame:
    """Search documents of all grocery variants."""
    return D.grocery_documents(Tables(spark, root))
