"""The grocery document: a variant of a product with the items sold in each zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.functions.text import title_head
from docsync.grocery import operators as G
from docsync.operators.categories import clean_categories, fmcg_hierarchy
from docsync.operators.sales import bought_together
from docsync.plans.params import DEFAULT_AS_OF
from docsync.session import cut_lineage
from docsync.sources.tables import Tables

LEVELS = 5
HIERARCHY_FIELDS = ["level", "category_id", "name", "parent_id", "parent_name", "is_nav", "category_priority",
                    "category_brand_priority"]


def _listed(parents: DataFrame, children: DataFrame, key: str, name: str, record: Column) -> DataFrame:
    """``parents`` with their ``children`` as an ordered array, empty without any."""
    kids = children.groupBy(F.col(key).alias("_key")).agg(F.array_sort(F.collect_list(record)).alias(name))
    return (parents.join(kids, F.col(key) == F.col("_key"), "left").drop("_key")
            .withColumn(name, F.coalesce(name, F.array().cast(kids.schema[name].dataType))))


def category_hierarchy(t: Tables, variants: DataFrame) -> DataFrame:
    """Per product and brand of ``variants``: the categories under the Fmcg anchor, scored.

    The brand-category score of a level takes half of its parent's.  It depends on
    brand and category alone, so it is worked out once for all products.
    """
    scores = cut_lineage(G.priority_scores(t.grocery_variants))
    owners = variants.where("product_id IS NOT NULL").select("product_id", "brand_id").distinct()
    assigned = t.product_categories.distinct().join(owners.select("product_id").distinct(), "product_id", "left_semi")
    rows = cut_lineage(fmcg_hierarchy(assigned, t.categories).join(owners, "product_id"))
    nodes = rows.select("brand_id", "category_id", "parent_id", "level").distinct()
    nodes = G.attach_score(nodes, scores, F.col("brand_id"), F.col("category_id"), "category_brand_priority")
    nodes = G.decayed_priority(nodes).select(F.col("brand_id").alias("_brand"), F.col("category_id").alias("_node"),
                                             "category_brand_priority")
    rows = G.attach_score(rows, scores, F.lit(None).cast("bigint"), F.col("category_id"), "category_priority")
    return (rows.join(nodes, F.col("brand_id").eqNullSafe(F.col("_brand")) & (F.col("category_id") == F.col("_node")))
            .select("product_id", "brand_id", *HIERARCHY_FIELDS))


def item_rows(t: Tables, variants: DataFrame | None, as_of: dt.datetime) -> DataFrame:
    """Located items with prices, listings, areas, cart measures and what is bought along with them."""
    items, cart = t.grocery_items, t.grocery_cart_lines
    if variants is not None:
        items = items.join(variants.select("variant_id"), "variant_id", "left_semi")
        ours = items.select("item_id")
        orders = cart.join(ours, "item_id", "left_semi").select("order_id").distinct()
        mates = bought_together(_as_lines(cart.join(orders, "order_id", "left_semi")), _as_offers(t.grocery_items))
        cart = cart.join(ours, "item_id", "left_semi")
    else:
        mates = bought_together(_as_lines(cart), _as_offers(items))
    along = mates.groupBy(F.col("product_id").alias("item_id")).agg(F.array_sort(F.collect_list(F.struct(
        "rank", F.col("other_product_id").alias("item_id"), "orders_together"))).alias("bought_with"))
    listing = F.transform(G.listings_in_use(F.col("listings")), lambda x: F.struct(
        x["listing_id"].alias("listing_id"), x["serial_no"].alias("serial_no"), x["vendor_id"].alias("vendor_id"),
        x["average_price"].alias("average_price"), x["display_price"].alias("display_price"),
        x["customer_price"].alias("customer_price"), x["status"].alias("status"),
        G.margin(x["customer_price"]).alias("margin"),
        G.discount_percent(x["display_price"], x["customer_price"]).alias("discount_percent")))
    rows = G.with_cart(G.item_locations(items, t.grocery_zones, t.places), cart, as_of).join(along, "item_id", "left")
    return rows.select(
        "item_id", "variant_id", "login_id", "zone_id", "zone_code", "zone_status", "city", "state", "country",
        "postal_codes", "areas", "customer_price", "display_price", G.margin(F.col("customer_price")).alias("margin"),
        G.discount_percent(F.col("display_price"), F.col("customer_price")).alias("discount_percent"),
        "shipping_charge", "deal_text", "max_quantity", "status", "modified_at",
        G.first_delivery_days(F.col("delivery_days")).alias("delivery_days"),
        F.coalesce(listing, F.array()).alias("listings"),
        F.array_distinct(F.coalesce("storefronts", F.array())).alias("storefronts"),
        "order_count", "gsv", "quantity_sold", F.coalesce("bought_with", F.array()).alias("bought_with"))


def _as_lines(cart: DataFrame) -> DataFrame:
    return cart.where("order_id IS NOT NULL").select("order_id", F.col("item_id").alias("offer_id"))


def _as_offers(items: DataFrame) -> DataFrame:
    return items.select(F.col("item_id").alias("offer_id"), F.col("item_id").alias("product_id"))


def grocery_documents(t: Tables, keys: DataFrame | None = None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One document per variant, or per variant named in ``keys`` (variant_id).

    A variant whose product is unknown keeps its items and has no categories.
    Whole orders are not nested, as a best-selling item has too many of them: an
    item lists its ten closest companions, and ``order_baskets`` has the orders.
    """
    variants = t.grocery_variants
    if keys is not None:
        variants = variants.join(keys.select("variant_id").distinct(), "variant_id", "left_semi")
    scores = G.priority_scores(t.grocery_variants)
    docs = G.attach_score(variants, scores, F.col("brand_id"), F.lit(None).cast("bigint"), "brand_priority")
    docs = docs.select("variant_id", "product_id", "code", "title", title_head(F.col("title")).alias("title_head"),
                       "notes", "status", "modified_at", "brand_id", F.trim("brand_name").alias("brand_name"),
                       "brand_priority", F.reverse(F.coalesce("media", F.array())).alias("media"))
    assigned = t.product_categories.distinct().join(clean_categories(t.categories), "category_id")
    docs = _listed(docs, assigned, "product_id", "categories",
                   F.struct("category_id", "name", "parent_id", "parent_name", "is_nav"))
    tree = (category_hierarchy(t, variants).groupBy("product_id", "brand_id")
            .agg(F.array_sort(F.collect_list(F.struct(*HIERARCHY_FIELDS))).alias("category_hierarchy"))
            .select(F.col("product_id").alias("_product"), F.col("brand_id").alias("_brand"), "category_hierarchy"))
    docs = docs.join(tree, (F.col("product_id") == F.col("_product")) & F.col("brand_id").eqNullSafe(F.col("_brand")),
                     "left").drop("_product", "_brand")
    docs = docs.withColumn("category_hierarchy", F.coalesce("category_hierarchy", F.array()))
    levels = [F.filter("category_hierarchy", lambda c, n=n: (c["level"] == n) & (c["is_nav"] == 1))
              .alias(f"category_l{n}") for n in range(1, LEVELS + 1)]
    items = item_rows(t, None if keys is None else variants, as_of)
    fields = [c for c in items.columns if c != "variant_id"]
    items = items.groupBy("variant_id").agg(
        F.median("customer_price").cast("double").alias("price"), F.max("display_price").cast("double").alias("display"),
        F.array_sort(F.collect_list(F.struct(*fields))).alias("items"))
    price, display = F.coalesce("price", F.lit(0.0)), F.coalesce("display", F.lit(0.0))
    return docs.select("*", *levels).join(items, "variant_id", "left").select(
        *docs.columns, *[f"category_l{n}" for n in range(1, LEVELS + 1)],
        price.alias("default_customer_price"), display.alias("default_display_price"),
        F.when(display > 0, (display - price) * 100 / display).otherwise(0.0).alias("default_discount_percent"),
        F.coalesce("items", F.array()).alias("items"))
