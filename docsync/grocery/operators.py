"""Grocery operators: item locations, listings, service areas, cart measures, priorities.

An item's listings, delivery days and storefronts and a zone's areas lie in the
row itself, so they are read with array functions and need no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.functions.text import split_clean
from docsync.functions.time import months_before, ntz
from docsync.session import cut_lineage

# Score of a priority rule: this constant minus the rule's priority.
PRIORITY_BASE = 1000001
# Levels of a grocery hierarchy that take half of their parent's score, in order.
DECAY_LEVELS = (2, 3, 4, 5)
DECAY_FACTOR = 0.5
CART_MONTHS = 2


def _ids(values: Column) -> Column:
    return F.coalesce(values, F.array().cast("array<bigint>"))


def margin(price: Column) -> Column:
    """Price minus the lower of billing price and cost; a null billing price uses cost."""
    basis = F.when(F.col("billing_price") < F.col("cost_price"), F.col("billing_price")).otherwise(F.col("cost_price"))
    return (price - basis).cast("decimal(18,4)")


def discount_percent(display: Column, customer: Column) -> Column:
    """Discount against the display price to one decimal; 0 unless there is a display price."""
    return F.when(display > 0, F.round((display - customer) * 100 / display, 1)).otherwise(F.lit(0)).cast("double")


def first_delivery_days(entries: Column) -> Column:
    """The days of the first active delivery time, 0 when there is none."""
    active = F.filter(entries, lambda e: (e["status"] == 1) & e["days"].isNotNull())
    return F.coalesce(F.get(active, 0)["days"], F.lit(0))


def service_areas(areas: Column, own_place: Column) -> Column:
    """Places of a zone's active areas, ascending and with repeats, then the zone's own place."""
    active = F.transform(F.filter(areas, lambda a: a["status"] == 1), lambda a: a["place_gid"])
    known = F.filter(F.concat(F.sort_array(_ids(active)), F.array(own_place)), lambda p: p.isNotNull())
    return known


def listings_in_use(listings: Column) -> Column:
    """Alternative price listings with a positive serial number, the first of each id."""
    used = F.filter(listings, lambda x: (x["serial_no"] > 0) & x["listing_id"].isNotNull())
    ids = F.transform(used, lambda x: x["listing_id"])
    return F.filter(used, lambda x, i: F.array_position(ids, x["listing_id"]) == i + 1)


def storefront_ids(storefronts: Column) -> Column:
    """Distinct ids of the shelves that show an item, whatever their status and dates."""
    ids = F.filter(F.transform(storefronts, lambda s: s["storefront_id"]), lambda s: s.isNotNull())
    return F.sort_array(F.array_distinct(_ids(ids)))


def zone_places(zones: DataFrame, places: DataFrame) -> DataFrame:
    """Zones whose city, state and country exist, with their names, areas and postal codes."""
    rows = zones
    for kind in ("city", "state", "country"):
        rows = rows.join(places.select(F.col("gid").alias(f"{kind}_gid"), F.col("name").alias(kind)), f"{kind}_gid")
    return rows.select("zone_id", F.col("code").alias("zone_code"), F.col("status").alias("zone_status"),
                       "city", "state", "country", split_clean(F.col("postal_codes"), ";").alias("postal_codes"),
                       service_areas(F.col("areas"), F.col("place_gid")).alias("areas"))


def item_locations(items: DataFrame, zones: DataFrame, places: DataFrame) -> DataFrame:
    """Items placed by the zone of the login that made them; a missing link drops the item."""
    return items.join(zone_places(zones, places), "zone_id")


def trailing_cart(cart: DataFrame, as_of: dt.datetime, months: int = CART_MONTHS) -> DataFrame:
    """Per item, what was put into carts after ``as_of`` minus whole calendar months."""
    return (cart.where(F.col("added_at") > ntz(months_before(as_of, months))).groupBy("item_id")
            .agg(F.countDistinct("order_id").alias("order_count"),
                 F.sum("total_price").cast("decimal(38,4)").alias("gsv"),
                 F.sum("quantity").alias("quantity_sold")))


def with_cart(items: DataFrame, cart: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``items`` with their trailing cart measures, 0 where nothing was bought."""
    return items.join(trailing_cart(cart, as_of), "item_id", "left").fillna(
        0, ["order_count", "quantity_sold"]).withColumn(
        "gsv", F.coalesce("gsv", F.lit(0).cast("decimal(38,4)")))


def order_baskets(cart: DataFrame) -> DataFrame:
    """One row per order: its buyer, state and items with least quantity and highest price."""
    lines = (cart.where(F.col("order_id").isNotNull()).groupBy("order_id", "item_id")
             .agg(F.min("quantity").alias("quantity"), F.max("total_price").alias("total_price"),
                  F.max(F.struct("order_updated_at", "order_status", "user_id")).alias("last")))
    return (lines.groupBy("order_id")
            .agg(F.max("last").alias("last"), F.sum("total_price").cast("decimal(38,4)").alias("order_value"),
                 F.array_sort(F.collect_list(F.struct("item_id", "quantity", "total_price"))).alias("items"))
            .select("order_id", F.col("last.user_id").alias("user_id"),
                    F.lower(F.trim("last.order_status")).alias("order_status"),
                    F.col("last.order_updated_at").alias("order_updated_at"), "order_value", "items"))


def priority_scores(variants: DataFrame) -> DataFrame:
    """(brand_id, category_id, score) of the rules that no zone or area limits.

    A null category is a rule for the whole brand, a null brand one for the whole
    category.  Scopes do not fall back to each other; the best rule counts.
    """
    return (variants.select("brand_id", F.explode("brand_rules").alias("rule"))
            .where("rule.zone_id IS NULL AND rule.area_id IS NULL")
            .groupBy("brand_id", F.col("rule.category_id").alias("category_id"))
            .agg((PRIORITY_BASE - F.min("rule.priority")).cast("double").alias("score")))


def attach_score(rows: DataFrame, scores: DataFrame, brand: Column, category: Column, name: str) -> DataFrame:
    """Add the score of (brand, category) as ``name``, 0 without a rule."""
    rules = scores.select(F.col("brand_id").alias("_brand"), F.col("category_id").alias("_category"),
                          F.col("score").alias("_score"))
    return (rows.join(rules, brand.eqNullSafe(F.col("_brand")) & category.eqNullSafe(F.col("_category")), "left")
            .withColumn(name, F.coalesce("_score", F.lit(0.0))).drop("_brand", "_category", "_score"))


def decayed_priority(nodes: DataFrame, factor: float = DECAY_FACTOR, levels=DECAY_LEVELS) -> DataFrame:
    """For levels 2 to 5 in order, add ``factor`` times the parent's already updated score.

    ``nodes`` has one row per brand (null for none) and category, with parent_id,
    level and category_brand_priority.  A parent without a row adds 0.  Each level
    reads the one before it twice, so it is stored.
    """
    score = F.col("category_brand_priority")
    for level in levels:
        nodes = cut_lineage(nodes)
        parents = nodes.select(F.col("brand_id").alias("_brand"), F.col("category_id").alias("_parent"),
                               score.alias("_score"))
        own = (F.col("level") == level) & F.col("parent_id").eqNullSafe(F.col("_parent"))
        nodes = (nodes.join(parents, own & F.col("brand_id").eqNullSafe(F.col("_brand")), "left")
                 .withColumn("category_brand_priority", score + factor * F.coalesce("_score", F.lit(0.0)))
                 .drop("_brand", "_parent", "_score"))
    return nodes
