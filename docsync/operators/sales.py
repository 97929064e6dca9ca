"""Sales measures over order lines: trailing windows, baskets, margins."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from docsync.functions.time import months_before, ntz
from docsync.session import cut_lineage

TRAILING_SALES_DAYS = 7
TRAILING_CART_MONTHS = 2


def unique_lines(lines: DataFrame) -> DataFrame:
    """Order lines with full-row copies removed (copies share their line_id)."""
    return lines.dropDuplicates(["line_id"])


def recent_lines(lines: DataFrame, as_of: dt.datetime, days: int = TRAILING_SALES_DAYS) -> DataFrame:
    """Order lines ordered after ``as_of - days``, copies included (no upper bound)."""
    return lines.where(F.col("ordered_at") > ntz(as_of - dt.timedelta(days=days)))


def _line_discount_pct():
    price = F.col("price")
    pct = F.when(price == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.lit(100.0) * F.col("discount").cast("double"),
                     (price + F.col("discount")).cast("double")))
    return F.coalesce(pct, F.lit(0.0))


def trailing_sales(offers: DataFrame, lines: DataFrame, as_of: dt.datetime,
                   days: int = TRAILING_SALES_DAYS, keep: Sequence[str] = ()) -> DataFrame:
    """Per offer, sales of lines ordered after ``as_of - days`` (no upper bound).

    Lines are aggregated per offer before they meet the offers, so nothing
    multiplies the sums; the distinct-order count is planned by Spark as a
    two-level aggregation over (offer, order), which spreads a hot offer.
    Columns of the offers to ``keep`` stay beside the sales.
    """
    window = unique_lines(recent_lines(lines, as_of, days))
    agg = window.groupBy("offer_id").agg(
        F.countDistinct("order_id").alias("order_count"),
        F.sum("quantity").alias("order_quantity"),
        F.sum("price").alias("order_gsv"),
        F.sum("discount").alias("order_discount_amount"),
        F.sum("points_earned").alias("order_loyalty_earned"),
        F.max("ordered_at").alias("order_last_dt"),
        # In decimals, as a sum of doubles depends on their order.
        F.avg(_line_discount_pct().cast("decimal(30,12)")).cast("double").alias("order_discount_pct_avg"),
    )
    j = offers.select("offer_id", *keep).join(agg, "offer_id", "left")
    return j.select(
        "offer_id", *keep,
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("order_quantity", F.lit(0)).cast("bigint").alias("order_quantity"),
        F.coalesce("order_gsv", F.lit(0)).cast("decimal(38,4)").alias("order_gsv"),
        F.coalesce("order_discount_amount", F.lit(0)).cast("decimal(38,4)")
        .alias("order_discount_amount"),
        F.coalesce("order_loyalty_earned", F.lit(0)).cast("bigint").alias("order_loyalty_earned"),
        "order_last_dt",
        F.coalesce("order_discount_pct_avg", F.lit(0.0)).alias("order_discount_pct_avg"),
    )


def trailing_cart(offers: DataFrame, lines: DataFrame, as_of: dt.datetime,
                  months: int = TRAILING_CART_MONTHS) -> DataFrame:
    """Per offer, cart activity after ``as_of`` minus whole calendar months."""
    start = ntz(months_before(as_of, months))
    window = unique_lines(lines.where(F.col("ordered_at") > start))
    agg = window.groupBy("offer_id").agg(
        F.countDistinct("order_id").alias("order_count"),
        F.sum("price").alias("gsv"),
        F.sum("quantity").alias("quantity_sold"))
    j = offers.select("offer_id").join(agg, "offer_id", "left")
    return j.select(
        "offer_id",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("gsv", F.lit(0)).cast("decimal(38,4)").alias("gsv"),
        F.coalesce("quantity_sold", F.lit(0)).cast("bigint").alias("quantity_sold"))


def order_margin(sales: DataFrame, offers: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """gsv / quantity - transfer_price when all three are positive, else 0.

    Without ``offers`` the sales hold the transfer price, and their columns to ``keep`` stay.
    """
    j = sales if offers is None else offers.select("offer_id", "transfer_price").join(
        sales.select("offer_id", "order_gsv", "order_quantity"), "offer_id", "left")
    gsv = F.col("order_gsv").cast("double")
    qty = F.col("order_quantity").cast("double")
    tp = F.col("transfer_price").cast("double")
    margin = F.when((gsv > 0) & (qty > 0) & (tp > 0), gsv / qty - tp).otherwise(F.lit(0.0))
    return j.select("offer_id", *keep, margin.alias("order_margin"))


def order_baskets(lines: DataFrame) -> DataFrame:
    """Per (offer, order): min quantity, max price, latest order time, and the
    distinct offers of the whole order (the offer itself included).

    Orders are small (a handful of lines), so the basket is one bounded
    collect per order, joined back to the (offer, order) rows.
    """
    # Repeated lines change no minimum, maximum or set, so they need no removal.
    per_pair = lines.groupBy("order_id", "offer_id").agg(
        F.min("quantity").alias("quantity"),
        F.max("price").alias("offer_price"),
        F.max("ordered_at").alias("ordered_at"))
    per_order = per_pair.groupBy("order_id").agg(
        F.max("ordered_at").alias("ordered_at"),
        F.array_sort(F.collect_set("offer_id")).alias("item_set"))
    return per_pair.drop("ordered_at").join(per_order, "order_id").select(
        "offer_id", "order_id", "quantity", "offer_price", "ordered_at", "item_set")


def bought_together(lines: DataFrame, offers: DataFrame, k: int = 10) -> DataFrame:
    """For each product the ``k`` others that most orders hold along with it.

    An order counts once for each pair of its products, whatever its lines.
    Pairs are counted in one direction and mirrored afterwards.  The products of
    the orders are stored once, for the pairs and for the orders of each product.
    """
    owners = offers.where(F.col("product_id").isNotNull()).select("offer_id", "product_id")
    held = cut_lineage(lines.select("order_id", "offer_id").join(owners, "offer_id")
                       .select("order_id", "product_id").distinct())
    # Both sides keep their column names, so that one shuffle by order serves them both.
    pairs = (held.alias("a").join(held.alias("b"), F.expr("a.order_id = b.order_id AND a.product_id < b.product_id"))
             .groupBy("a.product_id", F.col("b.product_id").alias("other_product_id"))
             .agg(F.count("*").alias("orders_together")))
    both = pairs.unionByName(pairs.select(F.col("other_product_id").alias("product_id"),
                                          F.col("product_id").alias("other_product_id"), "orders_together"))
    order = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "other_product_id")
    totals = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(totals, "product_id")
            .select("product_id", "other_product_id", "rank", "orders_together",
                    (F.col("orders_together") / F.col("orders")).alias("share")))


def product_orders(offers: DataFrame, lines: DataFrame, as_of: dt.datetime, days: int = TRAILING_SALES_DAYS) -> DataFrame:
    """(product_id, order_id, quantity, price) of the lines ordered after ``as_of - days``."""
    recent = unique_lines(recent_lines(lines, as_of, days))
    orders = recent.groupBy("offer_id", "order_id").agg(F.sum("quantity").alias("quantity"), F.sum("price").alias("price"))
    return (orders.join(offers.where("product_id IS NOT NULL").select("offer_id", "product_id"), "offer_id")
            .groupBy("product_id", "order_id").agg(F.sum("quantity").alias("quantity"), F.sum("price").alias("price")))
