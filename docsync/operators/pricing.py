"""Offer prices: special-price validity and classes, discounts, margins, COD."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from docsync.functions.time import ntz

from docsync.functions.php import php_array_ints

# Text of the zero date, which marks an open-ended special price.
ZERO_DATE = "0000-00-00 00:00:00"
# Highest number of special prices considered per offer.
SPECIALS_PER_OFFER = 100
# Lowest price (truncated) at which cash on delivery is refused.
COD_PRICE_LIMIT = 12000
DEFAULT_VALID_FROM = dt.datetime(1970, 1, 1)
DEFAULT_VALID_THRU = dt.datetime(9999, 12, 31)


def end_time(text: Column) -> Column:
    """When a special price ends: the zero date is the end of time, unreadable text is null."""
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(text == ZERO_DATE, ntz(DEFAULT_VALID_THRU)).when(shaped, text.try_cast("timestamp_ntz"))


def unexpired_prices(specials: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Special prices open-ended or ending after ``as_of``; start dates are ignored."""
    open_ended = F.coalesce(F.col("date_end") == F.lit(ZERO_DATE), F.lit(False))
    end_at = F.when(~open_ended, end_time(F.col("date_end")))
    rows = specials.select(
        "special_id", "offer_id", "price", "priority", "date_start",
        end_at.alias("date_end_at"), open_ended.alias("open_ended"),
        "flash_sale_id", "is_promo_price")
    return rows.where(F.col("open_ended") | (F.col("date_end_at") > ntz(as_of)))


def _class_of_price() -> Column:
    flash = F.coalesce(F.col("flash_sale_id"), F.lit(0)) != 0
    promo = F.coalesce(F.col("is_promo_price"), F.lit(0)) != 0
    return F.when(flash, "flash").when(promo, "promo").otherwise("selling")


def price_lists(offers: DataFrame, valid: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per offer, all valid flash, promo and selling prices with their dates and priority.

    Each list is in order of priority, price and special_id, and empty without
    a price above 0.  An open-ended price has no end date.  Columns of the
    offers to ``keep`` stay beside the lists.
    """
    end = F.when(~F.col("open_ended"), F.col("date_end_at"))
    entry = F.struct("priority", "price", "special_id", F.col("flash_sale_id").alias("id"),
                     F.col("date_start").alias("start_date"), end.alias("end_date"))
    priced = valid.where(F.col("price") > 0).select("offer_id", _class_of_price().alias("class"), entry.alias("entry"))
    lists = priced.groupBy("offer_id").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("class") == name, F.col("entry")))).alias(name)
        for name in ("flash", "promo", "selling")])

    def shown(name: str, fields: list[str]) -> Column:
        return F.transform(name, lambda e: F.struct(*[e[f].alias(f) for f in fields]))

    dated = ["price", "start_date", "end_date", "priority"]
    columns = {"flash_sales": shown("flash", ["id", *dated]), "promo_prices": shown("promo", dated),
               "selling_prices": shown("selling", dated)}
    j = offers.select("offer_id", *keep).join(lists, "offer_id", "left").select(
        "offer_id", *keep, *[c.alias(name) for name, c in columns.items()])
    return j.select("offer_id", *keep, *[F.coalesce(c, F.array().cast(j.schema[c].dataType)).alias(c) for c in columns])


def price_classes(valid: DataFrame, per_offer: int | None = SPECIALS_PER_OFFER) -> DataFrame:
    """Per offer, the effective flash, promo and selling price among its valid rows.

    The first ``per_offer`` rows (all, if None) in (priority, price, special_id)
    order are kept (Spark limits each group before the shuffle), non-positive
    prices are dropped, and each class takes its last row in that order.
    """
    if per_offer is not None:
        order = Window.partitionBy("offer_id").orderBy("priority", "price", "special_id")
        valid = valid.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_offer)
    priced = valid.where(F.col("price").isNotNull() & (F.col("price") > 0))
    key = F.struct("priority", "price", "special_id")

    def last_of(name, value):
        return F.max_by(F.when(F.col("_class") == name, value),
                        F.when(F.col("_class") == name, key))

    return priced.withColumn("_class", _class_of_price()).groupBy("offer_id").agg(
        last_of("flash", F.col("price")).alias("flash_price"),
        last_of("flash", F.col("flash_sale_id")).alias("flash_sale_id"),
        last_of("promo", F.col("price")).alias("promo_price"),
        last_of("selling", F.col("price")).alias("selling_price"),
        F.count_if(F.col("_class") == "flash").cast("int").alias("n_flash"),
        F.count_if(F.col("_class") == "promo").cast("int").alias("n_promo"),
        F.count_if(F.col("_class") == "selling").cast("int").alias("n_selling"),
    )


def lowest_price(offers: DataFrame, classes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Least of the list price and the effective special prices that exist.

    Columns of either table to ``keep`` stay beside it.
    """
    j = offers.select("offer_id", "list_price", *[c for c in keep if c in offers.columns and c != "list_price"]).join(classes, "offer_id", "left")
    low = F.when(F.col("list_price").isNotNull(),
                 F.least("list_price", "flash_price", "promo_price", "selling_price"))
    return j.select("offer_id", *keep, low.cast("decimal(18,4)").alias("min_price"))


def cod_denied_sellers(settings: DataFrame, part: str = "keys") -> DataFrame:
    """CRM seller ids on the cash-on-delivery deny list.

    The lists are PHP-serialised flat arrays; by default their keys are read,
    as the source system did, with ``part='values'`` reading the values.
    """
    rows = settings.where((F.col("kind") == "config_cod_sellers")
                          & (F.trim(F.coalesce("value", F.lit(""))) != ""))
    return (rows.select(F.explode(php_array_ints(F.col("value"), part)).alias("crm_seller_id"))
            .distinct())


def cod_eligibility(low: DataFrame, offers: DataFrame | None, sellers: DataFrame | None,
                    denied: DataFrame, limit: int = COD_PRICE_LIMIT, keep: Sequence[str] = ()) -> DataFrame:
    """Cash on delivery: truncated lowest price below ``limit`` and seller not denied.

    The deny list is a small settings-derived table; Spark broadcasts it when
    its measured size is under the broadcast threshold.  Without ``offers`` and
    ``sellers``, ``low`` holds the crm_seller_id beside the price, and its
    columns to ``keep`` stay.
    """
    flags = denied.withColumn("_denied", F.lit(True))
    if offers is None:
        j = low.join(flags, "crm_seller_id", "left")
    else:
        crm = offers.select("offer_id", "seller_id").join(
            sellers.select("seller_id", "crm_seller_id"), "seller_id", "left")
        j = low.join(crm.join(flags, "crm_seller_id", "left").select("offer_id", "_denied"), "offer_id", "left")
    trunc = F.when(F.col("min_price") >= 0, F.floor("min_price")).otherwise(F.ceil("min_price"))
    price_ok = trunc < F.lit(limit)
    is_cod = F.when(F.col("min_price").isNull(), F.lit(None).cast("boolean")) \
        .otherwise(price_ok & F.col("_denied").isNull())
    return j.select("offer_id", *keep, is_cod.alias("is_cod"))


def discount_metrics(offers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Default and promo discount against the list price, take rate over transfer price.

    Columns to ``keep`` stay beside them.
    """
    lp, op, pp, tp = (F.col(c) for c in ("list_price", "offer_price", "promo_price",
                                          "transfer_price"))
    # As SQL CASE: a NULL or non-positive denominator gives 0, a NULL numerator NULL.
    default = F.when(lp > 0, F.lit(100.0) * (lp - op).cast("double") / lp.cast("double")) \
        .otherwise(F.lit(0.0))
    promo = F.when(lp > 0, F.lit(100.0) * (lp - pp).cast("double") / lp.cast("double")) \
        .otherwise(F.lit(0.0))
    take = F.when(tp > 0, F.lit(100.0) * (op - tp).cast("double") / tp.cast("double")) \
        .otherwise(F.lit(0.0))
    return offers.select("offer_id", *keep, default.alias("default_discount_percent"),
                         promo.alias("promo_discount_percent"), take.alias("take_rate"))


def margins(offers: DataFrame) -> DataFrame:
    """Offer price minus the lower of billing price and cost (NULL cost gives NULL)."""
    billing, cost = F.col("billing_price"), F.col("cost_price")
    basis = F.when(billing < cost, billing).otherwise(cost)
    return offers.select("offer_id", (F.col("offer_price") - basis).cast("decimal(18,4)")
                         .alias("margin"))


def offer_schedule(offers: DataFrame, metrics: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Two price entries per offer: 'default' (always valid) and 'promo' (even if NULL).

    Without ``metrics`` the offers hold them already.  Columns to ``keep`` stay beside the entries.
    """
    j = offers if metrics is None else offers.select(
        "offer_id", *keep, *[c for c in ("offer_price", "promo_price", "promo_from", "promo_to") if c not in keep]) \
        .join(metrics, "offer_id", "left")

    def entry(name, pct, price, start, end):
        return F.struct(F.lit(name).alias("name"), pct.cast("double").alias("discount_percent"),
                        price.cast("decimal(18,4)").alias("price"),
                        start.cast("timestamp_ntz").alias("valid_from"),
                        end.cast("timestamp_ntz").alias("valid_thru"))

    return j.select("offer_id", *keep, F.array(
        entry("default", F.col("default_discount_percent"), F.col("offer_price"),
              ntz(DEFAULT_VALID_FROM), ntz(DEFAULT_VALID_THRU)),
        entry("promo", F.col("promo_discount_percent"), F.col("promo_price"),
              F.col("promo_from"), F.col("promo_to")),
    ).alias("offers"))


def master_overlay(offers: DataFrame, products: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deletion state from offer and product, transfer price, COD prior, shipping charge.

    Columns of the offers to ``keep`` stay beside them.
    """
    present = products.select("product_id", F.col("is_deleted").alias("_p_deleted"),
                              F.lit(True).alias("_p_found"))
    j = offers.join(present, "product_id", "left")
    deleted = ((F.col("is_deleted") == 1) | F.col("product_id").isNull()
               | F.col("_p_found").isNull() | (F.col("_p_deleted") == 1))
    return j.select(
        "offer_id", *keep, F.coalesce(deleted, F.lit(False)).alias("is_deleted"), "transfer_price",
        (F.col("is_cod") > 0).alias("is_cod_apriori"),
        F.coalesce("shipping_override", "shipping_charge").alias("shipping_charge"))
