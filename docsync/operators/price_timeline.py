"""The lowest price of each offer over a span of time, as periods without overlap.

The moments at which an offer's special prices start or end cut the span into
steps.  A special price that runs for many steps is entered under a few aligned
blocks of 1, 2, 4, ... steps, and each step looks at the blocks above it.  So the
work grows with the special prices of an offer, not with their square.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsync.functions.time import ntz
from docsync.operators.pricing import end_time
from docsync.session import cut_lineage

KINDS = ("flash", "promo", "selling")
# Aligned blocks that make up the steps from ``first`` up to, not including, ``stop``.  None is longer than these
# steps, so the last level is the number of binary digits of their count, less one.
_BLOCKS = """filter(flatten(transform(
    transform(sequence(0, length(bin(stop - first)) - 1), k -> struct(k AS level, shiftright(first + shiftleft(1L, k) - 1, k) AS low,
                                               shiftright(stop, k) AS high)),
    b -> array(IF(b.low < b.high AND b.low % 2 = 1, struct(b.level AS level, b.low AS block), NULL),
               IF(b.low + b.low % 2 < b.high AND b.high % 2 = 1, struct(b.level AS level, b.high - 1 AS block), NULL)))),
    x -> x IS NOT NULL)"""


def price_timeline(offers: DataFrame, specials: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """(offer_id, valid_from, valid_to, price) for every offer with a list price.

    The price is the least of the list price and, among the special prices then
    running, the last flash, promo and selling price by (priority, price,
    special_id).  Periods are as long as the price stays the same.
    """
    low, high = ntz(start), ntz(end)
    priced = offers.where("list_price IS NOT NULL").select("offer_id", "list_price")
    kind = (F.when(F.coalesce("flash_sale_id", F.lit(0)) != 0, "flash")
            .when(F.coalesce("is_promo_price", F.lit(0)) != 0, "promo").otherwise("selling"))
    running = cut_lineage(
        specials.where("price > 0").where(end_time(F.col("date_end")).isNotNull()).select(
            "offer_id", kind.alias("kind"), F.struct("priority", "price", "special_id").alias("special"),
            F.greatest(F.coalesce("date_start", low), low).alias("since"),
            F.least(end_time(F.col("date_end")), high).alias("until"))
        .where("since < until").join(priced.select("offer_id"), "offer_id", "left_semi"))
    moments = (priced.select("offer_id", low.alias("at")).unionByName(running.select("offer_id", F.col("since").alias("at")))
               .unionByName(running.select("offer_id", F.col("until").alias("at"))).distinct())
    by_time = Window.partitionBy("offer_id").orderBy("at")
    # The steps after an offer's first moment are the most that a special price can run for.
    longest = F.count("*").over(Window.partitionBy("offer_id")) - 1
    steps = cut_lineage(moments.select("offer_id", "at", (F.row_number().over(by_time) - 1).cast("long").alias("step"),
                                       (F.length(F.bin(longest)) - 1).alias("top_level")))
    starts, ends = steps.alias("starts"), steps.alias("ends")
    best = (running.alias("r").join(starts, F.expr("r.offer_id = starts.offer_id AND since = starts.at"))
            .join(ends, F.expr("r.offer_id = ends.offer_id AND until = ends.at"))
            .select("r.offer_id", "kind", "special", F.col("starts.step").alias("first"), F.col("ends.step").alias("stop"))
            .select("offer_id", "kind", "special", F.explode(F.expr(_BLOCKS)).alias("b"))
            .groupBy("offer_id", "b.level", "b.block")
            .agg(*[F.max(F.when(F.col("kind") == kind, F.col("special"))).alias(kind) for kind in KINDS]))
    shown = steps.where(F.col("at") < high)
    above = shown.select("offer_id", "step", F.explode(F.expr(
        "transform(sequence(0, top_level), k -> struct(k AS level, shiftright(step, k) AS block))")).alias("b"))
    lowest = (above.select("offer_id", "step", "b.level", "b.block").join(best, ["offer_id", "level", "block"])
              .groupBy("offer_id", "step").agg(*[F.max(kind).alias(kind) for kind in KINDS])
              .select("offer_id", "step", F.least(*[F.col(kind)["price"] for kind in KINDS]).alias("special_price")))
    prices = (shown.join(lowest, ["offer_id", "step"], "left").join(priced, "offer_id")
              .select("offer_id", "at", F.least("list_price", "special_price").alias("price")))
    changes = prices.withColumn("before", F.lag("price").over(by_time)).where("before IS NULL OR before <> price")
    return changes.select("offer_id", F.col("at").alias("valid_from"),
                          F.coalesce(F.lead("at").over(by_time), high).alias("valid_to"), "price")
