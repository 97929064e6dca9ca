"""Price periods on small made-up offers, overlapping special prices included."""

from __future__ import annotations

import datetime as dt
import random

from docsync.operators.price_timeline import price_timeline

START, END = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
SPECIAL = ("special_id long, offer_id long, price int, priority int, date_start timestamp_ntz, date_end string, "
           "flash_sale_id long, is_promo_price int")


def _periods(spark, offers, specials):
    offers = spark.createDataFrame(offers, "offer_id long, list_price int")
    rows = price_timeline(offers, spark.createDataFrame(specials, SPECIAL), START, END).collect()
    return sorted((r.offer_id, r.valid_from, r.valid_to, int(r.price)) for r in rows)


def test_one_selling_price_splits_the_year(spark):
    march, april = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
    got = _periods(spark, [(1, 100), (2, None), (3, 50)], [
        (1, 1, 80, 0, march, str(april), None, 0), (2, 2, 80, 0, march, str(april), None, 0),
        (3, 3, 10, 0, march, None, 5, 0), (4, 3, 60, 0, None, "0000-00-00 00:00:00", None, 0)])
    assert got == [(1, START, march, 100), (1, march, april, 80), (1, april, END, 100), (3, START, END, 50)]


def test_many_overlapping_prices_match_a_plain_sweep(spark):
    draw = random.Random(3)
    day = dt.timedelta(days=1)
    specials = []
    for n in range(150):
        since = START + day * draw.randrange(-20, 366)
        specials.append((n, 1, draw.randrange(-5, 90), draw.randrange(4), since, str(since + day * draw.randrange(60)),
                         draw.choice([None, 0, 7]), draw.choice([None, 0, 1])))
    want = []
    for n in range(366):
        now, best = START + day * n, {}
        for s in specials:
            if s[2] > 0 and s[4] <= now < dt.datetime.fromisoformat(s[5]):
                kind = "flash" if s[6] else "promo" if s[7] else "selling"
                best[kind] = max(best.get(kind, (-1, 0, 0)), (s[3], s[2], s[0]))
        price = min([85, *(b[1] for b in best.values())])
        if want and want[-1][3] == price:
            want[-1] = (1, want[-1][1], now + day, price)
        else:
            want.append((1, now, now + day, price))
    assert _periods(spark, [(1, 85)], specials) == want


def test_repeated_offers_and_rows_without_an_offer(spark):
    march, april = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
    got = _periods(spark, [(1, 100), (1, 100), (2, 40), (None, 7)], [
        (1, 1, 80, None, march, str(april), None, None), (1, 1, 80, None, march, str(april), None, None),
        (None, 2, 30, 1, START, str(END), 4, 1), (3, 9, 10, 0, march, str(april), None, 0),
        (4, None, 5, 0, march, str(april), None, 0), (5, 1, None, 9, march, str(april), None, 0)])
    assert got == [(1, START, march, 100), (1, march, april, 80), (1, april, END, 100), (2, START, END, 30)]


def test_kinds_of_prices_share_their_shuffles(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        periods = price_timeline(spark.createDataFrame([(1, 100)], "offer_id long, list_price int"),
                                 spark.createDataFrame([], SPECIAL), START, END)
        plan = periods._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") <= 11
