"""Keys that the indexer refuses, from made-up reconciled replies."""

from __future__ import annotations

import datetime as dt

from docsync.operators.acks import refused_keys


def test_failures_since_the_last_success(spark):
    day = [dt.datetime(2024, 1, n) for n in range(1, 6)]
    rows = [("a", 1, 1, day[0], True, None), ("a", 1, 2, day[1], False, "z"), ("a", 1, 3, day[2], False, None),
            ("a", 1, 3, day[2], False, None), ("a", 1, 4, day[3], False, "b"),
            ("a", 2, 1, day[0], False, "x"), ("a", 2, 5, day[0], True, None),  # a later reply at the same time
            ("b", 2, 1, day[0], False, "x"), ("b", 1, 9, day[4], True, None)]
    acks = spark.createDataFrame(rows, "feed string, product_id long, response_id long, sent_at timestamp_ntz, "
                                       "ok boolean, error string")
    found = {(r["feed"], r["product_id"]): tuple(r)[2:] for r in refused_keys(acks).collect()}
    assert found == {("a", 1): (3, day[1], day[3], "b", ["b", "z"], True),
                     ("b", 2): (1, day[0], day[0], "x", ["x"], False)}
