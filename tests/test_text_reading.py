"""Values held in text: JSON, HTML, PHP arrays and indexer replies.

The broken and repeated inputs here are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from docsync.functions.json import attribute_entries, json_array_texts
from docsync.functions.text import html_unescape
from docsync.operators.acks import reconcile_acks


def read(spark, text: str, function):
    return spark.createDataFrame([(text,)], "t string").select(function(F.col("t")).alias("v")).first()["v"]


def test_only_a_whole_text_is_a_json_array(spark):
    assert read(spark, '["Red", 2]', json_array_texts) == ["Red", "2"]
    assert read(spark, " [] ", json_array_texts) == []
    for text in ('["Red"] and more', '["Red"], ["Blue"]', '{"a": 1}', "", "plain"):
        assert read(spark, text, json_array_texts) is None


def test_repeated_attribute_names_keep_the_last_value(spark):
    found = read(spark, '{"attributes": {"b": "x", "a": [1, "y"], "b": 3}}', attribute_entries)
    assert [(e["name"], e["value"], e["values"]) for e in found] == [("a", None, ["1", "y"]), ("b", "3", None)]
    assert read(spark, '{"attributes": {"a": 1}} tail', attribute_entries) is None


def test_numbers_that_are_no_character_stay(spark):
    assert read(spark, "x &amp; &#99999999; &#x110000; y", html_unescape) == "x & &#99999999; &#x110000; y"
    assert read(spark, "&#65;&#x10FFFF;&#1114111;", html_unescape) == "A\U0010ffff\U0010ffff"


def test_replies_must_be_one_whole_object(spark):
    good = '{"response": {"successful": [1, 99999999999999999999], "failed": [{"product_id": 2, "error": "e"}]}}'
    rows = [(1, 1, dt.datetime(2024, 1, 1), [1, 2, 3], [5, 5, 5], body) for body in (good, good + "<html>")]
    replies = spark.createDataFrame(
        rows, "response_id long, batch_id long, sent_at timestamp_ntz, sent_keys array<long>, "
              "sent_versions array<long>, body string")
    found = [(r["product_id"], r["ok"], r["error"]) for r in reconcile_acks(replies).collect()]
    assert found[:3] == [(1, True, None), (2, False, "e"), (3, False, "no such grouped product_id in source")]
    assert found[3:] == [(key, False, good + "<html>") for key in (1, 2, 3)]
