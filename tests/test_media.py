"""Images, media lists and option groups on small hand-made rows."""

from __future__ import annotations

from docsync.media import group_options, media_lists, ordered_images


def test_images_distinct_by_sort_then_path(spark):
    rows = spark.createDataFrame([(1, "b.jpg", 2), (1, "a.jpg", 2), (1, "c.jpg", 1), (1, "b.jpg", 0)],
                                 "product_id bigint, image string, sort_order int")
    assert ordered_images(rows).collect()[0].images == ["b.jpg", "c.jpg", "a.jpg"]


def test_media_default_flag(spark):
    rows = spark.createDataFrame([(2, 1, "u2", "t2", 2), (1, 1, "u1", "t1", 1)],
                                 "media_id bigint, base_product_id bigint, media_url string, "
                                 "thumb_url string, is_default int")
    media = media_lists(rows).collect()[0].media
    assert [(m.id, m.type, m.tags, m.default) for m in media] == [(1, "image", "", 1), (2, "image", "", 0)]


def test_option_groups_sorted(spark):
    rows = spark.createDataFrame(
        [(1, 10, "Size", "select", 2, "M", 2), (1, 10, "Size", "select", 2, "L", 1),
         (1, 11, "Color", "select", 1, "red", 1), (1, 12, "Color", "radio", 1, "blue", 1)],
        "product_id bigint, id bigint, name string, type string, sort_order int, value string, value_sort int")
    got = group_options(rows, ["product_id"]).collect()[0].options
    assert [(o.id, o.name, o.values) for o in got] == [(11, "Color", ["red"]), (12, "Color", ["blue"]),
                                                       (10, "Size", ["L", "M"])]
    by_own = group_options(rows, ["product_id"], "value_sort").collect()[0].options
    assert by_own[2].values == ["L", "M"]
