"""Product media and options: ordered images, media lists and option groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPTION_TYPE = ("array<struct<id:bigint,name:string,type:string,sort_order:int,"
               "values:array<string>>>")


def ordered_images(images: DataFrame, key: str = "product_id") -> DataFrame:
    """Distinct image paths per product (or other key), by lowest sort order then path."""
    per_image = images.groupBy(key, "image").agg(F.min("sort_order").alias("sort_order"))
    return (per_image.groupBy(key)
            .agg(F.array_sort(F.collect_list(F.struct("sort_order", "image"))).alias("_i"))
            .select(key, F.transform("_i", lambda x: x["image"]).alias("images")))


def media_lists(media: DataFrame) -> DataFrame:
    """Media records per product by id: type 'image', empty tags, and a
    default flag that is 1 only when the stored flag equals 1."""
    record = F.struct(F.col("media_id").alias("id"), F.col("media_url").alias("url"),
                      F.lit("image").alias("type"), F.lit("").alias("tags"),
                      F.col("thumb_url").alias("thumbnail"),
                      F.when(F.col("is_default") == 1, 1).otherwise(0).alias("default"))
    return (media.groupBy(F.col("base_product_id").alias("product_id"))
            .agg(F.array_sort(F.collect_list(record)).alias("media")))


def group_options(rows: DataFrame, keys: list[str], value_order: str | None = None) -> DataFrame:
    """Option rows (id, name, type, sort_order, value) collapsed per ``keys``
    into records {id, name, type, sort_order, values[]} ordered by sort order,
    name and id.  Values keep ``value_order`` when given, else their text order.
    """
    order = value_order or "value"
    per_option = (rows.groupBy(*keys, "id", "name", "type", "sort_order")
                  .agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), "value"))).alias("_v")))
    record = F.struct("sort_order", "name", "id", "type",
                      F.transform("_v", lambda v: v["value"]).alias("values"))
    grouped = per_option.groupBy(*keys).agg(F.array_sort(F.collect_list(record)).alias("_r"))
    return grouped.select(*keys, F.transform("_r", lambda r: F.struct(
        r["id"].alias("id"), r["name"].alias("name"), r["type"].alias("type"),
        r["sort_order"].alias("sort_order"), r["values"].alias("values"))).alias("options"))
