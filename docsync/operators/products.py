"""Product-level operators: eligibility, text, reviews, tombstones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.functions.text import html_unescape, positive_ids, split_clean, title_head

# The six product text columns decoded for documents, with their output names.
TEXT_COLUMNS = [("title", "name"), ("description", "description"),
                ("small_description", "small_description"), ("meta_title", "meta_title"),
                ("meta_keyword", "meta_keyword"), ("meta_description", "meta_description")]


def is_grouped(model):
    """model equals 'grouped' ignoring case and trailing spaces."""
    return F.lower(F.rtrim(model)) == F.lit("grouped")


def eligible_products(products: DataFrame) -> DataFrame:
    """Products that may head a marketplace document: grouped, with a description."""
    return products.where(is_grouped(F.col("model")) & F.col("description").isNotNull())


def tombstones(requested: DataFrame, documents: DataFrame, key: str = "product_id") -> DataFrame:
    """A deletion record for every requested key that has no document."""
    missing = requested.select(key).distinct().join(documents.select(key), key, "left_anti")
    return missing.select(key, F.lit(0).cast("bigint").alias("base_product_id"),
                          F.lit(True).alias("is_deleted"))


def unescaped_text(products: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """HTML entities decoded once in the six text columns; NULL becomes ''.  Columns to ``keep`` stay beside them."""
    return products.select("product_id", *keep, *[html_unescape(F.col(src)).alias(dst)
                                                  for src, dst in TEXT_COLUMNS])


def title_heads(products: DataFrame) -> DataFrame:
    return products.select("product_id", title_head(F.col("title")).alias("title_head"))


def sibling_ids(products: DataFrame) -> DataFrame:
    return products.select("product_id", positive_ids(F.col("configurable_with")).alias("sibling_ids"))


def phone_lists(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", split_clean(F.col("phones"), ",").alias("phone_list"))


def review_stats(products: DataFrame, reviews: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Mean rating, count and latest edit of approved reviews; NULL, 0, NULL without any.

    Columns of the products to ``keep`` stay beside them.
    """
    agg = (reviews.where(F.col("status") == 1).groupBy("product_id")
           .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("review_count"),
                F.max("modified_at").alias("max_review_modified_dt")))
    j = products.select("product_id", *keep).join(agg, "product_id", "left")
    return j.select("product_id", *keep, "avg_rating",
                    F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
                    "max_review_modified_dt")


REVIEW_TYPE = ("array<struct<id:bigint,author:string,text:string,rating:int,"
               "added_at:timestamp_ntz,modified_at:timestamp_ntz>>")


def approved_reviews(products: DataFrame, reviews: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Approved reviews nested per product by review id; empty when none.

    Columns of the products to ``keep`` stay beside them.
    """
    review = F.struct(F.col("review_id").alias("id"), "author", "text", "rating", "added_at",
                      "modified_at")
    agg = (reviews.where(F.col("status") == 1).groupBy("product_id")
           .agg(F.array_sort(F.collect_list(review)).alias("reviews")))
    j = products.select("product_id", *keep).join(agg, "product_id", "left")
    nested = F.coalesce(F.col("reviews"), F.array().cast(REVIEW_TYPE))
    return j.select("product_id", *keep, nested.alias("reviews"), F.size(nested).alias("n_reviews"))
