"""Product attributes: unpivoted rows, value normalisation, variants and facets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsync.functions.json import attribute_entries, json_array_texts
from docsync.functions.text import positive_ids

# The nine descriptive columns unpivoted into attribute rows, in position order.
DESCRIPTIVE_COLUMNS = ["color", "size", "brand", "weight", "model_name", "model_number",
                       "key_features", "manufacturer", "video_url"]
# First position of the specification attributes.
SPEC_POSITION = 10
# Longest attribute text kept for configurable products.
MAX_VALUE_LENGTH = 32765
# Attribute names that feed the facet filters start with this text.
FACET_PREFIX = "Filter"

TRIPLE = ["name", "value", "values"]


def attribute_rows(products: DataFrame) -> DataFrame:
    """(product_id, position, name, value, values) for the nine columns and the
    entries of ``specifications.attributes`` (ascending name, from position 10).

    Text holding a JSON array becomes ``values``; other text stays in ``value``.
    """
    cells = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("name"),
                               F.col(c).alias("text"))
                      for i, c in enumerate(DESCRIPTIVE_COLUMNS)])
    fixed = products.select("product_id", F.inline(cells))
    arr = json_array_texts(F.col("text"))
    fixed = fixed.select("product_id", F.col("position").cast("int"), "name",
                         F.when(arr.isNull(), F.col("text")).alias("value"), arr.alias("values"))
    spec = products.select("product_id", F.posexplode(attribute_entries(F.col("specifications")))
                           .alias("pos", "e"))
    spec = spec.select("product_id", (F.col("pos") + SPEC_POSITION).cast("int").alias("position"),
                       F.col("e.name").alias("name"), F.col("e.value").alias("value"),
                       F.col("e.values").alias("values"))
    return fixed.unionByName(spec)


def normalize_values(rows: DataFrame, max_len: int = MAX_VALUE_LENGTH) -> DataFrame:
    """Decode text values that are a JSON array, however long, and cut all others to ``max_len`` characters."""
    arr = json_array_texts(F.col("value"))
    value = F.when(arr.isNull(), F.substring(F.col("value"), 1, max_len))
    values = F.coalesce(arr, F.col("values"))
    return rows.select("product_id", "position", "name", value.alias("value"), values.alias("values"))


def variants(products: DataFrame) -> DataFrame:
    """Each product first (position 0), then when configurable the distinct
    listed siblings that exist, ascending, at positions 1, 2, ...  One hop only."""
    own = products.select("product_id", F.lit(0).alias("position"),
                          F.col("product_id").alias("variant_id"))
    listed = (products.where(F.col("is_configurable") == 1)
              .select("product_id", F.explode(F.array_distinct(positive_ids(F.col("configurable_with"))))
                      .alias("variant_id"))
              .join(products.select(F.col("product_id").alias("variant_id")), "variant_id", "left_semi"))
    pos = F.row_number().over(Window.partitionBy("product_id").orderBy("variant_id"))
    siblings = listed.select("product_id", pos.alias("position"), "variant_id")
    flagged = siblings.select("product_id").distinct().withColumn("_has", F.lit(True))
    return (own.unionByName(siblings).join(flagged, "product_id", "left")
            .select("product_id", F.col("position").cast("int"), "variant_id",
                    F.coalesce("_has", F.lit(False)).alias("is_configurable_effective")))


def _triples_of(variant_rows: DataFrame, attrs: DataFrame) -> DataFrame:
    a = attrs.select(F.col("product_id").alias("variant_id"), *TRIPLE)
    return variant_rows.join(a, "variant_id").select("product_id", "position", "variant_id", *TRIPLE) \
        .distinct()


def common_attributes(variant_rows: DataFrame, attrs: DataFrame) -> DataFrame:
    """Triples present in every listed sibling of a configurable product (NULLs equal)."""
    sib = variant_rows.where(F.col("position") >= 1)
    counts = sib.groupBy("product_id").agg(F.countDistinct("variant_id").alias("_n"))
    triples = _triples_of(sib, attrs)
    shared = triples.groupBy("product_id", *TRIPLE).agg(F.countDistinct("variant_id").alias("_k"))
    return shared.join(counts, "product_id").where(F.col("_k") == F.col("_n")) \
        .select("product_id", *TRIPLE)


def distinguishing_attributes(variant_rows: DataFrame, attrs: DataFrame,
                              common: DataFrame) -> DataFrame:
    """Position 0 of a configurable product keeps all its triples; siblings keep
    theirs minus the common ones; a non-configurable product gets none."""
    conf = variant_rows.where(F.col("is_configurable_effective"))
    own = _triples_of(conf.where(F.col("position") == 0), attrs)
    sib = _triples_of(conf.where(F.col("position") >= 1), attrs)
    c = common.select(F.col("product_id").alias("_p"), *[F.col(t).alias(f"_{t}") for t in TRIPLE])
    cond = (sib["product_id"] == c["_p"])
    for t in TRIPLE:
        cond = cond & sib[t].eqNullSafe(c[f"_{t}"])
    kept = sib.join(c, cond, "left_anti")
    return own.unionByName(kept).select("product_id", "position", "variant_id", *TRIPLE)


def facet_values(products: DataFrame, attrs: DataFrame, prefix: str = FACET_PREFIX,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Values of specification attributes named with ``prefix`` (after trimming
    spaces, case-sensitive), in position order, duplicates kept.  Columns of the
    products to ``keep`` stay."""
    rows = attrs.where((F.col("position") >= SPEC_POSITION) & F.trim(F.col("name")).startswith(prefix))
    item = F.when(F.col("value").isNotNull(), F.array(F.trim(F.col("value")))) \
        .otherwise(F.coalesce(F.col("values"), F.array().cast("array<string>")))
    agg = rows.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("position", item.alias("items")))).alias("_items"))
    j = products.select("product_id", *keep).join(agg, "product_id", "left")
    flat = F.flatten(F.transform(F.coalesce("_items", F.array().cast(
        "array<struct<position:int,items:array<string>>>")), lambda x: x["items"]))
    return j.select("product_id", *keep, flat.alias("attributes_value"))
