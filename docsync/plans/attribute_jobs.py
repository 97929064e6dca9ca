"""Named jobs over product text, attributes and configurable variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.operators import attributes as AT
from docsync.operators import products as PR
from docsync.session import cut_lineage
from docsync.sources.tables import Tables


def configurable_sibling_ids(spark: SparkSession, root: str) -> DataFrame:
    """Positive integer sibling ids parsed from each product's comma list."""
    return PR.sibling_ids(Tables(spark, root).products)


def product_text_unescaped(spark: SparkSession, root: str) -> DataFrame:
    """HTML entities decoded once in the six product text columns."""
    return PR.unescaped_text(Tables(spark, root).products)


def product_title_head(spark: SparkSession, root: str) -> DataFrame:
    """First non-blank part of each title split once on '+'."""
    return PR.title_heads(Tables(spark, root).products)


def product_attribute_rows(spark: SparkSession, root: str) -> DataFrame:
    """Nine descriptive columns and the specification attributes as name/value rows."""
    return AT.attribute_rows(Tables(spark, root).products)


def attribute_value_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Attribute rows with JSON-array text decoded and other long text cut."""
    return AT.normalize_values(AT.attribute_rows(Tables(spark, root).products))


def catalog_variants(spark: SparkSession, root: str) -> DataFrame:
    """Each product's variants: itself, then its existing listed siblings."""
    return AT.variants(Tables(spark, root).products)


def _variants_and_attributes(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The variants of configurable products and these variants' attributes, stored as later steps read both repeatedly."""
    products = Tables(spark, root).products
    variants = cut_lineage(AT.variants(products).where("is_configurable_effective"))
    involved = products.join(variants.select(F.col("variant_id").alias("product_id")), "product_id", "left_semi")
    return variants, cut_lineage(AT.attribute_rows(involved))


def variant_common_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Attribute triples shared by every listed sibling of a configurable product."""
    return AT.common_attributes(*_variants_and_attributes(spark, root))


def variant_distinguishing_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Per variant, the attribute triples that set it apart from its siblings."""
    v, attrs = _variants_and_attributes(spark, root)
    return AT.distinguishing_attributes(v, attrs, AT.common_attributes(v, attrs))


def product_facet_values(spark: SparkSession, root: str) -> DataFrame:
    """Facet filter values from the specification attributes of each product."""
    products = Tables(spark, root).products
    return AT.facet_values(products, AT.attribute_rows(products))


# Reference SQL (DuckDB dialect) for some of the jobs above; the tests
# compare each job with its statement.

SIBLING_IDS_SQL = r"""
SELECT product_id,
       coalesce(list_transform(
           list_filter(list_transform(string_split(coalesce(configurable_with, ''), ','),
                                      lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                       lambda x: regexp_matches(x, '^[+-]?[0-9]+$') AND TRY_CAST(x AS BIGINT) > 0),
           lambda x: CAST(x AS BIGINT)), []) sibling_ids
FROM products
"""

TITLE_HEAD_SQL = r"""
WITH p AS (
  SELECT product_id, title,
         CASE WHEN strpos(title, '+') > 0
              THEN [substr(title, 1, strpos(title, '+') - 1), substr(title, strpos(title, '+') + 1)]
              ELSE [title] END parts
  FROM products)
SELECT product_id,
       list_filter(list_transform(parts, lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                   lambda x: x <> '')[1] title_head
FROM p
"""

VARIANTS_SQL = r"""
WITH s AS (
  SELECT DISTINCT p.product_id, CAST(x AS BIGINT) variant_id
  FROM products p, unnest(string_split(coalesce(p.configurable_with, ''), ',')) t(raw),
       LATERAL (SELECT regexp_replace(raw, '^\s+|\s+$', '', 'g') x)
  WHERE p.is_configurable = 1 AND regexp_matches(x, '^[+-]?[0-9]+$') AND TRY_CAST(x AS BIGINT) > 0
    AND CAST(x AS BIGINT) IN (SELECT product_id FROM products)),
r AS (SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY variant_id))::INT position,
             variant_id FROM s)
SELECT p.product_id, 0 position, p.product_id variant_id,
       EXISTS (SELECT 1 FROM r WHERE r.product_id = p.product_id) is_configurable_effective
FROM products p
UNION ALL
SELECT product_id, position, variant_id, true FROM r
"""
