"""Source integrity checks: row counts, copies, repeated keys, dangling references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.session import cut_lineage

# (child table, child column, parent table, parent column, values to ignore):
# references whose non-null value must name an existing parent row.
REFERENCES = [
    ("offers", "product_id", "products", "product_id", []),
    ("offers", "seller_id", "sellers", "seller_id", []),
    ("order_lines", "offer_id", "offers", "offer_id", []),
    ("special_prices", "offer_id", "offers", "offer_id", []),
    ("reviews", "product_id", "products", "product_id", []),
    ("product_categories", "product_id", "products", "product_id", []),
    ("product_categories", "category_id", "categories", "category_id", []),
    ("categories", "parent_id", "categories", "category_id", [0]),
]


def _row(table: str, check: str, value) -> DataFrame:
    return value.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                        F.col("bad_rows").cast("bigint").alias("bad_rows"))


def _emit(name: str, stats: DataFrame, checks: list[str]) -> DataFrame:
    return stats.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("bad_rows"))
        for c in checks])))


def table_checks(name: str, df: DataFrame) -> DataFrame:
    """rows, repeated_rows, repeated_keys and null_keys of one table (first column is the key).

    Rows are grouped by key and hash, so whole rows move only where a hash
    repeats and copies have to be told from chance.
    """
    print_ = F.xxhash64(*df.columns)
    cells = cut_lineage(df.select(F.col(df.columns[0]).alias("key"), print_.alias("print"))
                        .groupBy("key", "print").agg(F.count("*").alias("n")))
    keys = cells.groupBy("key").agg(F.sum("n").alias("n")).agg(
        F.sum("n").alias("rows"), (F.sum("n") - F.count("*")).alias("repeated_keys"),
        F.sum(F.when(F.col("key").isNull(), F.col("n"))).alias("null_keys"))
    suspects = cells.where("n > 1").select("print").distinct()
    copies = (df.join(suspects, print_ == F.col("print"), "left_semi").groupBy(*df.columns).count()
              .agg((F.sum("count") - F.count("*")).alias("repeated_rows")))
    return _emit(name, keys, ["rows", "repeated_keys", "null_keys"]).unionByName(_emit(name, copies, ["repeated_rows"]))


def dangling(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
             ignore: list) -> DataFrame:
    """Count of child rows whose non-null reference names no parent row; references are counted before the join."""
    refs = child.select(F.col(column).alias("_ref")).where(F.col("_ref").isNotNull())
    if ignore:
        refs = refs.where(~F.col("_ref").isin(ignore))
    missing = refs.groupBy("_ref").count().join(parent.select(F.col(parent_column).alias("_ref")).distinct(), "_ref", "left_anti")
    return missing.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("bad_rows"))


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, check) over the given tables."""
    parts = [table_checks(name, df) for name, df in tables.items()]
    for child, col, parent, pcol, ignore in REFERENCES:
        if child in tables and parent in tables:
            parts.append(_row(child, f"{child}.{col}",
                              dangling(tables[child], col, tables[parent], pcol, ignore)))
    return reduce(DataFrame.unionByName, parts)
