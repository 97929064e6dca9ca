"""Removal of boilerplate lines by their frequency within a site.

A line is boilerplate where it stands on more than a given share of a site's
pages: menus, notices and footers are common on one site, though they may be
rare in the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.session import cut_lineage

MAX_PAGE_SHARE = 0.05
MIN_PAGES = 5


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(F.translate(line, "\t\r", "  ")))


def boilerplate_lines(docs: DataFrame, host: str = "source", max_share: float = MAX_PAGE_SHARE,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, lines): hashes of the lines on over ``max_share`` of a host's pages.

    A line counts once per page, without the white space around it, and must
    stand on ``min_pages`` pages.  Pages with the same lines count as one, so
    copies don't make a text boilerplate.  Pages without a host form one site.  A
    host's list is short: pages have room for few lines that so many share.
    """
    lines = F.array_distinct(F.transform(F.split("text", "\n"), _line_hash))
    pages = docs.select(F.col(host).alias("host"), lines.alias("lines")).distinct()
    counts = (pages.select("host", F.explode("lines").alias("line"))
              .groupBy("host", "line").agg(F.count("*").alias("pages")))
    totals = pages.groupBy(F.col("host").alias("site")).agg(F.count("*").alias("all_pages"))
    return (counts.where(F.col("pages") >= min_pages)
            .where(F.col("line") != F.xxhash64(F.lit("")))
            .join(totals, F.col("host").eqNullSafe(F.col("site")))
            .where(F.col("pages") > max_share * F.col("all_pages"))
            .groupBy("host").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, host: str = "source", max_share: float = MAX_PAGE_SHARE,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and ``lines_removed``.

    All other lines stay as they are and in order.  A text that would be left
    without a word stays whole, and a null text null.  A ``lines_removed`` that
    ``docs`` has already is replaced.
    """
    common = cut_lineage(boilerplate_lines(docs, host, max_share, min_pages)).select(
        F.col("host").alias("site"), F.col("lines").alias("common"))
    rows = docs.select(F.struct("*").alias("doc")).join(
        common, F.col(f"doc.{host}").eqNullSafe(F.col("site")), "left")
    lines = F.split("doc.text", "\n")
    kept = F.when(F.col("common").isNull(), lines).otherwise(
        F.filter(lines, lambda line: ~F.array_contains("common", _line_hash(line))))
    fewer = F.size(lines) - F.size("kept")
    removed = F.when((fewer > 0) & F.exists("kept", lambda line: line.rlike(r"[^\x20\x09-\x0D]")), fewer).otherwise(0)
    return (rows.withColumn("kept", kept).withColumn("removed", removed)
            .select(*[F.when(F.col("removed") > 0, F.array_join("kept", "\n")).otherwise(F.col("doc.text"))
                      .alias("text") if c == "text" else F.col(f"doc.`{c}`")
                      for c in docs.columns if c != "lines_removed"],
                    F.col("removed").alias("lines_removed")))
