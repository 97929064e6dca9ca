"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept, stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.llm import line_dedup, packing, passages, quality_rules, simhash
from docsync.session import cut_lineage


def _with_text_size(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` anew after a stage has changed ``text``."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many documents of a source share; drop documents left without a word."""
    return _with_words(line_dedup.drop_boilerplate(docs).drop("lines_removed"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents left without a word."""
    return _with_words(passages.drop_repeated_passages(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and give each piece, with its token ids, its place in a training sequence."""
    return packing.pack(packing.pieces(docs, keep_ids=True))


def _with_words(docs: DataFrame) -> DataFrame:
    return _with_text_size(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
