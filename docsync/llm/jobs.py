"""The operators applied to whole tables: one function of (spark, root) for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.llm import (bpe, exact_dedup, licenses, line_dedup, packing, passages, quality_classifier,
                         quality_rules, sharding, simhash, vector_search, whitening)

SHARDS = 24
VECTOR_SCALE = 64
NEIGHBOURS = 20
VECTOR_OFFSET = 1_000_000
COMPONENTS = 16
# Scaled entries beyond this have no exact whole number.
LARGEST_ENTRY = 2.0 ** 52


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a classifier that has not seen the held-out third."""
    docs = _documents(spark, root)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    labels = quality_classifier.sample(spark.read.parquet(f"{root}/labels.parquet").where(~held_out))
    model = quality_classifier.train(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         quality_classifier.score(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document and keep or reject it by the votes of weak rules."""
    return quality_rules.judge(_documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality", "votes")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents to 24 shards of nearly equal bytes, equal texts together."""
    return sharding.shard_texts(_documents(spark, root), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def remove_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Drop the lines that over a twentieth of a source's documents share."""
    return line_dedup.drop_boilerplate(_documents(spark, root)).select("doc_id", "source", "text", "lines_removed")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches by inner product of every 20th vector among all others."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * VECTOR_SCALE).cast("long"))
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = (spark.read.parquet(f"{root}/embeddings.parquet").where("vec_id IS NOT NULL").where(sound)
               .select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector")))
    best = vector_search.top_k(vectors, vectors.where("id % 20 = 0"), NEIGHBOURS)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words and more that an earlier document has, too."""
    return passages.repeated_passages(_documents(spark, root))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Documents and lines that are a known licence text or notice."""
    return licenses.find_licenses(_documents(spark, root), licenses.common_licenses(spark))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash over three-word shingles."""
    return simhash.near_duplicates(_documents(spark, root)).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents' tokens into as few sequences of 2048 as possible."""
    return packing.pack(packing.pieces(_documents(spark, root)))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = _documents(spark, root).select("doc_id", bpe.encode_and_decode(F.col("text")).alias("coded"))
    return coded.select("doc_id", "coded.*").select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def equal_texts(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of every group of equal texts, with a digest of each text."""
    return exact_dedup.exact_duplicates(_documents(spark, root), every_digest=True)


def whiten_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All vectors on up to 16 uncorrelated components of equal spread, fitted to the distinct vectors.

    Vectors that are null or hold an entry that is null, not finite or too large
    for a whole number are left out.
    """
    scaled = lambda x: x.cast("double") * VECTOR_SCALE
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(scaled(x)) < LARGEST_ENTRY))
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").where(sound).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(scaled(x)) + VECTOR_OFFSET).alias("vector"))
    model = whitening.fit(vectors.select("vector").distinct(), COMPONENTS)
    return whitening.whiten(vectors, model).select(
        F.col("id").alias("vec_id"), "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        "explained", F.lit(model.identity_error).alias("identity_error"))
