"""Exact duplicates by progressive refinement, with built-in functions only.

Texts are equal if they differ in white space alone.  Three measures tell them
apart, each finer and costlier than the one before:

1. the length of the text without white space,
2. a hash of its first characters,
3. a digest of all of it, taken only where other texts share the first two.

Both scans leave the texts where they are: only lengths, hashes and digests are
shuffled.  The second scan learns which texts to digest from a bitmap whose size
is bounded however many groups there are.  Once it is full, some lone texts are
digested in vain; no duplicate is ever missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.llm.skew import join_counted
from docsync.session import cut_lineage

WHITE_SPACE = " \t\n\x0b\x0c\r"
HEAD_CHARS = 64
# Bits of the bitmap for every shared (length, head), and at most: 32 MB.
BITS_PER_KEY = 64
MOST_BITS = 1 << 28


def canonical(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _bitmap(keys: DataFrame, bits: int) -> DataFrame:
    """(bucket, bitmap): a set bit for every ``key`` hash, 32,768 bits a row."""
    slot = F.pmod("key", F.lit(bits))
    return keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bitmap"))


def _is_set(position: Column) -> Column:
    """Whether the joined ``bitmap`` has the bit; false without a bitmap."""
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.coalesce(F.getbit(byte.cast("int"), (position % 8).cast("int")) == 1, F.lit(False))


def exact_duplicates(docs: DataFrame, every_digest: bool = False) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts, the one with the most characters, white space included, is
    kept, then the one with the smallest doc_id (null last); of rows repeated in
    full any one.  ``text_sha256`` is null for texts that were told apart
    without it, unless ``every_digest`` asks for all.  A null text is an empty
    one, and all empty texts are equal.  Other columns are ignored.
    """
    text = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"),
                       canonical(F.col("text")).alias("body"))
    text = text.withColumn("key", F.xxhash64(F.length("body"), F.left("body", F.lit(HEAD_CHARS))))
    shared = cut_lineage(text.groupBy("key").count().where("count > 1").select("key"))
    bits = min(MOST_BITS, max(1, shared.count()) * BITS_PER_KEY)
    slot = F.pmod("key", F.lit(bits))
    marked = (text.withColumn("bucket", F.bitmap_bucket_number(slot))
              .join(F.broadcast(_bitmap(shared, bits)), "bucket", "left")
              .withColumn("shared", _is_set(F.bitmap_bit_position(slot))))
    digest = F.sha2("body", 256)
    rows = cut_lineage(marked.select(
        "doc_id", "chars", "shared", F.monotonically_increasing_id().alias("row"),
        (digest if every_digest else F.when(F.col("shared"), digest)).alias("text_sha256")))
    first = F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("row"))
    groups = cut_lineage(rows.where("shared").groupBy(F.col("text_sha256").alias("digest"))
                         .agg(F.count("*").alias("size"), F.min(first).alias("first")).where("size > 1")
                         .withColumn("held", F.col("size")))
    # A text told apart already has a key of its own, as null keys would meet in one task.
    rows = rows.withColumn("digest", F.when(F.col("shared"), F.col("text_sha256")).otherwise(F.col("row").cast("string")))
    found = F.col("first").isNotNull()
    return join_counted(rows, groups, "digest", "held", "left").select(
        "doc_id", F.when(found, F.col("first.id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.when(found, F.col("first.row") == F.col("row")).otherwise(True).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``exact_duplicates`` drops; doc_id must be unique."""
    dropped = exact_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("dropped_id")), "left_anti")
