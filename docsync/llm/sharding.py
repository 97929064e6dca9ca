"""Shards of nearly equal size from indivisible groups, by best-fit-decreasing packing.

Groups are sorted by size and enter the bin with the least room that still
takes them.  The bins are kept in order of room, so finding one is a binary
search.  Only groups that are large against a shard are packed one by one; the
many small ones travel in bundles, which bounds the number of items by the
number of shards, not by the number of rows.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm.ranking import number_within, with_row_ids
from docsync.session import cut_lineage

ITEMS_PER_SHARD = 1000


def best_fit_decreasing(sizes: Sequence[int], capacity: int, bins: int | None = None) -> list[int]:
    """The bin of each item.

    Without ``bins``, as many bins are opened as are needed, and an item over
    the capacity gets one of its own.  With ``bins``, that many stand open, and
    what fits nowhere enters the one with the most room.
    """
    rooms = [(capacity, b) for b in range(bins or 0)]
    placed, opened = [0] * len(sizes), len(rooms)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(rooms, (sizes[i], -1))
        if at < len(rooms):
            room, chosen = rooms.pop(at)
        elif bins:
            room, chosen = rooms.pop()
        else:
            room, chosen = capacity, opened
            opened += 1
        placed[i] = chosen
        insort(rooms, (room - sizes[i], chosen))
    return placed


def balanced_bins(sizes: Sequence[int], bins: int) -> list[int]:
    """Spread items over exactly ``bins`` bins of nearly equal size.

    An item larger than an even share gets a bin to itself, and the share of
    the others is worked out anew.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    left, alone = sum(sizes), 0
    while alone < min(bins - 1, len(order)) and sizes[order[alone]] * (bins - alone) > left:
        left -= sizes[order[alone]]
        alone += 1
    placed = [0] * len(sizes)
    for k, i in enumerate(order[:alone]):
        placed[i] = k
    rest = order[alone:]
    share = -(-left // (bins - alone))
    for i, b in zip(rest, best_fit_decreasing([sizes[i] for i in rest], share, bins - alone)):
        placed[i] = alone + b
    return placed


def shard_by_size(rows: DataFrame, shards: int, size: str = "size", group: str = "group_key") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Rows with an equal ``group`` stay together; null groups are one group.
    Only a group larger than an even share of the whole is cut, since it would
    make its shard the largest however the others are placed.  At most
    ``ITEMS_PER_SHARD`` groups per shard and as many bundles and cuts reach
    the driver.
    """
    spark = rows.sparkSession
    stored = cut_lineage(with_row_ids(rows))
    key = F.xxhash64(group)
    groups = cut_lineage(stored.groupBy(group).agg(F.sum(size).alias("group_size"))
                         .withColumn("key", key))
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    unit = max(1, total // (shards * ITEMS_PER_SHARD))
    even = max(1, total // shards)
    bundles = max(1, shards * ITEMS_PER_SHARD)
    large = groups.where(F.col("group_size") >= unit).select(
        F.col(group).alias("large_key"), "group_size",
        F.when(F.col("group_size") > even, F.ceil(F.col("group_size") / unit)).otherwise(1).alias("cuts"))
    items = cut_lineage(
        stored.join(F.broadcast(large), F.col(group).eqNullSafe(F.col("large_key")), "left")
        .withColumn("item", F.when(F.col("group_size").isNull(), F.pmod(key, F.lit(bundles)).cast("string"))
                    .otherwise(F.concat_ws(":", F.lit("group"), F.coalesce(F.col(group).cast("string"), F.lit("")),
                                           F.pmod(F.xxhash64("row"), "cuts"))))
        .drop("large_key", "group_size", "cuts"))
    sizes = items.groupBy("item").agg(F.sum(size).alias("size")).orderBy("item").collect()
    placed = balanced_bins([r["size"] for r in sizes], shards)
    table = spark.createDataFrame([(r["item"], b) for r, b in zip(sizes, placed)], "item string, shard int")
    return number_within(items.join(F.broadcast(table), "item").drop("item"), "shard", "slot").drop("row", "part")


def shard_texts(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) with equal texts kept together.

    A row's size is its text's UTF-8 bytes plus 8 for its id; a null text is
    an empty one.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.md5(text).alias("group_key"))
    return shard_by_size(rows, shards).drop("group_key")
