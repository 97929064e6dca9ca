"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two 64-bit fingerprints that differ in at most two bits agree in at least two
of their four 16-bit quarters.  Distinct fingerprints are therefore dealt to
shards by each pair of quarters; a shard holds every candidate for its members
and is searched with a BK-tree, whose children are keyed by their distance to
the parent.  A shard passes on one link for each member to its cluster, so large
groups cost as many links as they have members.

Many slightly edited copies of a text can meet in one shard.  A large shard is
dealt out again in the same way, by pairs of the four bytes in which its members
may still differ, so no tree ever holds more than 65,536 fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsync.llm.components import connected_components
from docsync.llm.skew import join_counted
from docsync.session import cut_lineage

HASH_SEED = 42
SLICE = 1 << 16
# Shards with more fingerprints are dealt out again.
LARGE_SHARD = 4096


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of one text as a signed 64-bit integer.

    A-Z are lowered, words are split at ASCII white space.  A text of fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    shingle = min(shingle, len(words))
    starts, ends = starts[:len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for at in range(0, len(starts), SLICE):
        hashes = b"".join([digest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[at:at + SLICE], ends[at:at + SLICE])])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of each whole text; null counts as empty."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) if t else 0 for t in texts], dtype="int64")

    return prints(text.cast("binary"))


class BKTree:
    """A metric tree over integers with Hamming distance."""

    def __init__(self):
        self.root: tuple[int, int, dict] | None = None

    def add(self, value: int, item: int) -> None:
        if self.root is None:
            self.root = value, item, {}
            return
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            child = node[2].get(distance)
            if child is None:
                node[2][distance] = value, item, {}
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Items at most ``radius`` bits away: only edges within the radius are followed."""
        stack = [self.root] if self.root else []
        while stack:
            other, item, children = stack.pop()
            distance = (other ^ value).bit_count()
            if distance <= radius:
                yield item
            for edge, child in children.items():
                if abs(edge - distance) <= radius:
                    stack.append(child)


def _shard_links(prints: list[int], nodes: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """(member, smallest member of its cluster) for the members of one shard."""
    parent = list(range(len(nodes)))

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    tree = BKTree()
    for i, value in enumerate(prints):
        for j in tree.within(value, radius):
            a, b = sorted((top(i), top(j)))
            parent[b] = a
        tree.add(value, i)
    for i, node in enumerate(nodes):
        if (j := top(i)) != i:
            yield node, nodes[j]


def _pairs_of_parts(value: Column, bits: int) -> list[tuple[Column, Column]]:
    """(key, rest) for each pair of the four ``bits`` wide parts of ``value``: the pair, and the other two parts."""
    part = [F.shiftrightunsigned(value, bits * (3 - i)).bitwiseAND(F.lit((1 << bits) - 1)) for i in range(4)]
    joined = lambda i, j: F.shiftleft(part[i], bits).bitwiseOR(part[j])
    return [(joined(i, j) + F.lit(k << 32), joined(*({0, 1, 2, 3} - {i, j})))
            for k, (i, j) in enumerate(combinations(range(4), 2))]


def _shards(prints: DataFrame, large_shard: int) -> DataFrame:
    """(print, node, shard): prints at most two bits apart share a shard."""
    keys = F.array(*[F.struct(key.alias("shard"), rest.alias("rest"))
                     for key, rest in _pairs_of_parts(F.col("print"), 16)])
    shards = prints.select("print", "node", F.inline(keys))
    large = cut_lineage(shards.groupBy("shard").agg(F.count("*").alias("held")).where(F.col("held") > large_shard)
                        .withColumn("large", F.lit(True)))
    if large.isEmpty():
        return shards.drop("rest")
    # Parts of different shards may meet under one hash: a tree that holds more finds no less.
    parts = F.array(*[F.xxhash64("shard", key) for key, _ in _pairs_of_parts(F.col("rest"), 8)])
    return join_counted(shards, large, "shard", "held", "left").select(
        "print", "node", F.explode(F.when(F.col("large"), parts).otherwise(F.array("shard"))).alias("shard"))


def similar_fingerprints(prints: DataFrame, max_bits: int = 2, large_shard: int = LARGE_SHARD) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` has distinct values in ``print`` and a unique ``node`` for each.
    Up to two bits are supported by the shards' keys.  It should be stored, as it is read more than once.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    shards = _shards(prints, large_shard).repartition("shard").sortWithinPartitions("shard", "node")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, values, nodes = None, [], []
        for batch in batches:
            links: list[tuple[int, int]] = []
            for key, value, node in zip(batch["shard"].tolist(), batch["print"].tolist(), batch["node"].tolist()):
                if key != shard:
                    if len(nodes) > 1:
                        links += _shard_links(values, nodes, max_bits)
                    shard, values, nodes = key, [], []
                values.append(value & 0xFFFF_FFFF_FFFF_FFFF)
                nodes.append(node)
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")
        if len(nodes) > 1:
            yield pd.DataFrame(list(_shard_links(values, nodes, max_bits)), columns=["a", "b"], dtype="int64")

    return shards.mapInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, print, component_id) for every document.

    ``component_id`` is the smallest doc_id that a chain of fingerprints at most
    ``max_bits`` apart reaches.  Rows without a doc_id take part in no link and
    get no component; texts without words have fingerprint 0 and link like others.
    """
    rows = cut_lineage(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")))
    nodes = cut_lineage(rows.where("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("node")))
    parts = connected_components(similar_fingerprints(nodes, max_bits))
    heads = nodes.join(parts, "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id"))
    return rows.join(heads, "print", "left").select(
        "doc_id", "print", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep the document with the smallest doc_id of each group.

    Rows that repeat a doc_id count as copies of one document; rows without a
    doc_id are kept.
    """
    extra = near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id").select("doc_id")
    first = Window.partitionBy("doc_id").orderBy("doc_id")
    return (docs.select("doc_id", F.struct("*").alias("doc"))
            .join(extra.distinct(), "doc_id", "left_anti")
            .withColumn("copy", F.row_number().over(first))
            .where("copy = 1 OR doc_id IS NULL").select("doc.*"))
