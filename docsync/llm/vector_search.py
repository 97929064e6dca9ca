"""Exact top-k search by inner product over an impact-ordered index.

Vectors are indexed in blocks.  A block's postings are grouped into segments by
the quantised impact (the bit length) of their values.  A search adds up
segments from the highest impact down.  What the segments still to come can add
is bounded by the norms of the query and of each vector's rest, so the search
stops as soon as that proves who can be among the best, and scores those
exactly.  What a query found in the blocks before raises the bar for the next
ones.  Nothing is lost: the bounds only save work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsync.session import cut_lineage

BLOCK_ROWS = 2048
# Query blocks whose bars a task keeps, 16 kB each.
BARS = 10_000
BLOCK_FIELDS = "ids binary, vectors binary, width int"


def blocks(vectors: DataFrame, rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows of (id long, vector array<long>) packed into matrices of up to ``rows`` rows.

    Shorter vectors are filled up with zeros.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at:at + rows].sort_values("id")
                width = max(map(len, part["vector"]))
                matrix = np.zeros((len(part), width), np.int64)
                for row, vector in zip(matrix, part["vector"]):
                    row[:len(vector)] = vector
                yield pd.DataFrame([(part["id"].to_numpy(np.int64).tobytes(), matrix.tobytes(), width)],
                                   columns=["ids", "vectors", "width"])

    return vectors.select("id", "vector").mapInPandas(pack, BLOCK_FIELDS)


class ImpactIndex:
    """Posting segments of one block, highest impact first."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(float)
        size = np.abs(self.vectors)
        self.segments: list[tuple[np.ndarray, np.ndarray]] = []
        top = int(size.max(initial=0)).bit_length()
        # Small values weigh little and are many: they are one last segment.
        floors = [float(1 << b) for b in range(top - 1, max(top - 3, 0), -1)] + [0.0]
        above = np.inf
        for low in floors:
            segment = np.where((size >= low) & (size < above), self.vectors, 0)
            rest = np.sqrt((np.where(size < low, self.vectors, 0) ** 2).sum(axis=1))
            self.segments.append((segment, rest))
            above = low

    def search(self, queries: np.ndarray, k: int, bar: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query row, vector rows, exact scores) of all that can be among the ``k`` best and reach the query's ``bar``."""
        queries = queries.astype(float)
        norms = np.sqrt((queries ** 2).sum(axis=1))[:, None]
        sums = np.zeros((len(queries), len(self.vectors)))
        k = min(k, len(self.vectors))
        for segment, rest in self.segments:
            sums += queries @ segment.T
            if not rest.any():
                break
            open_ended = norms * rest * (1 + 1e-9)
            least = np.maximum(np.partition(sums - open_ended, -k, axis=1)[:, -k], bar)[:, None]
            possible = sums + open_ended >= least
            if possible.sum() <= 4 * k * len(queries):
                for q, row in enumerate(possible):
                    members = np.flatnonzero(row)
                    yield q, members, self.vectors[members] @ queries[q]
                return
        least = np.maximum(np.partition(sums, -k, axis=1)[:, -k], bar)
        for q, score in enumerate(sums):
            members = np.flatnonzero(score >= least[q])
            yield q, members, score[members]


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` vectors with the largest inner product.

    Both tables hold (id long, vector array<long>); a query does not find its
    own id, and ties go to the smaller id.  Every query meets every block of
    vectors once, and only each block's best leave it.  Scores are exact up to
    2 ** 53.
    """
    spark = vectors.sparkSession
    index = cut_lineage(blocks(vectors).withColumn("block", F.monotonically_increasing_id()))
    # Queries are copied to every slot, so there are no more slots than cores.
    slots = max(1, min(index.count(), spark.sparkContext.defaultParallelism))
    asked = cut_lineage(blocks(queries).withColumn("q_block", F.monotonically_increasing_id())).select(
        "q_block", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), F.col("width").alias("q_width"),
        F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    pairs = index.withColumn("slot", F.pmod(F.xxhash64("block"), F.lit(slots)).cast("int")).join(asked, "slot")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, bars = (None, None), {}
        for batch in batches:
            for row in batch.itertuples():
                ids, q_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.q_ids, np.int64)
                width = max(row.width, row.q_width)
                matrix, asked = (np.pad(np.frombuffer(data, np.int64).reshape(-1, w), ((0, 0), (0, width - w)))
                                 for data, w in ((row.vectors, row.width), (row.q_vectors, row.q_width)))
                if held[0] != (row.block, width):  # a block's pairs mostly follow one another
                    held = (row.block, width), ImpactIndex(matrix)
                if row.q_block not in bars:
                    if len(bars) == BARS:
                        bars.clear()
                    bars[row.q_block] = np.full(len(q_ids), -np.inf)
                bar, found = bars[row.q_block], []
                for q, members, scores in held[1].search(asked, k + 1, bar):  # one may be the query
                    other = ids[members] != q_ids[q]
                    members, scores = members[other], scores[other]
                    best = np.lexsort((ids[members], -scores))[:k]
                    if len(best) == k:
                        bar[q] = max(bar[q], scores[best[-1]])
                    found.append(pd.DataFrame({"query_id": q_ids[q], "id": ids[members[best]],
                                               "score": scores[best].astype(np.int64)}))
                yield pd.concat(found)

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.drop("slot").mapInPandas(search, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
