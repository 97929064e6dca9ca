"""Passages that repeat across documents, found by collinear chaining.

1. *Seeds.*  Of every ``WINDOW`` neighbouring runs of five words, the one with the
   smallest hash is a seed, so equal passages have equal seeds.
2. *Matches.*  Each seed is matched with the first document that has it, and so is
   each pair of neighbouring seeds: a passage is found even if an unrelated earlier
   document has its phrases one by one.  A seed in n documents gives n - 1 matches,
   not a pair for every two of them.
3. *Chains.*  Matches of two documents that follow each other in both are
   chained, longer gaps costing more.  A Fenwick tree finds the best match to
   continue from.
4. *Alignment.*  Each chain is aligned word by word and grown to both sides.  Where
   the texts differ for long, the next match of the chain starts a new alignment.
   A passage counts if it is long enough and four fifths of its words agree.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.llm.skew import join_counted
from docsync.session import cut_lineage

SHINGLE = 5
WINDOW = 20
MIN_WORDS = 50
MIN_SIMILARITY = 0.8
# Characters taken on both sides of a chain, so that it can grow; where an alignment
# reaches their end, it is done again with WIDER times as many.
MARGIN = 600
WIDER = 32
# Marks a match of two neighbouring seeds, which is a chain even on its own.
PAIR = 1 << 31
# A chained match is worth SEED_GAIN; each character between two costs GAP_COST.
SEED_GAIN = 30.0
GAP_COST = 0.1
# Words looked ahead to go on after a difference, and words that must then agree.
LOOK_AHEAD = 30
AGREEING = 3
EDGE = 20
WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(max(count - 1, 0), base))])[:count]


INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D) ^ (values >> np.uint64(33))


def word_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(start in characters, hash) of every word; A-Z count as a-z."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    codes = np.where((codes >= 65) & (codes <= 90), codes + np.uint64(32), codes)
    inside = np.concatenate([[False], (codes != 32) & ((codes < 9) | (codes > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum((codes + np.uint64(1)) * _powers(BASE, len(codes)))])
    return starts, _mixed((sums[ends] - sums[starts]) * _powers(INVERSE, len(codes) + 1)[starts])


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    size, out = 1, values
    while 2 * size <= width:
        out = pick(out[:-size], out[size:])
        size *= 2
    return pick(out[:len(out) - (width - size)], out[width - size:]) if width > size else out


def seeds(text: str, shingle: int = SHINGLE, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(hash, start in characters) of a text's seeds.

    Where a text says the same thing over and over, the n-th repetition has a
    hash of its own, so that such stretches match in order.  A seed that
    returns further on has a start below zero (-1 - start).
    """
    starts, words = word_hashes(text)
    count = len(words) - shingle + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    runs = np.zeros(count, np.uint64)
    for k, power in enumerate(_powers(STEP, shingle)):
        runs += words[k:k + count] * power
    runs = _mixed(runs)
    window = min(window, count)
    lowest = _sliding(runs, window, np.minimum)
    edge = np.zeros(window - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), window, np.maximum) == runs)
    order = np.lexsort((at, runs[at]))
    at, hashes = at[order], runs[at[order]]
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    near = same & np.concatenate([[False], np.diff(at) <= 2 * window])
    index = np.arange(len(at))
    turn = index - np.maximum.accumulate(np.where(near, 0, index))
    hashes = np.where(turn > 0, _mixed(hashes + turn.astype(np.uint64) * STEP), hashes)
    back = np.ones(len(at), bool)
    back[np.unique(hashes, return_index=True)[1]] = False
    places = starts[at].astype(np.int32)
    return hashes.view(np.int64), np.where(back, -1 - places, places)


def seed_pairs(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The hash of each seed together with the next one in the text, 0 for the last."""
    order = np.argsort(np.where(places < 0, -1 - places, places))
    values = hashes[order].view(np.uint64)
    joined = np.zeros(len(hashes), np.int64)
    joined[order[:-1]] = _mixed(values[:-1] * STEP + values[1:]).view(np.int64)
    return joined


def seed_table(docs: DataFrame) -> DataFrame:
    """(seed, pair, doc, at) for all documents with a doc_id.

    ``pair`` is the hash of a seed and the next one in the text, 0 for the last.
    """

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                rows = [seeds(text) for text in part["text"]]
                yield pd.DataFrame({"seed": np.concatenate([r[0] for r in rows]),
                                    "pair": np.concatenate([seed_pairs(*r) for r in rows]),
                                    "doc": np.repeat(part["doc_id"].to_numpy(np.int64), [len(r[0]) for r in rows]),
                                    "at": np.concatenate([r[1] for r in rows]).astype(np.int32)})

    return docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long"), "text").mapInPandas(found, "seed long, pair long, doc long, at int")


def chain(here: np.ndarray, there: np.ndarray, pairs: np.ndarray | None = None) -> list[tuple[int, int]]:
    """(first, last) match of each chain worth more than one match.

    Matches are sorted by their place ``here``.  A match continues the chain
    before it, in both texts, that leaves it the best score.  Where ``pairs`` is
    true, a match counts as two.
    """
    ranks = np.unique(there, return_inverse=True)[1] + 1
    size = int(ranks.max())
    tree: list[tuple[float, int]] = [(0.0, -1)] * (size + 1)
    score, origin = [0.0] * len(here), list(range(len(here)))
    links = [1] * len(here) if pairs is None else (1 + pairs).tolist()
    cost = (GAP_COST * (here + there)).tolist()
    ranks = ranks.tolist()
    at = 0
    while at < len(here):
        stop = at
        while stop < len(here) and here[stop] == here[at]:  # equal places don't follow each other
            best, r = (0.0, -1), ranks[stop] - 1
            while r:
                best = max(best, tree[r])
                r &= r - 1
            gain = best[0] - cost[stop]
            score[stop] = SEED_GAIN + max(0.0, gain)
            if best[1] >= 0 and gain > 0:
                origin[stop], links[stop] = origin[best[1]], links[best[1]] + links[stop]
            stop += 1
        for i in range(at, stop):
            entry, r = (score[i] + cost[i], i), ranks[i]
            while r <= size:
                tree[r] = max(tree[r], entry)
                r += r & -r
        at = stop
    return list({origin[i]: i for i in range(len(here)) if links[i] > 1}.items())


def chained_matches(here: np.ndarray, there: np.ndarray, pairs: np.ndarray) -> list[np.ndarray]:
    """The matches of each chain, as sorted positions in ``here`` and ``there``.

    A chain takes all matches between its ends.  What lies outside all chains is
    chained again, until no chain is left.
    """
    found, left = [], np.arange(len(here))
    while len(left):
        ends = chain(here[left], there[left], pairs[left])
        if not ends:
            break
        free = np.ones(len(left), bool)
        for first, last in ends:
            inside = np.arange(first, last + 1)
            places = there[left[inside]]
            inside = inside[(places >= places[0]) & (places <= places[-1]) & free[inside]]
            free[inside] = False
            if len(inside):
                found.append(left[inside])
        left = left[free]
    return found


def chains(docs: DataFrame) -> DataFrame:
    """Chains between a document and an earlier one.

    Columns: doc, first, and ``places``: for each match, in order, the character
    places of the seed in the document (at) and in the earlier one (first_at).
    """
    table = cut_lineage(seed_table(docs))
    firsts = cut_lineage(
        table.groupBy("seed").agg(F.min("doc").alias("first"), F.max("doc").alias("last"),
                                  F.min_by("at", F.when(F.col("at") >= 0, F.col("doc"))).alias("first_at"), F.count("*").alias("held"))
        .where("first < last").drop("last"))
    place = F.when(F.col("at") < 0, -1 - F.col("at")).otherwise(F.col("at")).cast("long")
    # Two documents can only share a pair whose first seed they share.
    shared = cut_lineage(join_counted(table, firsts, "seed", "held").select("pair", "doc", place.alias("at"), "first", "first_at"))
    pairs = shared.where("pair != 0")
    holders = cut_lineage(
        pairs.groupBy("pair").agg(F.min("doc").alias("first"), F.max("doc").alias("last"),
                                  F.min_by("at", F.struct("doc", "at")).alias("first_at"), F.count("*").alias("held"))
        .where("first < last").drop("last"))

    def match(mark: int) -> list[Column]:
        return [F.col("doc"), F.col("first"), F.shiftleft("at", 32).bitwiseOR(F.col("first_at").cast("long"))
                .bitwiseOR(F.lit(mark).cast("long")).alias("match")]

    matches = (shared.where("doc > first").select(match(0))
               .union(join_counted(pairs.drop("first", "first_at"), holders, "pair", "held").where("doc > first").select(match(PAIR)))
               .groupBy("doc", "first").agg(F.collect_list("match").alias("matches"))
               .where((F.size("matches") > 1) | (F.col("matches")[0].bitwiseAND(F.lit(PAIR).cast("long")) != 0)))

    @F.pandas_udf("array<array<long>>")
    def chained(rows: pd.Series) -> pd.Series:
        found = []
        for row in rows:
            places = np.unique(row & ~PAIR)
            marked = np.isin(places, row[row & PAIR != 0] & ~PAIR)
            found.append([places[k] for k in chained_matches(places >> 32, places & 0x7FFFFFFF, marked)])
        return pd.Series(found)

    return (matches.select("doc", "first", F.explode(chained("matches")).alias("chain"))
            .select("doc", "first", F.transform("chain", lambda match: F.struct(
                F.shiftright(match, 32).cast("int").alias("at"),
                match.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int").alias("first_at"))).alias("places")))


def grow(here: list[str], there: list[str]) -> tuple[int, int, int, bool, bool]:
    """(words here, words there, agreeing words, open here, open there) of the best common start.

    A differing word takes away what four agreeing ones add, so whatever is
    kept agrees in four fifths.  A text is open if
    more words at its end could change the result.
    """
    i = j = agreed = score = 0
    best = (0, 0, 0, 0)
    reach = LOOK_AHEAD + AGREEING
    while i < len(here) and j < len(there):
        if here[i] == there[j]:
            i, j, agreed, score = i + 1, j + 1, agreed + 1, score + 1
            if score > best[0]:
                best = score, i, j, agreed
            continue
        # One or two words changed, added or left out: the nearest steps, without the search below.
        near = next(((x, y) for x, y in ((0, 1), (1, 0), (0, 2), (1, 1), (2, 0))
                     if here[i + x:i + x + AGREEING] == there[j + y:j + y + AGREEING]
                     and min(len(here) - i - x, len(there) - j - y) >= AGREEING), None)
        if near:
            i, j, score = i + near[0], j + near[1], score - 4 * max(near)
            if score < best[0] - 4 * LOOK_AHEAD:
                break
            continue
        ahead = {tuple(there[j + y:j + y + AGREEING]): y
                 for y in reversed(range(min(LOOK_AHEAD, len(there) - j - AGREEING + 1)))}
        steps = [(x + y, x, y) for x in range(min(LOOK_AHEAD, len(here) - i - AGREEING + 1))
                 if (y := ahead.get(tuple(here[i + x:i + x + AGREEING]))) is not None]
        if not steps:
            break
        _, x, y = min(steps)
        i, j, score = i + x, j + y, score - 4 * max(x, y)
        if score < best[0] - 4 * LOOK_AHEAD:
            break
    return *best[1:], i + reach > len(here), j + reach > len(there)


def align(here: str, there: str, places: Iterable[tuple[int, int]], min_words: int = MIN_WORDS,
          min_similarity: float = MIN_SIMILARITY,
          more: tuple[bool, bool, bool, bool] = (False,) * 4) -> list[tuple[int, int, int, int, int, float]] | None:
    """Align two texts around the words they share at the given places.

    Returns (start, end, first_start, first_end, words, similarity) of each
    passage that counts, places in characters.  ``more`` tells whether the text
    goes on before and behind ``here``, and before and behind ``there``; nothing
    is returned if an alignment needs what lies there.  An alignment ends where the texts
    differ for long; the next one starts at the next place behind it.
    """
    spans = [[m.span() for m in WORD.finditer(text)] for text in (here, there)]
    words = [[text[a:b].lower() for a, b in own] for text, own in zip((here, there), spans)]
    starts = [[a for a, _ in own] for own in spans]
    found = []
    taken = 0  # words here that the passages found so far reach to
    tried = (0, 0, 0)  # end here, start and end there of the last alignment
    for place, first_place in places:
        i, j = bisect_left(starts[0], place), bisect_left(starts[1], first_place)
        if i < taken or (i < tried[0] and tried[1] <= j < tried[2]) or i == len(starts[0]) or j == len(starts[1]):
            continue
        right = grow(words[0][i:], words[1][j:])
        left = grow(words[0][taken:i][::-1], words[1][:j][::-1])
        if ((right[3] and more[1]) or (right[4] and more[3]) or (left[4] and more[2])
                or (left[3] and more[0] and not taken)):
            return None
        size, first_size, agreed = (a + b for a, b in zip(left[:3], right[:3]))
        a, b = i - left[0], j - left[1]
        tried = a + size, b, b + first_size
        if agreed and size >= min_words and agreed / max(size, first_size) >= min_similarity:
            taken = a + size
            found.append((spans[0][a][0], spans[0][taken - 1][1], spans[1][b][0], spans[1][tried[2] - 1][1],
                          size, agreed / max(size, first_size)))
    return found


def earliest_passages(rows: Iterable[dict]) -> list[dict]:
    """A document's passages without those that earlier documents cover already.

    A word or two (``EDGE`` characters) that agree by chance at an end add nothing.
    """
    kept, starts, ends = [], [], []  # the text covered so far, as ranges in order
    for row in sorted(rows, key=lambda r: (r["first"], r["start"], -r["end"])):
        k = bisect_right(starts, row["start"] + EDGE) - 1
        if k >= 0 and ends[k] + EDGE >= row["end"]:
            continue
        kept.append(row)
        a, b = bisect_left(ends, row["start"]), bisect_right(starts, row["end"])
        starts[a:b], ends[a:b] = ([min([row["start"], *starts[a:b]])], [max([row["end"], *ends[a:b]])])
    return kept


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS,
                      min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document has, too.

    Each is given with the earliest document found to have it.

    Columns: doc_id, passage_start, passage_end, first_doc_id, first_start, first_end
    (characters, ends excluded), n_words and similarity.  Documents are in order
    of doc_id; rows without a doc_id or text take no part.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("key"), "text")
    todo, margin, parts = cut_lineage(chains(docs)), MARGIN, []
    while not parts or not todo.isEmpty():
        tried = cut_lineage(_aligned(todo, texts, margin, min_words, min_similarity))
        parts.append(tried.where("passages IS NOT NULL").select("doc", "first", F.explode("passages").alias("s")))
        todo = tried.where("passages IS NULL").select("doc", "first", "places")
        margin = min(margin * WIDER, 1 << 30)

    @F.pandas_udf("array<struct<first long, start int, end int, first_start int, first_end int, n_words int, "
                  "similarity double>>")
    def earliest(rows: pd.Series) -> pd.Series:
        return pd.Series([earliest_passages(row) for row in rows])

    return (reduce(DataFrame.union, parts).groupBy("doc").agg(F.collect_list(F.struct("first", "s.*")).alias("all"))
            .select("doc", F.explode(earliest("all")).alias("s"))).select(
        F.col("doc").alias("doc_id"), F.col("s.start").alias("passage_start"), F.col("s.end").alias("passage_end"),
        F.col("s.first").alias("first_doc_id"), "s.first_start", "s.first_end", "s.n_words", "s.similarity")


def _aligned(found: DataFrame, texts: DataFrame, margin: int, min_words: int, min_similarity: float) -> DataFrame:
    """(doc, first, places, passages) of each chain; ``passages`` is null, and
    ``places`` is kept, where an alignment needs more than ``margin`` characters around the chain."""

    def cut(place: str) -> Column:
        begin = F.greatest(F.array_min(f"places.{place}") - margin, F.lit(0))
        end = F.array_max(f"places.{place}") + margin
        return F.struct(begin.alias("begin"), (end < F.length("text")).alias("more"),
                        F.substring("text", begin + 1, end - begin).alias("text"))

    sides = found.join(texts, F.col("first") == F.col("key")).select(*found.columns, cut("first_at").alias("there"))
    sides = sides.join(texts, F.col("doc") == F.col("key")).select(*sides.columns, cut("at").alias("here"))

    @F.pandas_udf("array<struct<start int, end int, first_start int, first_end int, n_words int, similarity double>>")
    def aligned(here: pd.DataFrame, there: pd.DataFrame, at: pd.Series, first_at: pd.Series) -> pd.Series:
        found = []
        for a, b, x, y in zip(here.itertuples(), there.itertuples(), at, first_at):
            rows = align(a.text, b.text, zip((x - a.begin).tolist(), (y - b.begin).tolist()), min_words, min_similarity,
                         (a.begin > 0, a.more, b.begin > 0, b.more))
            found.append(rows and [(s + a.begin, e + a.begin, fs + b.begin, fe + b.begin, n, same)
                                   for s, e, fs, fe, n, same in rows])
        return pd.Series(found, dtype=object)

    passages = aligned("here", "there", "places.at", "places.first_at")
    return sides.select("doc", "first", "places", passages.alias("passages")).withColumn(
        "places", F.when(F.col("passages").isNull(), F.col("places")))


def kept_ranges(spans: np.ndarray) -> list[int]:
    """What packed (start, end) ranges leave of a text, packed alike and in order."""
    kept, at = [], 0
    for span in np.sort(spans).tolist():
        start, end = span >> 32, span & 0x7FFFFFFF
        if start > at:
            kept.append(at << 32 | start)
        at = max(at, end)
    return [*kept, at << 32 | 0x7FFFFFFF]


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS,
                           min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with each repeated passage cut from all documents but the first.

    Rows that repeat a doc_id are cut alike; null texts and rows without a
    doc_id stay as they are.
    """

    @F.pandas_udf("array<long>")
    def kept(spans: pd.Series) -> pd.Series:
        return pd.Series([kept_ranges(s) for s in spans])

    span = F.shiftleft(F.col("passage_start").cast("long"), 32).bitwiseOR(F.col("passage_end").cast("long"))
    cuts = (repeated_passages(docs, min_words, min_similarity).groupBy(F.col("doc_id").alias("cut_id"))
            .agg(F.collect_set(span).alias("spans")).select("cut_id", kept("spans").alias("kept")))
    left = F.expr("""array_join(transform(kept, k -> substring(doc.text, int(shiftright(k, 32)) + 1,
                     int((k & 2147483647L) - shiftright(k, 32)))), '')""")
    return (docs.select(F.struct("*").alias("doc")).join(cuts, F.col("doc.doc_id") == F.col("cut_id"), "left")
            .select(*[F.when(F.col("kept").isNull(), F.col("doc.text")).otherwise(left).alias("text")
                      if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]))
