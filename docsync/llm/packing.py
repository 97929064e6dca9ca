"""Packing of tokenised documents into sequences of a fixed length.

The plan is made from the histogram of piece lengths alone, so its size depends
on the sequence length, not on the number of documents:

1. Enumerate every pattern of up to three length classes that fills a sequence.
2. Fit a repeat count for each pattern to the histogram by non-negative least
   squares, and round down.
3. Take real lengths for each pattern: the longest left of all classes but the
   last, then the longest that still fits.
4. Pack what remains, longest first, into the fullest sequence with room.

Documents then look up their places by (length, rank among equal lengths).
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm.bpe import byte_letters
from docsync.llm.ranking import number_within, with_row_ids
from docsync.session import cut_lineage

SEQUENCE_LENGTH = 2048
LENGTH_CLASSES = 64
END_ID = 0
# Byte-level vocabularies split texts this way before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# The tokenizer's own splitter recurses over white space; longer runs are cut out before it sees them.
LONGEST_BLANK = 10_000
BLANKS = regex.compile(r"\p{White_Space}++")


@lru_cache(maxsize=4)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer file; its ids are its merge ranks."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers; special tokens are recognised."""
    ids, at = [], 0
    if len(text) > LONGEST_BLANK:
        for blank in BLANKS.finditer(text):
            # The last blank before a word isn't merged with those ahead of it.
            end = blank.end() - (blank.end() < len(text))
            if end - blank.start() >= LONGEST_BLANK:
                ids += _encode_plain(encoding, text[at:blank.start()])
                ids += encoding._encode_single_piece(text[blank.start():end])
                at = end
    ids += _encode_plain(encoding, text[at:])
    return np.array(ids, "<u4").tobytes()


def _encode_plain(encoding: tiktoken.Encoding, text: str) -> list[int]:
    return encoding.encode(text, allowed_special="all") if "<|" in text else encoding.encode_ordinary(text)


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pieces(docs: DataFrame, length: int = SEQUENCE_LENGTH, path: str | None = None,
           keep_ids: bool = False) -> DataFrame:
    """One row per piece of at most ``length`` tokens, ids packed as 32-bit integers.

    Every document ends with the id 0; a null text is an empty one.  A longer
    document is cut into full pieces, the first of which takes the remainder.
    Columns: doc_id, piece, start, length, ids_crc32 and, if asked for, ids.
    """
    path = path or default_path()
    fields = "piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids

    @F.pandas_udf(f"array<struct<{fields}>>")
    def cut(texts: pd.Series) -> pd.Series:
        encoding, out = byte_encoding(path), []
        for text in texts:
            ids = (encode(encoding, text) if text else b"") + END_ID.to_bytes(4, "little")
            total = len(ids) // 4
            edges = [0, *range(total % length or length, total + 1, length)] if total > length else [0, total]
            rows = []
            for k, (a, b) in enumerate(zip(edges, edges[1:])):
                part = ids[4 * a:4 * b]
                row = {"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(part)}
                rows.append(row | {"ids": part} if keep_ids else row)
            out.append(rows)
        return pd.Series(out)

    return docs.select("doc_id", F.explode(cut("text")).alias("p")).select("doc_id", "p.*")


def fit_nonnegative(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |matrix x - target|, by the active-set method."""
    x = np.zeros(matrix.shape[1])
    active = np.zeros(len(x), bool)
    scale = 1e-9 * max(1.0, float(np.abs(target).max()))
    for _ in range(3 * len(x)):
        gain = np.where(active, -np.inf, matrix.T @ (target - matrix @ x))
        if gain.max() <= scale:
            break
        active[gain.argmax()] = True
        while True:
            best = np.zeros(len(x))
            best[active] = np.linalg.lstsq(matrix[:, active], target, rcond=None)[0]
            low = active & (best <= 0)
            if not low.any():
                break
            step = np.min(x[low] / (x[low] - best[low] + 1e-300))
            x += step * (best - x)
            active &= x > 1e-12
            x[~active] = 0
        x = best
    return x


def class_patterns(classes: int) -> list[tuple[int, ...]]:
    """Up to three length classes, longest first, whose upper ends fill a sequence."""
    found = [(classes,)] + [(a, classes - a) for a in range((classes + 1) // 2, classes)]
    for a in range(1, classes):
        found += [(a, b, classes - a - b) for b in range(1, a + 1) if 1 <= classes - a - b <= b]
    return found


def plan_sequences(histogram: dict[int, int], length: int = SEQUENCE_LENGTH,
                   classes: int = LENGTH_CLASSES) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in one sequence, number of such sequences) that use up the histogram."""
    left = {n: c for n, c in histogram.items() if c}
    order = sorted(left)
    width = length / classes
    cell = lambda n: min(classes, int(-(-n // width)))
    plan: list[tuple[tuple[int, ...], int]] = []

    def longest(most: int, least: int = 1) -> int | None:
        """The longest length left in [least, most]."""
        at = bisect_left(order, most + 1) - 1
        return order[at] if at >= 0 and order[at] >= least else None

    def take(pattern: tuple[int, ...], most: float) -> int:
        """Use ``pattern`` as often as the lengths last, at most ``most`` times."""
        times = int(min([most, *(left[n] // pattern.count(n) for n in set(pattern))]))
        if times:
            plan.append((pattern, times))
            for n in pattern:
                left[n] -= times
            for n in {n for n in pattern if not left[n]}:
                order.pop(bisect_left(order, n))
        return times

    patterns = class_patterns(classes)
    matrix, target = np.zeros((classes, len(patterns))), np.zeros(classes)
    for k, pattern in enumerate(patterns):
        for c in pattern:
            matrix[c - 1, k] += 1
    for n, count in left.items():
        target[cell(n) - 1] += count
    repeats = np.floor(fit_nonnegative(matrix, target) + 1e-6)
    for k in sorted(range(len(patterns)), key=lambda k: (-patterns[k][0], k)):
        wanted = repeats[k]
        while wanted >= 1:
            chosen: list[int] = []
            for c in patterns[k][:-1]:
                n = longest(int(c * width), int((c - 1) * width) + 1)
                if n is None or n in chosen and left[n] <= chosen.count(n):
                    break
                chosen.append(n)
            else:
                n = longest(length - sum(chosen))
                if n is not None and left[n] > chosen.count(n):
                    wanted -= (times := take((*chosen, n), wanted))
                    if times:
                        continue
            break

    # The rest: longest first into the fullest sequence with room.
    room = sorted({length - sum(p) for p, _ in plan})
    held: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for pattern, times in plan:
        held.setdefault(length - sum(pattern), []).append((pattern, times))

    def put(pattern: tuple[int, ...], times: int) -> None:
        space = length - sum(pattern)
        if space not in held:
            held[space] = []
            insort(room, space)
        held[space].append((pattern, times))

    for n in sorted(order, reverse=True):
        count = left[n]
        while count:
            at = bisect_left(room, n)
            if at == len(room):
                each = length // n
                if count >= each:
                    put((n,) * each, count // each)
                if count % each:
                    put((n,) * (count % each), 1)
                break
            space = room[at]
            pattern, times = held[space].pop()
            if not held[space]:
                del held[space]
                room.pop(at)
            used = min(times, count)
            if times > used:
                put(pattern, times - used)
            put((*pattern, n), used)
            count -= used
    return [item for items in held.values() for item in items]


def pack(parts: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` column.

    Every sequence is filled from offset 0 without gaps.  Only the histogram
    of lengths, at most ``length`` rows, reaches the driver, and only the plan
    made from it is broadcast.  Lengths outside 1..``length`` are an error.
    """
    spark = parts.sparkSession
    rows = cut_lineage(with_row_ids(parts))
    histogram = {int(r[0]): r[1] for r in rows.groupBy("length").count().collect()}
    if histogram and not 1 <= min(histogram) <= max(histogram) <= length:
        raise ValueError(f"piece lengths must be between 1 and {length}")
    places, used, first = [], dict.fromkeys(histogram, 0), 0
    for pattern, times in plan_sequences(histogram, length):
        offset = 0
        for n in pattern:
            places.append((n, used[n], used[n] + times, first - used[n], offset))
            used[n] += times
            offset += n
        first += times
    table = spark.createDataFrame(
        places, "length long, from_rank long, to_rank long, shift long, offset long")
    ranked = number_within(rows, "length", "rank")
    return (ranked.join(F.broadcast(table), "length")
            .where("rank >= from_rank AND rank < to_rank")
            .withColumn("sequence_id", F.col("rank") + F.col("shift"))
            .drop("row", "part", "rank", "from_rank", "to_rank", "shift"))
