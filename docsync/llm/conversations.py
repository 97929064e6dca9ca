"""Repair of conversation structure at the least cost.

A sound conversation is empty or has an optional system turn and then user and
assistant turns that alternate, user first and assistant last.  Turns can be
kept, given another role or deleted, and empty ones inserted.

What an edit costs depends only on a turn's role and fault and on the role
before it.  So the least costs from a turn to the end form a vector with one
entry for each possible last role, and, less its smallest entry, it is one of a
few such vectors.  For every block of ``BLOCK`` turns a table says which vector
the block turns each vector into, and at what cost.  A conversation is read
backward, one look-up a block; blocks are then opened, again from their ends, to
trace the edits forward, so that of equally cheap repairs the first in
alphabetical order is found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
BLOCK = 4
RE_ROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
# Turns of one conversation whose codes are gathered at a time.
SPAN = 1024

# Last role so far: none, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
# The only role that may be inserted or given after each last role.
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = ("", "system", "user", "assistant")
TURN_COLUMNS = ["conv_id", "place", "role", "text"]

# A turn's code is a letter: 4 * fault + role, roles being system, user, assistant and others.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
CODE_BASE = ord("a")
# Symbols tell apart what matters for costs: 0 must go, others are 1 + 2 * role + truncated.
SYMBOLS = 9
SYMBOL_OF_CODE = np.array([1 + 2 * (code % 4) + code // 4 if code // 4 < BLANK else 0 for code in range(16)])


def _after_keeping(last: int, role: int) -> int | None:
    """The last role once a turn of ``role`` (0 system, 1 user, 2 assistant) is kept, if it may be."""
    if role == 0:
        return SYSTEM if last == NONE else None
    return role + 1 if role < 3 and FOLLOWS[last] == role + 1 else None


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    """Least costs when turns may be inserted first."""
    user = min(costs[USER], INSERT + costs[ASSISTANT])
    return (min(costs[NONE], INSERT + user), min(costs[SYSTEM], INSERT + user), user,
            min(costs[ASSISTANT], INSERT + costs[USER]))


def _edits(symbol: int, last: int, ahead: tuple[float, ...]) -> Iterator[tuple[str, int, float]]:
    """(letter, last role then, least cost to the end) of the ways to deal with a turn."""
    yield "D", last, DELETE + ahead[last]
    if symbol:
        role, truncated = divmod(symbol - 1, 2)
        kept = _after_keeping(last, role)
        if kept is not None:
            yield "K", kept, CUT_OFF * truncated + ahead[kept]
        yield "R", FOLLOWS[last], RE_ROLE + CUT_OFF * truncated + ahead[FOLLOWS[last]]


def _before(symbol: int, ahead: tuple[float, ...]) -> tuple[float, ...]:
    """Least costs from a turn on, given those from the next turn on."""
    return _with_inserts([min(cost for _, _, cost in _edits(symbol, last, ahead)) for last in range(4)])


END = _with_inserts([0, float("inf"), float("inf"), 0])


class BlockTable:
    """For each length up to ``BLOCK``: vector and block -> vector before the block, added cost."""

    def __init__(self) -> None:
        self.vectors, numbers, steps = [END], {END: 0}, []
        for vector in self.vectors:  # grows while new vectors turn up
            row = []
            for symbol in range(SYMBOLS):
                costs = _before(symbol, vector)
                least = min(costs)
                plain = tuple(c - least for c in costs)
                if plain not in numbers:
                    numbers[plain] = len(self.vectors)
                    self.vectors.append(plain)
                row.append((numbers[plain], int(least)))
            steps.append(row)
        one = np.array(steps, np.int64)
        tables = [one]
        for _ in range(BLOCK - 1):
            # Put a symbol in front of every known block: it is read last.
            behind = tables[-1]
            step = one[behind[:, :, 0]]
            step[:, :, :, 1] += behind[:, :, None, 1]
            tables.append(step.transpose(0, 2, 1, 3).reshape(len(one), -1, 2))
        self.tables = [None] + [[[tuple(cell) for cell in row] for row in table.tolist()] for table in tables]

    @lru_cache(maxsize=200_000)
    def open_block(self, size: int, block: int, behind: int, last: int) -> tuple[str, int]:
        """The edits of a block and the last role after it, for the vector behind it and the last role before."""
        symbols = [block // SYMBOLS ** (size - 1 - i) % SYMBOLS for i in range(size)]
        costs = [self.vectors[behind]]
        for symbol in reversed(symbols):
            costs.append(_before(symbol, costs[-1]))
        letters = []
        for symbol in symbols:
            here, ahead = costs.pop(), costs[-1]
            while True:
                options = [*_edits(symbol, last, ahead), ("I", FOLLOWS[last], INSERT + here[FOLLOWS[last]])]
                letter, last, _ = min(option for option in options if option[2] == here[last])
                letters.append(letter)
                if letter != "I":
                    break
        return "".join(letters), last

    def repair(self, symbols: np.ndarray) -> tuple[int, str]:
        """(least cost, edits) of a whole conversation; I inserts a turn before the next letter's."""
        head = len(symbols) % BLOCK
        blocks = (symbols[head:].reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)).tolist()
        sizes = [BLOCK] * len(blocks)
        if head:
            blocks.insert(0, int(symbols[:head] @ SYMBOLS ** np.arange(head - 1, -1, -1)))
            sizes.insert(0, head)
        behind, vector, cost = [], 0, 0
        for size, block in zip(reversed(sizes), reversed(blocks)):
            behind.append(vector)
            vector, added = self.tables[size][vector][block]
            cost += added
        cost += int(self.vectors[vector][NONE])
        last, edits = NONE, []
        for size, block in zip(sizes, blocks):
            letters, last = self.open_block(size, block, behind.pop(), last)
            edits.append(letters)
        while END[last]:
            last = FOLLOWS[last]
            edits.append("I")
        return cost, "".join(edits)


@lru_cache(maxsize=1)
def block_table() -> BlockTable:
    return BlockTable()


def count_illegal(roles: np.ndarray) -> int:
    """Neighbours other than system-user, user-assistant and assistant-user."""
    first, then = roles[:-1], roles[1:]
    legal = (then == 1) & ((first == 0) | (first == 2)) | (first == 1) & (then == 2)
    return int(len(first) - legal.sum())


def _turns(rows: DataFrame) -> DataFrame:
    """(conv_id, known, turn, role, said, text): sorted by the middle four, a conversation is in order."""
    return rows.select("conv_id", F.col("turn").isNotNull().alias("known"), "turn",
                       F.coalesce("role", F.lit(" ")).alias("role"),
                       F.coalesce("text", F.lit(" ")).alias("text")).select(
        "conv_id", "known", "turn", "role", F.unhex(F.md5("text")).alias("said"), "text")


def _letter(code: Column) -> Column:
    return F.char(code + CODE_BASE)


def _codes(rows: DataFrame) -> DataFrame:
    """(conv_id, codes, gaps): a letter for each turn of a conversation, in order.

    Texts stay behind; copies of a turn are counted before they are moved, and
    codes are joined for spans of turns first, so a very long conversation is
    spread over many tasks until it is down to a byte a turn.
    """
    body = F.rtrim("text", F.lit(BLANKS))
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.when(body == "", BLANK).when(F.right(body, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    turns = (_turns(rows).withColumn("code", 4 * fault + role).groupBy(
        "conv_id", "known", "turn", "role", "said", "code").agg(F.count("*").cast("int").alias("copies")))
    place = F.struct("known", "turn")
    again = (turns.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("said").alias("s"))
             .agg(F.min(place).alias("first"), F.count("*").alias("places")).where("places > 1"))
    turns = turns.join(again, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r"))
                       & (F.col("said") == F.col("s")), "left")
    copy = _letter(4 * DUPLICATE + F.col("code") % 4)
    letters = (F.when(F.floor(F.col("code") / 4) == BLANK, F.repeat(_letter(F.col("code")), F.col("copies")))
               .when(F.col("first") < place, F.repeat(copy, F.col("copies")))
               .otherwise(F.concat(_letter(F.col("code")), F.repeat(copy, F.col("copies") - 1))))

    def joined(*order: str) -> Column:
        """The letters of a group in the order of the named columns."""
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*order, "letters"))),
                                        lambda t: t["letters"]), "")

    spans = (turns.withColumn("letters", letters).withColumn("span", F.floor(F.col("turn") / SPAN))
             .groupBy("conv_id", "known", "span")
             .agg(joined("turn", "role", "said").alias("letters"), F.min("turn").alias("low"),
                  F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns")))
    return spans.groupBy("conv_id").agg(
        joined("known", "span").alias("codes"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"))


def repairs(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): its faults and cheapest repair.

    Columns: conv_id, gaps (turn numbers left out), blank, duplicate and
    truncated (turns, each counted for its first fault), illegal (neighbouring
    roles that may not follow one another), cost and audit.  ``audit`` has a
    letter per edit in order: Keep, Rerole, Delete or Insert.

    Turns are taken by number, those without one first; turns of one number by
    role, then by a hash of the text.  A null role or text counts as one blank,
    null conv_ids are one conversation, other columns are ignored.
    """

    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    def repaired(conversations: pd.Series) -> pd.DataFrame:
        table, found = block_table(), []
        for text in conversations:
            codes = np.frombuffer(text.encode(), np.uint8).astype(np.int64) - CODE_BASE
            faults = np.bincount(codes // 4, minlength=4)
            found.append((faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], count_illegal(codes % 4),
                          *table.repair(SYMBOL_OF_CODE[codes])))
        return pd.DataFrame(found, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    return _codes(rows).select("conv_id", "gaps", repaired("codes").alias("r")).select("conv_id", "gaps", "r.*")


def repaired_turns(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The turns (conv_id, place, role, text) left when ``found``, the result of ``repairs``, is applied.

    ``place`` counts from 0.  A conversation's turns lie in order in one
    partition and are read as a stream, never held together.
    """
    key = F.col("conv_id").cast("string").alias("conv_id")
    audits = found.select(key, F.lit(False).alias("is_turn"), F.lit(False).alias("known"),
                          F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.lit(None).cast("binary").alias("said"), F.col("audit").alias("text"))
    turns = _turns(rows).select(key, F.lit(True).alias("is_turn"), "known", F.col("turn").cast("long"),
                                "role", "said", "text")
    ordered = (audits.union(turns).repartition("conv_id")
               .sortWithinPartitions("conv_id", "is_turn", "known", "turn", "role", "said")
               .select("conv_id", "is_turn", "role", "text"))

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, audit, at, last, place = None, "", 0, NONE, 0

        def put(role: str, text: str) -> tuple:
            nonlocal last, place
            last, place = "sua".index(role[0]) + 1, place + 1
            return conv_id, place - 1, role, text

        def inserted() -> Iterator[tuple]:
            nonlocal at
            while audit[at:at + 1] == "I":
                at += 1
                yield put(ROLE_NAMES[FOLLOWS[last]], "")

        for batch in batches:
            out: list[tuple] = []
            for row_id, is_turn, role, text in zip(*(batch[c] for c in batch)):
                out += inserted()
                if is_turn:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        out.append(put(role if edit == "K" else ROLE_NAMES[FOLLOWS[last]], text))
                else:
                    conv_id, audit, at, last, place = row_id, text, 0, NONE, 0
            yield pd.DataFrame(out, columns=TURN_COLUMNS)
        yield pd.DataFrame(inserted(), columns=TURN_COLUMNS)

    return _with_id_type(ordered.mapInPandas(apply, "conv_id string, place long, role string, text string"), rows)


def _with_id_type(found: DataFrame, rows: DataFrame) -> DataFrame:
    """``conv_id`` as in ``rows``; between tasks it travels as text, which keeps nulls and long numbers exact."""
    return found.withColumn("conv_id", F.col("conv_id").cast(rows.schema["conv_id"].dataType))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines ``role:text``, for the result of ``repaired_turns``."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id = running = None
        for batch in batches:
            done = []
            for row_id, place, role, text in zip(*(batch[c] for c in TURN_COLUMNS)):
                if place == 0:
                    if running:
                        done.append((conv_id, running.hexdigest()))
                    conv_id, running = row_id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if running:
            yield pd.DataFrame([(conv_id, running.hexdigest())], columns=["conv_id", "sha256"])

    plain = turns.withColumn("conv_id", F.col("conv_id").cast("string"))
    return _with_id_type(plain.mapInPandas(digest, "conv_id string, sha256 string"), turns)
