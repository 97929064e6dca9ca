"""Conversation repair on made-up turns, against a search over all repairs."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from docsync.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, codes string, letters int"
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """(cost, edits, roles) by a best-first search over the roles written so far."""
    seen = set()
    queue = [(0, "", 0, "", ())]
    while queue:
        cost, edits, at, roles, out = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, out
        state = at, roles if len(roles) < 2 else roles[-1] + "+"
        if state in seen:
            continue
        seen.add(state)
        grown = []
        if at < len(turns):
            role, text, fault = turns[at]
            grown.append((4, "D", at + 1, "", None))
            if fault not in ("blank", "duplicate"):
                late = 3 * (fault == "truncated")
                grown.append((late, "K", at + 1, role[:1], (role, text)))
                grown += [(3 + late, "R", at + 1, r, (NAMES[r], text)) for r in "ua"]
        grown += [(3, "I", at, r, (NAMES[r], "")) for r in "ua"]
        for extra, letter, then, role, line in grown:
            if re.fullmatch("s?(ua)*u?", roles + role) and (role or letter == "D"):
                heapq.heappush(queue, (cost + extra, edits + letter, then, roles + role, out + ((line,) if line else ())))
    raise AssertionError


def expected(rows):
    by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        by_id[conv_id].append((turn is not None, turn or 0, role, hashlib.md5(text.encode()).digest(), text))
    found = {}
    for conv_id, turns in by_id.items():
        marked, known = [], set()
        for _, _, role, _, text in sorted(turns):
            body = text.strip(" \t\n\x0b\x0c\r")
            fault = ("blank" if not body else "duplicate" if (role, text) in known
                     else "truncated" if body[-1] not in ".!?" else None)
            known.add((role, text))
            marked.append((role, text, fault))
        cost, edits, lines = cheapest(marked)
        numbers = {t[1] for t in turns if t[0]}
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(marked, marked[1:])]
        found[conv_id] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(sum(m[2] == f for m in marked) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, lines)
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up chats with every kind of fault, nulls, repeated turn numbers and other roles."""
    rng = random.Random(4)
    texts = ["Yes.", "No", "Why?", "Fine!\n ", "", "\t", None, "Über 漢.", "\x1c", "a?b"]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None, "User"]
    found = []
    for conv_id in [None, *range(300)]:
        for turn in range(rng.randint(1, 14)):
            number = rng.choice([turn, turn, turn, turn + 3, None])
            found.append((conv_id, number, rng.choice(roles[:rng.choice([5, 9])]),
                          rng.choice(texts) if rng.random() < 0.4 else f"Line {turn}."))
    return found + found[:40]


def test_repairs_equal_a_search(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    found = conversations.repairs(table)
    want = expected(rows)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {k: v[:-1] for k, v in want.items()}
    turns = conversations.repaired_turns(table, found)
    lines = defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: r["place"]):
        assert r["place"] == len(lines[r["conv_id"]])
        lines[r["conv_id"]].append((r["role"], r["text"]))
    assert lines == {k: list(v[-1]) for k, v in want.items() if v[-1]}
    digests = {r[0]: r[1] for r in conversations.transcript_digests(turns).collect()}
    assert digests == {k: hashlib.sha256("\n".join(map(":".join, v)).encode()).hexdigest() for k, v in lines.items()}


def test_every_short_conversation():
    """All symbol sequences up to four turns, with blocks of every length."""
    table = conversations.BlockTable()
    names = {0: ("x", "", "blank")} | {1 + 2 * r + t: ("suao"[r], "t", "truncated" if t else None)
                                      for r in range(4) for t in range(2)}
    for size in range(5):
        for number in range(0, 9 ** size, 1 if size < 4 else 7):
            symbols = [number // 9 ** i % 9 for i in range(size)]
            assert table.repair(np.array(symbols, np.int64)) == cheapest([names[s] for s in symbols])[:2]


def test_very_long_conversation(spark):
    texts = [(1, i, ("user", "assistant")[i % 2], f"Made-up line {i}.") for i in range(50_000)]
    table = spark.createDataFrame(texts[:30_001] + texts[30_002:], "conv_id int, turn int, role string, text string")
    found = conversations.repairs(table).collect()
    # The assistant's turn 30,001 is missing: an empty one takes its place.
    assert [tuple(r) for r in found] == [(1, 1, 0, 0, 0, 1, 3, "K" * 30_001 + "I" + "K" * 19_998)]


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    found = conversations.repairs(table)
    assert found.count() == 0
    assert conversations.transcript_digests(conversations.repaired_turns(table, found)).count() == 0
