"""Exact duplicates on small made-up tables, against a plain grouping in Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from docsync.llm import exact_dedup, jobs

SCHEMA = "doc_id long, text string, kept string, shared int, row int"


def table(spark, texts):
    """Documents with extra columns named like the operator's own."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in texts], SCHEMA)


def expected(texts):
    groups = defaultdict(list)
    for i, text in texts:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i))
    rows = []
    for body, members in groups.items():
        first = min(members, key=lambda m: (m[0], m[1], m[2] or 0))
        digest = hashlib.sha256(body.encode()).hexdigest()
        rows += [(i, first[2], len(members), (n, none, i) == first, digest) for n, none, i in members]
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["a", "b", "ab", "ü", "漢", " ", "\n", "\x1c", " ", "long " * 30]
    found = [(i, " ".join(rng.choices(words, k=rng.randint(0, 4)))) for i in range(400)]
    # Same length and beginning, but another end; a very long text; empty and missing ones.
    found += [(1000 + i, "x" * 200 + str(i % 7)) for i in range(20)] + [(2000, "y " * 500_000), (2001, "y" * 500_000)]
    return found + [(3000, None), (3001, ""), (3002, "  \t"), (None, "a b")]


def test_groups_equal_a_plain_grouping(spark, texts):
    docs = table(spark, texts).repartition(7)
    rows = exact_dedup.exact_duplicates(docs, every_digest=True)
    assert rows.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted((tuple(r) for r in rows.collect()), key=repr) == expected(texts)


def test_lone_texts_are_told_apart_without_a_digest(spark, texts):
    rows = exact_dedup.exact_duplicates(table(spark, texts)).collect()
    want = {r[0]: r for r in expected(texts)}
    assert all(tuple(r)[:4] == want[r["doc_id"]][:4] for r in rows)
    assert all(r["text_sha256"] == want[r["doc_id"]][4] for r in rows if r["group_size"] > 1)
    assert any(r["text_sha256"] is None for r in rows)


def test_a_full_bitmap_misses_no_duplicate(spark, texts, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MOST_BITS", 1)
    rows = exact_dedup.exact_duplicates(table(spark, texts), every_digest=True).collect()
    assert sorted((tuple(r) for r in rows), key=repr) == expected(texts)


def test_dropping_leaves_one_text_of_each_group(spark, texts):
    left = exact_dedup.drop_exact_duplicates(table(spark, texts))
    assert left.columns == ["doc_id", "text", "kept", "shared", "row"]
    assert sorted((r["doc_id"] for r in left.collect()), key=repr) == sorted(
        (r[0] for r in expected(texts) if r[3]), key=repr)


def test_repeated_rows_keep_one(spark):
    rows = exact_dedup.exact_duplicates(table(spark, [(1, "a"), (1, "a"), (2, "a")])).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in rows) == [
        (1, 1, 3, False), (1, 1, 3, True), (2, 1, 3, False)]


def test_empty_table(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.equal_texts(spark, str(tmp_path)).count() == 0
