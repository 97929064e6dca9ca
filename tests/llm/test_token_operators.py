"""Tokenising, packing, sharding and vector search on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docsync.llm import bpe, jobs, packing, sharding, vector_search

# Made up to reach every branch of splitting, case and normal forms.
ODD_TEXTS = ["", " ", "a", "Hello, World's  end", "ab" * 3000, "!" * 500, "it's don'T we'LL I'm", "ΟΔΥΣΣΕΥΣ σς",
             "x <|endoftext|> y<|startoftext|>", "<|endoftext|><|endoftext|>", "é İ ıß 12½ 漢字かな한국 😀‍",
             "a\x1cb \x85 c　d", "tab\t tab \n \n line", "end \n"]


def random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    letters = "abcdeéöñ ÀΣςİß \t\n'stre12½!?&%^😀漢<|>_."
    return ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(count)]


@pytest.fixture(scope="module")
def library():
    return {name: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
            for name in ("word_bpe_49k.json", "byte_bpe_50k.json")}


def test_word_encoding_and_decoding_are_exact(library):
    own, other = bpe.word_bpe(bpe.default_path()), library["word_bpe_49k.json"]
    for text in ODD_TEXTS + random_texts(3000):
        ids = other.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, text
        assert own.decode(own.encode(text)) == other.decode(ids, skip_special_tokens=False), text


def test_byte_encoding_is_exact(library):
    own, other = packing.byte_encoding(packing.default_path()), library["byte_bpe_50k.json"]
    for text in ODD_TEXTS + random_texts(3000):
        assert np.frombuffer(packing.encode(own, text), "<u4").tolist() == other.encode(
            text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("text", [
    " " * 1_000_000, "\n" * 1_000_000, "a" * 1_000_000, "one" + " " * 1_000_000 + "two", "one" + "\n" * 1_000_000 + "two",
    "<|endoftext|>" + " \n" * 300_000 + "<|endoftext|>" + "\t" * 20_000 + "x" + " " * 20_000])
def test_byte_encoding_of_long_runs(library, text):
    own = packing.byte_encoding(packing.default_path())
    ids = library["byte_bpe_50k.json"].encode(text, add_special_tokens=False).ids
    assert np.array_equal(np.frombuffer(packing.encode(own, text), "<u4"), ids)


def test_long_words_take_linear_time(library):
    own, other = bpe.word_bpe(bpe.default_path()), library["word_bpe_49k.json"]
    rng = random.Random(4)
    for word in ("abcd" * 5_000, "a" * 20_000, "".join(rng.choices("abcdehinorst", k=20_000))):
        times = []
        for text in (word, word * 16):
            start = time.perf_counter()
            ids = own.encode(text)
            times.append(time.perf_counter() - start)
            assert np.array_equal(np.frombuffer(ids, "<u4"), other.encode(text, add_special_tokens=False).ids)
        assert times[1] < 60 * times[0] + 0.1  # quadratic time would be 256-fold


def test_encoding_a_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (None, "")], "doc_id long, text string")
    ids = docs.select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    rows = ids.select("*", bpe.decode(F.col("ids")).alias("text")).collect()
    assert [(r["doc_id"], r["text"]) for r in rows] == [(1, "a</w> b</w>"), (2, ""), (None, "")]


def test_documents_are_encoded_once(spark, tmp_path):
    texts = {1: "It's a b", 2: None, 3: "", None: "é 12"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digests = jobs.encode_documents(spark, str(tmp_path))
    own = bpe.word_bpe(bpe.default_path())
    want = {}
    for doc, text in texts.items():
        ids = own.encode(text or "")
        want[doc] = (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids).encode()).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in digests.collect()} == want
    plan = digests._jdf.queryExecution().executedPlan().toString()
    calls = re.search(r"ArrowEvalPython \[(.*?)\], \[", plan).group(1)
    assert plan.count("ArrowEvalPython") == 1 and calls.count("(text#") == 1


def check_packed(rows, ids: dict, length: int) -> int:
    """Every document is whole, every sequence gapless; returns the number of sequences."""
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        parts[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert parts.keys() == ids.keys()
    for doc, own in parts.items():
        at = 0
        for r in sorted(own, key=lambda r: r["piece"]):
            assert r["start"] == at
            assert r["ids_crc32"] == zlib.crc32(np.array(ids[doc][at:at + r["length"]], "<u4").tobytes())
            at += r["length"]
        assert at == len(ids[doc])
    for own in sequences.values():
        at = 0
        for offset, size in sorted(own):
            assert offset == at
            at += size
        assert at <= length
    return len(sequences)


def test_packing_is_whole_and_tight(spark, library):
    rng = random.Random(2)
    texts = {i: "word " * rng.choice([0, 1, 3, 10, 30, 60, 100, 400]) for i in range(400)} | {500: None}
    ids = {i: library["byte_bpe_50k.json"].encode(t or "", add_special_tokens=False).ids + [0]
           for i, t in texts.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    used = check_packed(packing.pack(packing.pieces(docs, 128), 128).collect(), ids, 128)
    assert used <= 1.02 * sum(map(len, ids.values())) / 128 + 1


def test_packing_plan_uses_every_length():
    rng = random.Random(3)
    for _ in range(20):
        histogram = {rng.randint(1, 2048): rng.randint(1, 500) for _ in range(rng.randint(1, 300))}
        used = defaultdict(int)
        for pattern, times in packing.plan_sequences(histogram):
            assert sum(pattern) <= 2048 and times > 0
            for n in pattern:
                used[n] += times
        assert used == histogram


def test_nonnegative_fit_beats_random_solutions():
    rng = np.random.default_rng(0)
    matrix, target = rng.random((8, 20)), rng.random(8) * 10
    x = packing.fit_nonnegative(matrix, target)
    assert (x >= 0).all()
    best = np.linalg.norm(matrix @ x - target)
    assert all(best <= np.linalg.norm(matrix @ np.maximum(0, x + rng.normal(0, s, 20)) - target) + 1e-9
               for s in (0.01, 0.1, 1.0) for _ in range(50))


def test_packing_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.pieces(empty)).count() == 0


def test_best_fit_decreasing_by_hand():
    assert sharding.best_fit_decreasing([5, 4, 3, 3, 2, 2, 1], 10) == [0, 0, 1, 1, 1, 1, 0]
    assert sharding.best_fit_decreasing([12, 3], 10) == [0, 1]


def test_shards_are_even_and_keep_groups_whole(spark):
    rng = random.Random(5)
    texts = [(i, "x" * rng.randint(0, 400) + str(i % 150)) for i in range(2000)] + [(5000, None), (5001, ""), (None, "n")]
    texts += [(10_000 + i, "copied text " * 20) for i in range(1500)]  # more than an even share
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(7)
    rows = sharding.shard_texts(docs, 6).collect()
    assert len(rows) == len(texts)
    sizes, slots, places = defaultdict(int), defaultdict(list), defaultdict(set)
    text = dict(texts)
    for r in rows:
        assert r["size"] == len(text[r["doc_id"]] or "") + 8
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        places[text[r["doc_id"]] or ""].add(r["shard"])
    assert len(sizes) == 6 and max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert [t for t, s in places.items() if len(s) > 1] == ["copied text " * 20]


def test_sharding_few_or_no_rows(spark):
    schema = "doc_id long, text string"
    assert sharding.shard_texts(spark.createDataFrame([], schema), 4).count() == 0
    assert sharding.shard_texts(spark.createDataFrame([(1, "a")], schema), 4).count() == 1


def test_top_k_matches_a_full_scan(spark):
    rng = np.random.default_rng(6)
    centres = rng.integers(-20, 20, (6, 16))
    vectors = {i: (centres[i % 6] + rng.integers(-4, 5, 16)).tolist() for i in range(500)}
    vectors |= {1000 + i: vectors[0] for i in range(60)}  # ties
    vectors |= {2000: [3, 4], 2001: [0] * 16}
    table = spark.createDataFrame(list(vectors.items()), "id long, vector array<long>").repartition(3)
    found = defaultdict(list)
    for r in vector_search.top_k(table, table.where("id % 20 = 0"), 7).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["id"], r["score"]))
    for query in (i for i in vectors if i % 20 == 0):
        scores = [(-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query]
        assert found[query] == [(i, -s) for s, i in sorted(scores)[:7]]


def test_top_k_with_fewer_vectors_than_asked(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "id long, vector array<long>")
    assert [tuple(r) for r in vector_search.top_k(table, table.where("id = 0"), 20).collect()] == [(0, 1, 1, 11)]
    assert vector_search.top_k(table.where("id > 5"), table.where("id > 5"), 20).count() == 0
