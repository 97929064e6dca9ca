"""Every text job and the pipeline on one small made-up folder with odd rows, against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from docsync.llm import jobs, quality_rules
from tests.llm.test_text_operators import WORD, plain_print, prose

# Extra columns are named like columns that the operators make for themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "row int, part int, kept string, size string, score string, votes int, `a.b` string")
NOTICE = "Released under the MIT License."
PASSAGE = prose(900, 80)


def texts() -> dict:
    found = {i: f"{'Home | About' if i % 2 else 'x%d' % i}\n{prose(i, 70 + i)}" for i in range(40)}
    found[50] = found[51] = found[3]
    found[52] = found[4].replace("the", "the", 1) + "\n"
    found |= {60: None, 61: "", 62: " \n\t", 63: "word", 64: "\x00 � 漢字", 65: "word"}
    found |= {70: f"{prose(70, 60)}\n{PASSAGE}", 71: f"{PASSAGE}\n{prose(71, 60)}", 72: f"{prose(72, 60)}\n{NOTICE}"}
    found |= {80: " " * 1_100_000 + prose(80, 60), 81: "ab" * 60_000, 82: " ".join(prose(82, 4000).split() * 5)}
    found |= {i: " ".join(w + s for w, s in zip(prose(i, 80).split(), "#&%$*" * 20)) for i in range(90, 96)}
    return found


@pytest.fixture(scope="module")
def docs():
    return list(texts().items()) + [(None, prose(3, 73))]


@pytest.fixture(scope="module")
def root(spark, docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, t, None if i == 5 else "en", None if i == 7 else "web", len(t or ""), 1, 2, "x", "x", "x", 3, "x")
            for i, t in docs]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 90), 0) for i in [*range(40), *range(90, 96)]] + [(None, 1, 0), (5000, 1, 0), (2, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in np.round(rng.standard_normal(8), 1)], 1) for i in range(90)]
    vectors += [(100, vectors[0][1], 1), (101, None, 1), (120, [math.nan] * 8, 1), (140, [None] * 8, 1)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, score int").write.parquet(
        f"{folder}/embeddings.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark, root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("none"))
    for name in ("documents", "labels", "embeddings"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


JOBS = [jobs.score_quality, jobs.judge_quality, jobs.shard_documents, jobs.remove_boilerplate, jobs.nearest_vectors,
        jobs.repeated_passages, jobs.scan_licenses, jobs.near_duplicates, jobs.pack_documents, jobs.encode_documents,
        jobs.equal_texts, jobs.whiten_vectors, corpus_pipeline.run]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_scores(spark, root, docs):
    rows = jobs.score_quality(spark, root).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(i for i, _ in docs)
    for r in rows:
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5)
        assert r["held_out"] == (zlib.crc32(str("" if r["doc_id"] is None else r["doc_id"]).encode()) % 3 == 1)


def test_rules_weigh_votes(spark, root, docs):
    rows = {r["doc_id"]: r for r in jobs.judge_quality(spark, root).collect()}
    for i, text in docs:
        words, r = WORD.findall(text or ""), rows[i]
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert r["base_failed"] == (len(words) < 50 or 2 * r["n_repeat_words"] > len(words))
        assert not (r["kept"] and r["base_failed"])
    assert all(rows[i]["kept"] for i in range(40)) and not any(rows[i]["kept"] for i in range(90, 96))


def test_one_bad_vote_is_outweighed_and_two_are_not():
    """Made-up counts: most texts pass all eight rules, some fail the first and the fourth together."""
    patterns = {"11111111": 900, "01101111": 60, "11-11111": 20, "11101111": 2, "10111111": 1, "10011111": 1, "01111111": 1}
    votes = np.array([[{"1": 1, "0": 0, "-": -1}[v] for v in p] for p in patterns])
    good = dict(zip(patterns, quality_rules.posterior(votes, *quality_rules.fit_votes(votes, np.array([*patterns.values()])))))
    assert good["11111111"] > 0.95 and good["11101111"] > 0.5 and good["10111111"] > 0.5
    assert good["01101111"] < 0.1 and good["10011111"] < 0.5


def test_the_word_rule_abstains_on_other_languages(spark):
    polish = """Każdego ranka stary rybak wychodził nad jezioro, żeby sprawdzić sieci i porozmawiać z sąsiadem o pogodzie.
    Woda była spokojna, a nad trzciną unosiła się lekka mgła. Dzieci biegły ścieżką do szkoły, śmiejąc się głośno, bo
    wczoraj spadł pierwszy śnieg. Wieczorem wszyscy spotykali się przy długim stole, jedli gorącą zupę i słuchali
    opowieści, które znały już ich babcie."""
    rows = [(i, prose(i, 90)) for i in range(60)] + [(100, polish)] + [
        (i, " ".join(w + "#" for w in prose(i, 80).split())) for i in range(200, 205)]
    found = {r["doc_id"]: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[100]["kept"] and found[100]["votes"][3] == "-"


def test_shards(spark, root, docs):
    rows = jobs.shard_documents(spark, root).collect()
    sizes = {i: len((t or "").encode()) + 8 for i, t in docs}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    assert {r["doc_id"]: r["text_crc32"] for r in rows} == {i: zlib.crc32((t or "").encode()) for i, t in docs}
    shards = defaultdict(list)
    for r in rows:
        assert r["law"] == "bytes" and r["grown_shard"] is None and 0 <= r["shard"] < 24
        shards[r["shard"]].append(r["slot"])
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert {r["shard"] for r in rows if r["doc_id"] in (3, 50, 51)} == {next(r["shard"] for r in rows if r["doc_id"] == 3)}


def test_boilerplate(spark, root, docs):
    def key(line):
        return re.sub("[\t\r]", " ", line).strip(" ")

    sites = defaultdict(set)
    for i, text in docs:
        if text is not None:
            sites[i == 7].add(frozenset(map(key, text.split("\n"))))
    pages = {site: Counter(line for page in found for line in page if line) for site, found in sites.items()}
    # A page without text is a page of its own.
    total = {site: len(found) + (not site) for site, found in sites.items()}
    rows = {r["doc_id"]: r for r in jobs.remove_boilerplate(spark, root).collect()}
    for i, text in docs:
        site, lines = i == 7, (text or "").split("\n")
        left = [x for x in lines if not (pages[site][key(x)] >= 5 and pages[site][key(x)] > 0.05 * total[site])]
        cut = len(left) < len(lines) and WORD.search("\n".join(left))
        assert rows[i]["text"] == ("\n".join(left) if cut else text)
    assert rows[1]["lines_removed"] == 1 and rows[7]["lines_removed"] == 0


def test_nearest_vectors(spark, root):
    rows = {r[0]: r[1] for r in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()}
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows.items()
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in whole:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            want |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:20])}
    assert {tuple(r) for r in jobs.nearest_vectors(spark, root).collect()} == want


def test_passages_and_licences(spark, root, docs):
    found = {(r["doc_id"], r["first_doc_id"]) for r in jobs.repeated_passages(spark, root).collect()}
    five = {i: {" ".join(words[k:k + 50]) for k in range(len(words) - 49)}
            for i, t in docs if i is not None for words in [(t or "").lower().split()]}
    # Every document that shares fifty words with an earlier one has a passage, no other has.
    want = {i for i in five if any(j < i and five[i] & five[j] for j in five)}
    assert {i for i, _ in found} == want and (71, 70) in found
    assert [tuple(r) for r in jobs.scan_licenses(spark, root).collect()] == [
        (i, n, "MIT") for i, t in docs for n, line in enumerate((t or "").split("\n"), 1) if line == NOTICE]


def test_near_duplicates(spark, root, docs):
    prints = {i: plain_print(t or "", 3) & (1 << 64) - 1 for i, t in docs if i is not None and i != 81}
    top = {i: i for i in prints}
    for _ in range(4):
        for i in prints:
            top[i] = min(top[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    rows = {r["doc_id"]: r for r in jobs.near_duplicates(spark, root).collect()}
    assert {i: (rows[i]["fingerprint"], rows[i]["component_id"]) for i in prints} == {
        i: (f"{prints[i]:016x}", top[i]) for i in prints}


def library_ids(name: str, text: str) -> list[int]:
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    library.no_truncation()
    library.no_padding()
    return library.encode(text, add_special_tokens=False).ids


def test_tokens(spark, root, docs):
    """The very long run of blanks is left out here: the library itself cannot split it."""
    plain = {i: t or "" for i, t in docs if i not in (None, 80)}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = {r["doc_id"]: r for r in jobs.encode_documents(spark, root).collect()}
    for i, text in plain.items():
        ids = library_ids("word_bpe_49k.json", text)
        assert (rows[i]["n_tokens"], rows[i]["ids_sha256"]) == (len(ids), hashlib.sha256(np.array(ids, "<u4")).hexdigest())
        said = library.decode(ids, skip_special_tokens=False)
        assert rows[i]["decoded_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in jobs.pack_documents(spark, root).collect():
        pieces[r["doc_id"]][r["piece"]] = r
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for held in sequences.values():
        ends = [a + n for a, n in sorted(held)]
        assert [a for a, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 2048
    for i, text in plain.items():
        ids = np.array([*library_ids("byte_bpe_50k.json", text), 0], "<u4")
        assert sum(r["length"] for r in pieces[i].values()) == len(ids)
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]]) for r in pieces[i].values())


def test_pipeline(spark, root, docs):
    rows = corpus_pipeline.run(spark, root).collect()
    ids = defaultdict(dict)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        ids[r["doc_id"]][r["piece"]] = np.frombuffer(r["ids"], "<u4")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    left = {i: library.decode(np.concatenate([p[k] for k in sorted(p)])[:-1].tolist()) for i, p in ids.items()}
    assert set(range(40)) <= set(left) and not {50, 51, 60, 61, 63, *range(90, 96)} & set(left)
    assert left[2] == texts()[2] and left[1] == texts()[1].split("\n", 1)[1]
    assert PASSAGE in left[70] and PASSAGE.split()[40] not in left[71].split() and prose(71, 60) in left[71]
    assert left[80].strip() == prose(80, 60).strip()
