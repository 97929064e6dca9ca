"""Quality, deduplication and licence operators on small made-up tables with odd rows."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from docsync.llm import (licenses, line_dedup, passages, quality_classifier, quality_rules, simhash)
from docsync.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Made-up sentences of distinct-looking words with common function words."""
    rng = random.Random(seed)
    said = []
    for i in range(words):
        word = rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.3 else "".join(
            rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 9)))
        said.append(word + (".\n" if i % 12 == 11 else ""))
    return " ".join(said).replace("\n ", "\n")


def docs_of(spark, texts, sources=None):
    """A documents table; (doc_id, text) pairs may hold nulls and repeat."""
    rows = [(i, t, "en", (sources or {}).get(i, "a"), len(t or "")) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def test_features_match_a_plain_count():
    text = "a b c\na b c d # d\n\na b c\n  \nÄ &x b"
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    found = quality_rules.text_features(text)
    assert found[:5] == (len(words), sum(map(len, words)), 2, 1, len(covered))
    assert quality_rules.text_features("")[:5] == (0, 0, 0, 0, 0)


def test_votes_separate_junk_from_prose(spark):
    junk = [" ".join(w + s for w, s in zip(prose(i, 80).split(), "#&%$*" * 20)) for i in range(40)]
    spam = ["buy now " * 60] * 5
    texts = [*enumerate([prose(i, 90) for i in range(100)]), *enumerate(junk + spam, 200),
             (300, None), (301, ""), (None, prose(5, 90)), (0, prose(0, 90))]
    rows = quality_rules.judge(docs_of(spark, texts)).collect()
    kept = {r["doc_id"] for r in rows if r["kept"]}
    assert len(rows) == len(texts)
    assert kept == {*range(100), None}
    assert all(r["base_failed"] for r in rows if (r["doc_id"] or 0) >= 240)
    good = quality_rules.keep_good(docs_of(spark, texts))
    assert good.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert good.count() == 102


def test_rules_on_an_empty_table(spark):
    assert quality_rules.judge(docs_of(spark, [])).count() == 0


def test_classifier_learns_and_scores_odd_texts(spark):
    good = [prose(i, 60) for i in range(60)]
    bad = [" ".join(w.upper() + "!!" for w in prose(i, 60).split()) for i in range(60, 120)]
    labelled = spark.createDataFrame([(t, 1) for t in good[:40]] + [(t, 0) for t in bad[:40]] + [(None, 1)],
                                     "text string, quality int")
    model = quality_classifier.train(labelled)
    assert np.mean([model.score(t) >= 0.5 for t in good[40:]]) > 0.9
    assert np.mean([model.score(t) < 0.5 for t in bad[40:]]) > 0.9
    assert 0 <= model.score(None) == model.score("") <= 1
    assert 0 <= model.score("x " * 200_000) <= 1


def test_classifier_without_labels_is_undecided():
    assert quality_classifier.fit_indicators([], np.array([])).score("any text") == 0.5


def test_label_sample_is_bounded_and_repeatable(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)] + [(None, 1), (60, None)],
                                   "doc_id long, quality int")
    first = quality_classifier.sample(labels, 10).collect()
    assert len(first) == 10 and first == quality_classifier.sample(labels.repartition(3), 10).collect()


def test_boilerplate_is_measured_within_a_site(spark):
    menu, shared = "Home | About", "Same line"
    texts = [(i, f"{menu}\nbody {i}\n{shared if i < 6 else 'x%d' % i}\n\n") for i in range(20)]
    texts += [(i, f"{shared}\nbody {i}") for i in range(100, 200)]
    texts += [(300, None), (301, ""), (302, "lone")]
    sources = {i: "small" for i in range(20)} | {i: "large" for i in range(100, 200)} | {302: None}
    out = {r["doc_id"]: r for r in line_dedup.drop_boilerplate(
        docs_of(spark, texts, sources), max_share=0.5, min_pages=3).collect()}
    assert out[0]["text"] == f"body 0\n{shared}\n\n" and out[0]["lines_removed"] == 1
    assert out[150]["text"] == "body 150"
    assert out[300]["text"] is None and out[301]["text"] == "" and out[302]["text"] == "lone"
    assert len(out) == len(texts)


def test_copies_do_not_make_a_text_boilerplate(spark):
    copy = "first line\nsecond line"
    texts = [*((i, copy) for i in range(8)), *((i, f"menu\nbody {i}") for i in range(10, 20)), (30, "menu\n")]
    out = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(docs_of(spark, texts)).collect()}
    assert {out[i] for i in range(8)} == {copy}
    assert out[10] == "body 10"
    assert out[30] == "menu\n"  # nothing else would be left


def test_a_line_on_a_twelfth_of_the_pages_is_boilerplate(spark):
    texts = [(i, f"body {i}\nfooter" if i % 12 == 0 else f"body {i}") for i in range(120)]
    out = line_dedup.drop_boilerplate(docs_of(spark, texts)).collect()
    assert {r["text"] for r in out} == {f"body {i}" for i in range(120)}


def test_boilerplate_keeps_columns_with_clashing_names(spark):
    docs = spark.createDataFrame(
        [(1, "a", "s", "mine", "yours", 7)],
        "doc_id long, text string, source string, common string, site string, lines_removed int")
    row = line_dedup.drop_boilerplate(docs).first()
    assert (row["common"], row["site"], row["lines_removed"]) == ("mine", "yours", 0)


def test_licences_match_whole_texts_and_lines(spark):
    mit = (licenses.KNOWN_TEXTS / "MIT.txt").read_text()
    changed = mit.replace("<year> <copyright holders>", "1999 A. Person").upper().replace(", ", ",\n")
    texts = [(1, changed), (2, "intro\nReleased under the  MIT licence!\nend"), (3, mit[:300]), (4, None), (5, ""),
             (6, "!!!")]
    found = licenses.find_licenses(docs_of(spark, texts), licenses.common_licenses(spark)).collect()
    assert sorted(map(tuple, found)) == [(1, 0, "MIT"), (2, 2, "MIT")]


def test_licences_match_without_heading_and_beside_a_copyright(spark):
    known = {p.stem: p.read_text() for p in licenses.KNOWN_TEXTS.glob("*.txt")}
    names = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"]
    bsd = known["BSD-3-Clause"].replace("the copyright holder nor", "Acme Inc. nor").replace(
        "THE COPYRIGHT HOLDERS AND", "ACME INC. AND").replace("<year> <copyright holders>", "1999 Acme Inc. All rights reserved.")
    texts = [*enumerate(known[n] for n in names),
             (10, known["MIT"].split("\n", 1)[1]), (11, bsd), (12, known["Apache-2.0"].split("END OF TERMS")[0]),
             (13, "Copyright 2024 Acme. Licensed under the MIT License."),
             (14, "Copyright (c) 2024 A. Person, Acme Inc. All rights reserved. Released under the MIT License."),
             (15, "Copyright 2024 Acme, not licensed under the MIT License.")]
    found = licenses.find_licenses(docs_of(spark, texts), licenses.common_licenses(spark)).where("line = 0").collect()
    assert {r["doc_id"]: r["license"] for r in found} == dict(enumerate(names)) | {
        10: "MIT", 11: "BSD-3-Clause", 12: "Apache-2.0", 13: "MIT", 14: "MIT"}


def plain_print(text: str, shingle: int) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text))
    runs = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64 if value >> 63 else 0)


@pytest.mark.parametrize("text", ["", " \n", "One", "one Two", "Ärger im the the the the", prose(3, 300)])
def test_fingerprints_match_their_definition(text):
    assert simhash.simhash(text.encode(), 3) == plain_print(text, 3)


@pytest.mark.parametrize("large_shard", [simhash.LARGE_SHARD, 8, 1])
def test_fingerprint_links_match_all_pairs(spark, large_shard):
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(60)}
    centre = min(values)
    values |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for _ in range(150)}
    for value in list(values):
        for _ in range(rng.randint(0, 6)):  # chains of steps of one to three bits
            for _ in range(rng.randint(1, 3)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    values = sorted(values)
    near = [[j for j, b in enumerate(values) if (a ^ b).bit_count() <= 2] for a in values]
    top, before = list(range(len(values))), None
    while top != before:
        before = top
        top = [min(top[j] for j in own) for own in near]
    rows = [(v - (1 << 64 if v >> 63 else 0), i) for i, v in enumerate(values)]
    links = simhash.similar_fingerprints(spark.createDataFrame(rows, "print long, node long"), 2, large_shard)
    found = dict(connected_components(links).collect())
    assert {i: found.get(i, i) for i in range(len(values))} == dict(enumerate(top))


def test_no_shard_holds_all_edited_copies(spark):
    centre = 0x0123_4567_89AB_CDEF
    edited = [(centre ^ (1 << a) ^ (1 << b) ^ (1 << c)) for a in range(40) for b in range(a) for c in range(b)]
    rows = [(v - (1 << 64 if v >> 63 else 0), i) for i, v in enumerate(edited)]
    prints = spark.createDataFrame(rows, "print long, node long")
    sizes = [[r["count"] for r in simhash._shards(prints, most).groupBy("shard").count().collect()]
             for most in (len(rows), 500)]
    assert max(sizes[0]) > 2000 and max(sizes[1]) < 700


def test_one_document_of_each_group_stays(spark):
    texts = [(5, prose(1, 200)), (3, prose(1, 200)), (9, prose(2, 200)), (9, prose(2, 200)), (None, prose(1, 200)),
             (11, None), (12, "")]
    out = simhash.drop_near_duplicates(docs_of(spark, texts)).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in out if r["doc_id"]) == [
        (False, 3), (False, 9), (False, 11)]
    assert sum(r["doc_id"] is None for r in out) == 1
    groups = simhash.near_duplicates(docs_of(spark, texts)).collect()
    assert len(groups) == len(texts)
    assert {r["component_id"] for r in groups if r["doc_id"] in (3, 5)} == {3}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 50), (61, 60)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {i: 0 for i in range(41)} | {60: 60, 61: 60}


def test_word_hashes_do_not_depend_on_place_or_case():
    starts, hashes = passages.word_hashes("Word other word\tWORD 漢字")
    assert starts.tolist() == [0, 5, 11, 16, 21]
    assert hashes[0] == hashes[2] == hashes[3] and len(set(hashes.tolist())) == 3


def test_chain_follows_order_in_both_texts():
    here = np.array([0, 60, 120, 180, 240])
    there = np.array([1000, 1060, 10, 1180, 1240])  # the third match is out of order
    assert passages.chain(here, there) == [(0, 4)]


def test_repeated_passages_are_found_and_cut(spark):
    passage = prose(7, 70).split()
    edited = [*passage[:20], "other", *passage[21:45], *passage[46:]]
    texts = [(1, " ".join([prose(11, 80), *passage, prose(12, 60)])), (2, prose(13, 300)),
             (3, " ".join([prose(14, 90), *edited, prose(15, 50)])), (4, " ".join(passage)),
             (6, " ".join([prose(16, 50), *passage[:30], prose(17, 50)])),  # too short to count
             (7, None), (8, ""), (None, " ".join(passage)), (4, " ".join(passage)), (10, "word")]
    docs = docs_of(spark, texts)
    found = passages.repeated_passages(docs).collect()
    assert {(r["doc_id"], r["first_doc_id"]) for r in found} == {(3, 1), (4, 1)}
    assert all(r["similarity"] >= 0.8 and 60 <= r["n_words"] <= 75 for r in found)
    left = {r["doc_id"]: r["text"] for r in passages.drop_repeated_passages(docs).collect()}
    same = {i: t for i, t in texts if i not in (3, 4)}
    assert {i: left[i] for i in same} == same
    assert left[4].strip() == ""
    assert left[3].split() == [*prose(14, 90).split(), *prose(15, 50).split()]


def test_passages_in_many_copies_give_one_match_each(spark):
    passage = prose(21, 80)
    docs = docs_of(spark, [(i, f"{prose(100 + i, 30)} {passage} {prose(200 + i, 30)}") for i in range(40)])
    assert {(r["doc_id"], r["first_doc_id"]) for r in passages.repeated_passages(docs).collect()} == {
        (i, 0) for i in range(1, 40)}


def test_passages_go_on_behind_an_inserted_paragraph(spark):
    text, long, other = prose(31, 400).split(), prose(32, 65).split(), prose(33, 25).split()
    docs = docs_of(spark, [(1, " ".join(text)), (2, " ".join([*text[:150], *long, *text[150:]])),
                           (3, " ".join([*text[:340], *other, *text[340:]]))])  # 60 words don't outweigh the gap
    found = passages.repeated_passages(docs).collect()
    assert sorted((r["doc_id"], r["n_words"]) for r in found) == [(2, 150), (2, 250), (3, 60), (3, 340)]
    left = {r["doc_id"]: r["text"].split() for r in passages.drop_repeated_passages(docs).collect()}
    assert left == {1: text, 2: long, 3: other}


def seed_phrases(text: str) -> list[str]:
    """The five-word runs that a text is matched by."""
    places = passages.seeds(text)[1]
    return [" ".join(text[p:].split()[:passages.SHINGLE]) for p in np.sort(np.abs(places))]


def test_passages_are_found_though_earlier_documents_have_their_phrases(spark):
    passage = prose(41, 400)
    phrases = [(i, f"{prose(500 + i, 30)} {phrase} {prose(800 + i, 30)}")
               for i, phrase in enumerate(seed_phrases(passage))]
    docs = docs_of(spark, [*phrases, (901, f"{prose(42, 40)} {passage}"), (902, f"{prose(43, 40)} {passage}")])
    found = passages.repeated_passages(docs).collect()
    assert [(r["doc_id"], r["first_doc_id"], r["n_words"]) for r in found] == [(902, 901, 400)]


def test_alignments_go_on_beyond_the_first_text_window(spark):
    passage = prose(51, 900)
    quoted = passage.split()[100:]  # an earlier document has all but the start
    docs = docs_of(spark, [(1, f"{prose(52, 40)} {' '.join(quoted)}"), (2, passage), (3, passage)])
    chains = spark.createDataFrame([(3, 2, [(0, 0)])], "doc long, first long, places array<struct<at int, first_at int>>")
    texts = docs.select("doc_id", "text").toDF("key", "text")
    assert passages._aligned(chains, texts, passages.MARGIN, 50, 0.8).first()["passages"] is None
    wide = passages._aligned(chains, texts, passages.MARGIN * passages.WIDER, 50, 0.8).first()
    assert [p["n_words"] for p in wide["passages"]] == [900]


def test_packed_sequences_hold_their_tokens(spark):
    rows = corpus_pipeline.pack_sequences(spark, docs_of(spark, [(1, prose(61, 50)), (2, "word")]), "").collect()
    assert len(rows) == 2
    assert all(len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] for r in rows)
