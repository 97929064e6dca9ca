"""Text and attribute jobs checked against plain-Python versions built on json and html."""

from __future__ import annotations

import html.entities
import json
import re

import pytest

from docsync.operators.attributes import DESCRIPTIVE_COLUMNS, normalize_values
from docsync.plans import attribute_jobs as J


def _text(e):
    return e if isinstance(e, str) else json.dumps(e, separators=(",", ":"), ensure_ascii=False)


def array_texts(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return [_text(e) for e in v] if isinstance(v, list) else None


def spec_entries(text):
    try:
        v = json.loads(text) if text is not None else None
    except ValueError:
        return []
    if not isinstance(v, dict) or not isinstance(v.get("attributes"), dict):
        return []
    out = []
    for k in sorted(v["attributes"]):
        x = v["attributes"][k]
        if isinstance(x, str):
            out.append((k, x, None))
        elif isinstance(x, list):
            out.append((k, None, [_text(e) for e in x]))
        else:
            out.append((k, _text(x), None))
    return out


def brute_rows(products):
    rows = {}
    for p in products:
        for i, c in enumerate(DESCRIPTIVE_COLUMNS, start=1):
            arr = array_texts(p[c])
            rows[(p["product_id"], i)] = (c, p[c] if arr is None else None, arr)
        for j, (k, v, vs) in enumerate(spec_entries(p["specifications"])):
            rows[(p["product_id"], 10 + j)] = (k, v, vs)
    return rows


def _products(spark, root):
    return [r.asDict() for r in spark.read.parquet(f"{root}/products.parquet").collect()]


def _got(df, key=("product_id", "position")):
    return {tuple(r[k] for k in key): tuple(r[c] for c in df.columns if c not in key) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_attribute_rows_and_normalization(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = brute_rows(_products(spark, root))
    assert _got(J.product_attribute_rows(spark, root)) == want
    norm = {}
    for key, (name, value, values) in want.items():
        if value is not None:
            arr = array_texts(value)
            value, values = (None, arr) if arr is not None else (value[:32765], values)
        norm[key] = (name, value, values)
    assert _got(J.attribute_value_normalization(spark, root)) == norm


def test_long_arrays_are_decoded_whole_and_other_long_text_is_cut(spark):
    array = json.dumps([str(n) for n in range(10_000)])
    open_array = "[" + "1," * 20_000
    rows = spark.createDataFrame(
        [(1, 1, "a", array, None), (1, 2, "b", open_array, None), (1, 3, "c", "short", None),
         (1, 4, "d", None, ["kept"]), (1, 5, "e", None, None), (1, 6, "f", "[]", None)],
        "product_id long, position int, name string, value string, values array<string>")
    assert _got(normalize_values(rows)) == {
        (1, 1): ("a", None, [str(n) for n in range(10_000)]), (1, 2): ("b", open_array[:32765], None),
        (1, 3): ("c", "short", None), (1, 4): ("d", None, ["kept"]), (1, 5): ("e", None, None), (1, 6): ("f", None, [])}


def _sibling_ids(text):
    out = []
    for piece in (text or "").split(","):
        piece = piece.strip()
        if re.fullmatch(r"[+-]?[0-9]+", piece) and int(piece) > 0:
            out.append(int(piece))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_variants_common_and_distinguishing(spark, request, folder):
    root = request.getfixturevalue(folder)
    products = _products(spark, root)
    ids = {p["product_id"] for p in products}
    attrs = brute_rows(products)
    triples = {}
    for (pid, _), t in attrs.items():
        triples.setdefault(pid, set()).add((t[0], t[1], tuple(t[2]) if t[2] is not None else None))
    variants, common, disting = {}, set(), set()
    for p in products:
        pid = p["product_id"]
        sibs = sorted(set(_sibling_ids(p["configurable_with"])) & ids) if p["is_configurable"] == 1 else []
        eff = bool(sibs)
        variants[(pid, 0)] = (pid, eff)
        for i, s in enumerate(sibs, start=1):
            variants[(pid, i)] = (s, eff)
        if eff:
            shared = set.intersection(*[triples.get(s, set()) for s in sibs])
            common |= {(pid,) + t for t in shared}
            disting |= {(pid, 0, pid) + t for t in triples.get(pid, set())}
            for i, s in enumerate(sibs, start=1):
                disting |= {(pid, i, s) + t for t in triples.get(s, set()) - shared}
    assert _got(J.catalog_variants(spark, root)) == variants

    def as_set(df):
        return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}

    got_common = J.variant_common_attributes(spark, root)
    assert got_common.count() == len(common) and as_set(got_common) == common
    got_dist = J.variant_distinguishing_attributes(spark, root)
    assert got_dist.count() == len(disting) and as_set(got_dist) == disting


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_facets_title_heads_siblings(spark, request, folder):
    root = request.getfixturevalue(folder)
    products = _products(spark, root)
    attrs = brute_rows(products)
    facets = {p["product_id"]: [] for p in products}
    for (pid, pos) in sorted(attrs):
        name, value, values = attrs[(pid, pos)]
        if pos >= 10 and name.strip(" ").startswith("Filter"):
            facets[pid].extend([value.strip(" ")] if value is not None else (values or []))
    assert {r.product_id: r.attributes_value for r in J.product_facet_values(spark, root).collect()} == facets

    def head(title):
        if title is None:
            return None
        parts = [x.strip() for x in title.split("+", 1)]
        kept = [x for x in parts if x]
        return kept[0] if kept else None

    assert {r.product_id: r.title_head for r in J.product_title_head(spark, root).collect()} == \
        {p["product_id"]: head(p["title"]) for p in products}
    assert {r.product_id: r.sibling_ids for r in J.configurable_sibling_ids(spark, root).collect()} == \
        {p["product_id"]: _sibling_ids(p["configurable_with"]) for p in products}


_ENTITY = re.compile(r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);")
_HTML4 = dict(html.entities.name2codepoint)


def unescape_once(text):
    if text is None:
        return ""

    def one(m):
        ref = m.group(1)
        if ref.startswith("#"):
            code = int(ref[2:], 16) if ref[1] in "xX" else int(ref[1:])
            return chr(code) if code <= 0x10FFFF else m.group(0)
        if ref == "apos":
            return "'"
        return chr(_HTML4[ref]) if ref in _HTML4 else m.group(0)

    return _ENTITY.sub(one, text)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_text_unescaped(spark, request, folder):
    root = request.getfixturevalue(folder)
    cols = [("title", "name"), ("description", "description"), ("small_description", "small_description"),
            ("meta_title", "meta_title"), ("meta_keyword", "meta_keyword"),
            ("meta_description", "meta_description")]
    want = {p["product_id"]: tuple(unescape_once(p[s]) for s, _ in cols) for p in _products(spark, root)}
    got = {r.product_id: tuple(r[d] for _, d in cols) for r in J.product_text_unescaped(spark, root).collect()}
    assert got == want


def test_unescape_examples(spark):
    from pyspark.sql import functions as F
    from docsync.functions.text import html_unescape
    df = spark.createDataFrame([("a &amp;amp; &#65; &apos;",), (None,), ("&#x41;&bogus;<b>",)], "t string")
    got = [r[0] for r in df.select(html_unescape(F.col("t"))).collect()]
    assert got == ["a &amp; A '", "", "A&bogus;<b>"]
