"""Place jobs checked against a plain-Python walk over the same rows."""

from __future__ import annotations

import pytest

from docsync.plans import place_jobs as J


def _places(spark, root):
    return {r.gid: r.asDict() for r in spark.read.parquet(f"{root}/places.parquet").collect()}


def _usable(p):
    return p is not None and p["name"] is not None and not p["archived"]


def brute_dag(places):
    out = {}
    for gid, p in places.items():
        if p["name"] is None:
            continue
        found = set()
        for c in set(p["containers"] or []) - {None}:
            if _usable(places.get(c)):
                found.add(c)
                found |= {c2 for c2 in set(places[c]["containers"] or []) - {None} if _usable(places.get(c2))}
        out[gid] = sorted(found)
    return out


def brute_related(places, with_center=True):
    out = {}
    for gid, p in places.items():
        if p["name"] is None:
            continue
        items = []
        for r in sorted(set(p["related"] or []) - {None}):
            t = places.get(r)
            if _usable(t):
                center = None
                if t["center_lon"] is not None and t["center_lat"] is not None:
                    center = ("Point", [t["center_lon"], t["center_lat"]])
                items.append((r, t["name"], center) if with_center else (r, t["name"]))
        out[gid] = items
    return out


def _shape(p):
    b = p["bbox"]
    if b is None:
        return None
    x0, y0, x1, y1 = b[:4]
    return ("Polygon", [[[x0, y0], [x0, y1], [x1, y1], [x1, y0], [x0, y0]]])


def _center(p):
    return [p["center_lon"], p["center_lat"]] if p["center_lon"] is not None and p["center_lat"] is not None else None


def _plain(v):
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_places(spark, request, folder):
    root = request.getfixturevalue(folder)
    places = _places(spark, root)
    assert {r.gid: r.containers_dag for r in J.place_container_dag(spark, root).collect()} == brute_dag(places)
    got_rel = {r.gid: [_plain(x) for x in r.related_list] for r in J.place_related_list(spark, root).collect()}
    assert got_rel == {g: [tuple(x) for x in v] for g, v in brute_related(places).items()}
    geo = {r.gid: (r.center, _plain(r.center_geojson), _plain(r.shape)) for r in J.place_geojson(spark, root).collect()}
    assert geo == {g: (_center(p), ("Point", _center(p)) if _center(p) else None, _shape(p))
                   for g, p in places.items()}
    elig = {r.gid: (r.root_eligible, r.nested_eligible) for r in J.eligible_places(spark, root).collect()}
    assert elig == {g: (p["name"] is not None, _usable(p)) for g, p in places.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_place_documents(spark, request, folder):
    root = request.getfixturevalue(folder)
    places = _places(spark, root)
    dag, rel = brute_dag(places), brute_related(places, with_center=False)
    got = {r.gid: r for r in J.place_documents(spark, root).collect()}
    assert set(got) == {g for g, p in places.items() if p["name"] is not None}
    for gid, d in got.items():
        p = places[gid]
        assert (d.name, d.archived, d.phone_prefix, d.types, d.containers, d.created_on, d.updated_on) == \
            (p["name"], p["archived"], p["phone_prefix"], p["types"], p["containers"], p["created_on"], p["updated_on"])
        assert d.center == _center(p) and _plain(d.shape) == _shape(p)
        assert d.synonyms == (p["synonyms"] or []) and d.tags == (p["tags"] or [])
        assert d.related == (p["related"] or [])
        assert d.containers_dag == dag[gid]
        assert [tuple(x) for x in d.related_list] == [tuple(x) for x in rel[gid]]


def test_two_hops_and_archived_walls(spark):
    rows = [(1, "a", False, [2]), (2, "b", False, [3]), (3, "c", False, [4]), (4, "d", False, None),
            (5, "e", False, [6]), (6, "f", True, [7]), (7, "g", False, None)]
    df = spark.createDataFrame(
        [(g, n, a, None, None, None, c, None, None, ["city"], None, None, None, None) for g, n, a, c in rows],
        "gid bigint, name string, archived boolean, center_lon double, center_lat double, "
        "bbox array<double>, containers array<bigint>, related array<bigint>, synonyms array<string>, "
        "types array<string>, phone_prefix string, tags array<string>, created_on timestamp_ntz, "
        "updated_on timestamp_ntz")
    from docsync.operators.places import container_dag
    got = {r.gid: r.containers_dag for r in container_dag(df).collect()}
    assert got[1] == [2, 3] and got[5] == []


def test_incremental_place_documents_equal_full(spark, sf001):
    from docsync.operators.places import place_documents
    places = spark.read.parquet(f"{sf001}/places.parquet")
    keys = places.where("gid % 7 = 3").select("gid")
    full = place_documents(places).join(keys, "gid", "left_semi")
    part = place_documents(places, keys)
    assert sorted(map(str, part.collect())) == sorted(map(str, full.collect()))
