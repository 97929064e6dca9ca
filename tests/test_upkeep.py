"""What long runs rely on: owned copies, run numbers, stored ancestors, retries and stale documents."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import time

import pytest
from docsync.operators.acks import publish_delays
from docsync.operators.categories import StoredClosure, ancestor_closure
from docsync.operators.places import place_documents, stale_places
from docsync.session import cut_lineage, new_run_dir, run_scope
from docsync.sources.tables import Tables
from docsync.store import Ledger
from tests.made_tables import made_tables


def test_a_scope_deletes_its_copies_alone(spark):
    outer = cut_lineage(spark.range(3))
    with run_scope(spark):
        kept = cut_lineage(spark.range(4))
        with run_scope(spark):
            inner = cut_lineage(spark.range(5)).inputFiles()[0]
        assert not os.path.exists(inner.removeprefix("file://")) and kept.count() == 4
        path = kept.inputFiles()[0].removeprefix("file://")
    assert not os.path.exists(path) and outer.count() == 3


def test_run_numbers_do_not_depend_on_the_clock(spark):
    ledger = Ledger(spark, new_run_dir(spark, "test_ledger"))
    first, second = ledger.claim_run(), Ledger(spark, ledger.path).claim_run()
    assert second > first
    rows = lambda offset, run: spark.createDataFrame([("f", offset, run)], "feed string, log_id long, run_stamp long")
    ledger.append(rows(20, second))
    ledger.append(rows(10, first))
    assert ledger.latest("f") == 20 and ledger.claim_run() > second


@pytest.mark.parametrize("seed", range(3))
def test_moved_categories_leave_the_closure_of_a_full_build(spark, seed):
    rng = random.Random(seed)
    tree = {i: rng.choice([0, i, rng.randint(1, 45), max(0, i - 1), max(0, i - 1)]) for i in range(1, 41)}
    stored = StoredClosure(spark, new_run_dir(spark, "test_closure"))
    for moves in (0, 3, 0, 8):
        for i in rng.sample(sorted(tree), moves):
            tree[i] = rng.randint(0, 45)
        table = spark.createDataFrame(list(tree.items()), "category_id long, parent_id long")
        before = {r[:2]: r[2] for r in stored.read().collect()}
        changes = stored.refresh(table).collect()
        want = {r[:2]: r[2] for r in ancestor_closure(table).collect()}
        assert {r[:2]: r[2] for r in stored.read().collect()} == want
        assert {(r.category_id, r.ancestor_id): (r.old_distance, r.new_distance) for r in changes} == {
            k: (before.get(k), want.get(k)) for k in before.keys() | want.keys() if before.get(k) != want.get(k)}


def shop(spark, root: str) -> Tables:
    """Three made-up products that the log names once, and one id without a product."""
    at = dt.datetime(2024, 5, 1)
    return made_tables(
        spark, root, products=[dict(product_id=i, model="grouped", description="d", title="t", status=1) for i in (1, 2, 3)],
        offers=[dict(offer_id=9, product_id=3, seller_id=7, status=1)],
        sellers=[dict(seller_id=7, seller_name="S", modified_at=at)],
        change_log=[dict(log_id=i, feed="product", product_id=i, logged_at=at) for i in (1, 2, 4)])


def index(closed: str):
    """Made-up index for the tests: refuses product 2 while the file ``closed`` exists."""

    def send(payload, keys):
        ids = [d.get("id", d.get("product_id")) for d in json.loads(payload)]
        bad = [i for i in ids if i == 2 and os.path.exists(closed)]
        return 200, json.dumps({"response": {"successful": [i for i in ids if i not in bad],
                                             "failed": [{"product_id": i, "error": "busy"} for i in bad]}})

    return send


def test_stale_places(spark, odd):
    places = Tables(spark, odd).places.dropDuplicates(["gid"])
    start, end = dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 1)
    rows = {r.gid: r for r in places.collect()}
    usable = {g for g, r in rows.items() if r.name is not None and r.archived is False}
    changed = {g for g, r in rows.items() if r.updated_on and start <= r.updated_on < end}
    want = {}
    for gid, r in rows.items():
        inside, via = set(r.containers or []), {c for c in r.containers or [] if c in usable}
        above = set().union(*[set(rows[c].containers or []) for c in via])
        causes = [name for name, hit in (("container", (inside | above) & changed),
                                         ("related", set(r.related or []) & changed), ("self", gid in changed)) if hit]
        if r.name is not None and causes:
            want[gid] = causes
    stale = stale_places(places, start, end)
    assert want and {r.gid: r.causes for r in stale.collect()} == want
    some = sorted(map(str, place_documents(places, stale).collect()))
    assert some == sorted(map(str, place_documents(places).where(f"gid IN ({','.join(map(str, want))})").collect()))


def test_publish_delays(spark):
    """Made-up log and replies: copies, two ids in a row, refusals, old versions and early replies."""
    at = lambda month, second: dt.datetime(2024, month, 1, 0, 0, second, 500_000)
    log = spark.createDataFrame(
        [(1, 7, None, at(1, 0)), (1, 7, None, at(1, 0)), (2, 7, 8, at(1, 10)), (3, 8, 8, at(2, 0)), (4, None, None, at(3, 0))],
        "log_id long, product_id long, old_product_id long, logged_at timestamp_ntz")
    acks = spark.createDataFrame(
        [("m", 7, 1, True, at(1, 4)), ("m", 7, 9, True, at(1, 5)), ("m", 7, 2, True, at(1, 30)), ("m", 8, 2, False, at(1, 40)),
         ("m", 8, 2, True, at(1, 50)), ("m", 8, None, True, at(2, 5)), ("c", 9, 9, True, at(1, 1))],
        "feed string, product_id long, sent_version long, ok boolean, sent_at timestamp_ntz")
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert sorted(map(tuple, publish_delays(log, acks, ["c", "m"]).collect())) == [
        ("c", january, 4, 0, 4, None, None), ("c", february, 1, 0, 1, None, None),
        ("m", january, 4, 4, 0, 12.0, 40.0), ("m", february, 1, 0, 1, None, None)]
