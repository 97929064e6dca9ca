"""Reply handling and the status chain checked against a plain-Python replay."""

from __future__ import annotations

import json
import re

import pytest

from docsync.operators.acks import NO_SUCH_ID
from docsync.plans import status_jobs as J


def _is_int(x) -> bool:
    if isinstance(x, bool):
        return False
    if isinstance(x, int):
        return True
    return isinstance(x, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", x) is not None


def brute_acks(rows):
    """Apply the reply rules one reply at a time with the json module."""
    out = {}
    for r in rows:
        usable, ok_ids, fails = False, set(), {}
        try:
            body = json.loads(r["body"])
            resp = body["response"]
            succ, failed = resp["successful"], resp["failed"]
            if (isinstance(resp, dict) and isinstance(succ, list) and isinstance(failed, list)
                    and all(_is_int(x) for x in succ)
                    and all(isinstance(f, dict) and _is_int(f.get("product_id")) for f in failed)):
                usable = True
                ok_ids = {int(x) for x in succ}
                fails = {int(f["product_id"]): f.get("error") for f in failed}
        except (TypeError, ValueError, KeyError):
            usable = False
        for pos, key in enumerate(r["sent_keys"]):
            version = r["sent_versions"][pos] if pos < len(r["sent_versions"]) else None
            if usable and key in ok_ids:
                ok, err = True, None
            elif usable:
                ok, err = False, fails.get(key, NO_SUCH_ID) if key in fails else NO_SUCH_ID
            else:
                ok, err = False, r["body"]
            out[(r["response_id"], key)] = (r["batch_id"], version, ok, err)
    return out


def _rows(spark, root, name):
    return [r.asDict() for r in spark.read.parquet(f"{root}/{name}.parquet").collect()]


def _logged(spark, root):
    status = {}
    for r in _rows(spark, root, "change_log"):
        for k in {r["product_id"], r["old_product_id"]} - {None}:
            status[k] = max(status.get(k, 0), r["log_id"])
    return {k: [v, 0, ""] for k, v in status.items()}


def _ordered(spark, root):
    return sorted(_rows(spark, root, "push_responses"), key=lambda r: (r["sent_at"], r["response_id"]))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reconcile_acks(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = brute_acks(_rows(spark, root, "push_responses"))
    got = {(r.response_id, r.product_id): (r.batch_id, r.sent_version, r.ok, r.error)
           for r in J.reconcile_acks(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_status_after_acks_is_ordered_replay(spark, request, folder):
    root = request.getfixturevalue(folder)
    status = _logged(spark, root)
    for r in _ordered(spark, root):
        acks = brute_acks([r])
        for (_, key), (_, version, ok, err) in acks.items():
            if key not in status:
                status[key] = [version, version if ok else 0, ""]
            if ok:
                status[key][1] = version
            else:
                status[key][2] = err
    want = {k: (s, t, e, s > t) for k, (s, t, e) in status.items()}
    got = {r.product_id: (r.source_log_id, r.target_log_id, r.last_error, r.dirty)
           for r in J.status_after_acks(spark, root).collect()}
    assert got == want
    dirty = {r.product_id: r.source_log_id for r in J.dirty_keys(spark, root).collect()}
    assert dirty == {k: v[0] for k, v in want.items() if v[3]}
    shards = {r.product_id: (r.bucket, r.shard) for r in J.shard_keys(spark, root).collect()}
    assert shards == {k: (k % 64, (k % 64) % 16) for k in dirty}
    batches = J.payload_batches(spark, root).collect()
    by_shard = {}
    for b in batches:
        assert b.n_keys == len(b.keys) and 1 <= b.n_keys <= 100
        assert b.keys == sorted(b.keys, reverse=True)
        by_shard.setdefault(b.shard, []).append((b.batch_no, b.keys))
    for shard, parts in by_shard.items():
        keys = [k for _, ks in sorted(parts) for k in ks]
        assert keys == sorted([k for k, (_, s) in shards.items() if s == shard], reverse=True)
    assert sum(b.n_keys for b in batches) == len(dirty)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merge_successes_and_failures(spark, request, folder):
    root = request.getfixturevalue(folder)
    base = _logged(spark, root)
    succ, fail = {}, {}
    for r in _ordered(spark, root):
        for (_, key), (_, version, ok, err) in brute_acks([r]).items():
            (succ if ok else fail)[key] = (version, err)
    want_s = {}
    for k, (s, t, _) in base.items():
        want_s[k] = (s, succ[k][0] if k in succ else t)
    for k, (v, _) in succ.items():
        want_s.setdefault(k, (v, v))
    got_s = {r.product_id: (r.source_log_id, r.target_log_id, r.dirty)
             for r in J.merge_successes(spark, root).collect()}
    assert got_s == {k: (s, t, s > t) for k, (s, t) in want_s.items()}
    want_f = {k: (s, t, fail[k][1] if k in fail else e) for k, (s, t, e) in base.items()}
    for k, (v, err) in fail.items():
        want_f.setdefault(k, (v, 0, err))
    got_f = {r.product_id: (r.source_log_id, r.target_log_id, r.last_error)
             for r in J.merge_failures(spark, root).collect()}
    assert got_f == want_f


def test_reply_shapes(spark):
    # Replies below are made up for the test: one per body shape the indexer may send.
    bodies = [
        '{"response": {"successful": [1, "2"], "failed": [{"product_id": "3", "error": "e3"}]}}',
        '{"response": {"successful": [1]}}',
        '<html>502</html>', '', None, '[1, 2]',
        '{"response": {"successful": [1], "failed": [{"product_id": 3, "error": "a"}, {"product_id": 3, "error": "b"}]}}',
    ]
    rows = [(i, i, "marketplace", None, [1, 2, 3], [10, 20, 30], 200, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "response_id bigint, batch_id bigint, feed string, "
                                     "sent_at timestamp_ntz, sent_keys array<bigint>, "
                                     "sent_versions array<bigint>, http_status int, body string")
    from docsync.operators.acks import reconcile_acks
    got = {(r.response_id, r.product_id): (r.ok, r.error) for r in reconcile_acks(df).collect()}
    assert got[(0, 1)] == (True, None) and got[(0, 2)] == (True, None)
    assert got[(0, 3)] == (False, "e3")
    assert got[(1, 1)] == (False, bodies[1])
    assert got[(2, 2)] == (False, "<html>502</html>") and got[(4, 1)] == (False, None)
    assert got[(5, 1)] == (False, "[1, 2]")
    assert got[(6, 2)] == (False, NO_SUCH_ID) and got[(6, 3)] == (False, "b")


def test_a_reply_is_parsed_once(spark):
    from docsync.operators.acks import reconcile_acks
    body = json.dumps({"response": {"successful": [1], "failed": [{"product_id": 2, "error": "made up"}]}})
    replies = spark.createDataFrame([(1, 1, None, [1, 2], [5, 6], body)], "response_id bigint, batch_id bigint, "
                                    "sent_at timestamp_ntz, sent_keys array<bigint>, sent_versions array<bigint>, body string")
    acks = reconcile_acks(replies)
    assert sorted((r.product_id, r.sent_version, r.ok, r.error) for r in acks.collect()) == [
        (1, 5, True, None), (2, 6, False, "made up")]
    assert acks._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_batches_with_a_hot_shard_and_small_blocks(spark):
    from docsync.operators.changes import payload_batches
    # Every key in shard 0, spread over many blocks of 7 ids.
    keys = list(range(5, 1000, 3))
    df = spark.createDataFrame([(0, k) for k in keys], "shard int, product_id bigint")
    got = sorted((r.batch_no, r.keys) for r in payload_batches(df, size=10, block=7).collect())
    ordered = sorted(keys, reverse=True)
    assert [ks for _, ks in got] == [ordered[i:i + 10] for i in range(0, len(ordered), 10)]


def test_folding_reply_batches_equals_one_aggregation(spark, sf001):
    from docsync.operators.acks import ack_events, fold_ack_events, reconcile_acks
    replies = spark.read.parquet(f"{sf001}/push_responses.parquet")
    acks = reconcile_acks(replies)
    whole = {r.product_id: tuple(r) for r in ack_events(acks).collect()}
    first = ack_events(acks.where("response_id % 3 = 0"))
    second = ack_events(acks.where("response_id % 3 <> 0"))
    folded = {r.product_id: tuple(r) for r in fold_ack_events(second, first).collect()}
    assert folded == whole
