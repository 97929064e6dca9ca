"""Indexer replies: per-key outcomes and their effect on the status table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.operators.medians import exact_medians
from docsync.session import cut_lineage

NO_SUCH_ID = "no such grouped product_id in source"

_REPLY_SCHEMA = ("struct<response: struct<successful: array<string>, "
                 "failed: array<struct<product_id: string, error: string>>>>")
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _all_ints(arr):
    return F.forall(arr, lambda x: F.coalesce(x.rlike(_INT_TEXT), F.lit(False)))


def parse_replies(responses: DataFrame) -> DataFrame:
    """Per reply: whether its body is usable, the successful ids and the failure map.

    A body is usable when it is a JSON object whose 'response' object holds a
    'successful' and a 'failed' list with integer ids (numbers or strings).
    Ids too long for a key match none.
    """
    # As the only element of an array, so that text after the object breaks it.
    held = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<{_REPLY_SCHEMA}>")
    reply = F.when(F.size("_held") == 1, F.get("_held", 0))
    successful = reply["response"]["successful"]
    failed = reply["response"]["failed"]
    usable = (F.col("body").isNotNull() & successful.isNotNull() & failed.isNotNull()
              & _all_ints(successful)
              & _all_ints(F.transform(failed, lambda f: f["product_id"])))
    ok_ids = F.transform(successful, lambda x: F.trim(x).try_cast("bigint"))
    failures = F.transform(failed, lambda f: F.struct(F.trim(f["product_id"]).try_cast("bigint").alias("id"),
                                                      f["error"].alias("error")))
    # A column of its own for each step, as Spark would parse and check a body anew wherever an expression is repeated.
    checked = responses.select("*", held.alias("_held")).select("*", F.coalesce(usable, F.lit(False)).alias("_usable"))
    return checked.select("*", F.when(F.col("_usable"), ok_ids).alias("_ok_ids"),
                          F.when(F.col("_usable"), failures).alias("_failures")).drop("_held")


def reconcile_acks(responses: DataFrame, missing: str = NO_SUCH_ID) -> DataFrame:
    """One success or failure per key sent in each reply's batch.

    ``missing`` is the error of a key that a usable reply does not name.
    """
    parsed = parse_replies(responses)
    keyed = parsed.select(
        "response_id", "batch_id", "sent_at", "body", "_usable", "_ok_ids", "_failures",
        F.posexplode("sent_keys").alias("_pos", "product_id"),
        "sent_versions")
    ok = F.coalesce(F.array_contains("_ok_ids", F.col("product_id")), F.lit(False))
    # The last failed entry for the key wins, as in a dictionary built in order.
    mine = F.filter("_failures", lambda f: f["id"] == F.col("product_id"))
    error = (F.when(ok, F.lit(None).cast("string"))
             .when(F.col("_usable") & (F.size(mine) > 0), F.element_at(mine, -1)["error"])
             .when(F.col("_usable"), F.lit(missing))
             .otherwise(F.col("body")))
    return keyed.select(
        "response_id", "batch_id", "product_id",
        F.get("sent_versions", F.col("_pos")).alias("sent_version"),
        ok.alias("ok"), error.alias("error"), "sent_at")


def _order():
    return F.struct("sent_at", "response_id")


def ack_events(acks: DataFrame) -> DataFrame:
    """Per key, the facts that ordered application of its replies depends on.

    first_version / first_ok: the key's earliest reply (it inserts a missing
    row); success_version: latest success; error / has_failure: latest failure.
    Every field is an order-insensitive aggregate, so batches of replies can be
    folded in any split and order with ``fold_ack_events``.
    """
    order = _order()
    return acks.groupBy("product_id").agg(
        F.min(order).alias("first_order"),
        F.min_by("sent_version", order).alias("first_version"),
        F.min_by("ok", order).alias("first_ok"),
        F.max(F.when(F.col("ok"), order)).alias("success_order"),
        F.max_by(F.when(F.col("ok"), F.col("sent_version")),
                 F.when(F.col("ok"), order)).alias("success_version"),
        F.max(F.when(~F.col("ok"), order)).alias("failure_order"),
        F.max_by(F.when(~F.col("ok"), F.struct(F.col("error").alias("e"))),
                 F.when(~F.col("ok"), order)).alias("failure"),
    )


def fold_ack_events(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two ``ack_events`` tables as if their replies had been aggregated together."""
    o, n = old.alias("o"), new.alias("n")
    j = o.join(n, "product_id", "full")

    def earlier(field, order):
        return F.when(F.col(f"o.{order}").isNull(), F.col(f"n.{field}")) \
            .when(F.col(f"n.{order}").isNull(), F.col(f"o.{field}")) \
            .when(F.col(f"n.{order}") < F.col(f"o.{order}"), F.col(f"n.{field}")) \
            .otherwise(F.col(f"o.{field}"))

    def later(field, order):
        return F.when(F.col(f"o.{order}").isNull(), F.col(f"n.{field}")) \
            .when(F.col(f"n.{order}").isNull(), F.col(f"o.{field}")) \
            .when(F.col(f"n.{order}") > F.col(f"o.{order}"), F.col(f"n.{field}")) \
            .otherwise(F.col(f"o.{field}"))

    return j.select(
        "product_id",
        F.least("o.first_order", "n.first_order").alias("first_order"),
        earlier("first_version", "first_order").alias("first_version"),
        earlier("first_ok", "first_order").alias("first_ok"),
        F.greatest("o.success_order", "n.success_order").alias("success_order"),
        later("success_version", "success_order").alias("success_version"),
        F.greatest("o.failure_order", "n.failure_order").alias("failure_order"),
        later("failure", "failure_order").alias("failure"),
    )


def logged_status(change_log: DataFrame) -> DataFrame:
    """Status before any reply: every logged key at its highest log id, unpublished."""
    keys = F.array_distinct(F.filter(F.array("product_id", "old_product_id"),
                                     lambda k: k.isNotNull()))
    return (change_log.select(F.explode(keys).alias("product_id"), "log_id")
            .groupBy("product_id")
            .agg(F.max("log_id").alias("source_log_id"))
            .select("product_id", "source_log_id",
                    F.lit(0).cast("bigint").alias("target_log_id"),
                    F.lit("").alias("last_error")))


def apply_ack_events(status: DataFrame, events: DataFrame) -> DataFrame:
    """Status after applying replies in (sent_at, response_id) order.

    A success sets the target to the version sent and keeps last_error; a
    failure stores its error and keeps the versions.  A key without a row is
    inserted by its first reply: source = that version, target = that version
    for a success or 0 for a failure.
    """
    s, e = status.alias("s"), events.alias("e")
    j = s.join(e, "product_id", "full")
    stored = F.col("s.source_log_id").isNotNull() | F.col("s.target_log_id").isNotNull()
    has_success = F.col("e.success_order").isNotNull()
    has_failure = F.col("e.failure_order").isNotNull()
    source = F.when(stored, F.col("s.source_log_id")).otherwise(F.col("e.first_version"))
    base_target = F.when(stored, F.col("s.target_log_id")).otherwise(F.lit(0).cast("bigint"))
    target = F.when(has_success, F.col("e.success_version")).otherwise(base_target)
    base_error = F.when(stored, F.col("s.last_error")).otherwise(F.lit(""))
    error = F.when(has_failure, F.col("e.failure")["e"]).otherwise(base_error)
    return j.select("product_id", source.alias("source_log_id"), target.alias("target_log_id"),
                    error.alias("last_error"),
                    (source > target).alias("dirty"))


def merge_successes(status: DataFrame, acks: DataFrame) -> DataFrame:
    """Targets move to the version of each key's latest success; unknown keys are inserted."""
    order = _order()
    wins = (acks.where(F.col("ok")).groupBy("product_id")
            .agg(F.max_by("sent_version", order).alias("v")))
    j = status.alias("s").join(wins.alias("w"), "product_id", "full")
    stored = F.col("s.source_log_id").isNotNull()
    source = F.when(stored, F.col("s.source_log_id")).otherwise(F.col("w.v"))
    target = F.coalesce(F.col("w.v"), F.col("s.target_log_id"))
    return j.select("product_id", source.alias("source_log_id"), target.alias("target_log_id"),
                    (source > target).alias("dirty"))


def merge_failures(status: DataFrame, acks: DataFrame) -> DataFrame:
    """last_error of each failed key becomes its latest failure's error; versions stay."""
    order = _order()
    fails = (acks.where(~F.col("ok")).groupBy("product_id")
             .agg(F.max_by(F.struct(F.col("error").alias("e"), F.col("sent_version").alias("v")),
                           order).alias("f")))
    j = status.alias("s").join(fails.alias("f"), "product_id", "full")
    stored = F.col("s.source_log_id").isNotNull()
    source = F.when(stored, F.col("s.source_log_id")).otherwise(F.col("f.f")["v"])
    target = F.when(stored, F.col("s.target_log_id")).otherwise(F.lit(0).cast("bigint"))
    error = F.when(F.col("f.f").isNotNull(), F.col("f.f")["e"]).otherwise(F.col("s.last_error"))
    return j.select("product_id", source.alias("source_log_id"), target.alias("target_log_id"),
                    error.alias("last_error"))


def refused_keys(acks: DataFrame) -> DataFrame:
    """Keys whose latest reply in a feed is a failure, with the failures since their last success.

    ``acks`` are reconciled replies with their ``feed``.  Replies are in order
    of (sent_at, response_id); a key sent twice in one batch counts once.
    """
    keys = ["feed", "product_id"]
    replies = acks.select(*keys, "response_id", "sent_at", "ok", "error").distinct()
    published = replies.where("ok").groupBy(*keys).agg(F.max(_order()).alias("published"))
    since = replies.join(published, keys, "left").where(
        F.col("published").isNull() | (_order() > F.col("published")))
    return since.groupBy(*keys).agg(
        F.count("*").alias("failures"), F.min("sent_at").alias("first_failed_at"),
        F.max("sent_at").alias("last_failed_at"), F.max_by("error", _order()).alias("last_error"),
        F.array_sort(F.collect_set("error")).alias("errors"),
        F.max(F.col("published").isNotNull()).alias("ever_published"))


# Delays are ranked together when they fall into the same stretch of this many microseconds.
DELAY_BLOCK = 100_000_000


def publish_delays(log: DataFrame, acks: DataFrame, feeds: list[str]) -> DataFrame:
    """Per feed and month, how many changes there were, how many reached the feed and how long that took.

    A log row is a change of each product it names.  It reaches a feed with the
    first accepted reply, at or after it, to a version no older than its log id.
    ``acks`` are reconciled replies with their ``feed``.
    """
    ids = F.array_distinct(F.filter(F.array("product_id", "old_product_id"), lambda k: k.isNotNull()))
    changes = cut_lineage(log.select(F.monotonically_increasing_id().alias("row"), "log_id", "logged_at",
                                     F.trunc("logged_at", "month").alias("month"), F.explode(ids).alias("product_id")))
    accepted = acks.where("ok").select("feed", "product_id", "sent_version", "sent_at").distinct()
    reached = (changes.join(accepted, "product_id").where("sent_version >= log_id AND sent_at >= logged_at")
               .groupBy("feed", "month", "row", "product_id", "logged_at").agg(F.min("sent_at").alias("sent_at"))
               .select("feed", "month", F.timestamp_diff("MICROSECOND", "logged_at", "sent_at").alias("delay")))
    months = changes.groupBy("month").agg(F.count("*").alias("changes")).select(
        F.explode(F.array(*map(F.lit, feeds)).cast("array<string>")).alias("feed"), "month", "changes")
    counts = reached.groupBy("feed", "month").agg(F.count("*").alias("published"), F.max("delay").alias("longest"))
    published = F.coalesce("published", F.lit(0))
    return (months.join(counts, ["feed", "month"], "left")
            .join(exact_medians(reached, ["feed", "month"], "delay", DELAY_BLOCK), ["feed", "month"], "left")
            .select("feed", "month", "changes", published.alias("published"),
                    (F.col("changes") - published).alias("waiting"), (F.col("median") / 1e6).alias("delay_median"),
                    (F.col("longest") / 1e6).alias("delay_max")))
