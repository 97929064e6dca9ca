"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys that hold more than one row in this many are sent to the rows.
MOST_HEAVY = 1000


def join_counted(rows: DataFrame, facts: DataFrame, key: str, held: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``facts`` (one row per ``key``), which ends without ``held``.

    ``held`` counts the rows of each key.  Those with over one in ``MOST_HEAVY``
    of all rows are at most ``MOST_HEAVY`` keys, so their facts can be broadcast
    at any size, and none of their rows moves.  Both tables should be stored, as
    they are read twice.  ``how`` is inner or left; ``key`` must not be null.
    """
    least = rows.count() / MOST_HEAVY
    heavy = F.broadcast(facts.where(F.col(held) > least).drop(held))
    light = facts.where(F.col(held) <= least).drop(held)
    return rows.join(heavy, key, "left_anti").join(light, key, how).unionByName(rows.join(heavy, key))
