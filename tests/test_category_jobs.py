"""Category jobs compared with reference SQL; forests with a plain-Python builder."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from docsync.operators import categories as CA
from docsync.session import cut_lineage


def _forest(nodes):
    """Nodes {id: (name, parent)} nested under parent-0 roots, in plain Python."""
    def build(cid):
        obj = {"category_id": cid, "name": nodes[cid][0]}
        kids = sorted(k for k, (_, p) in nodes.items() if p == cid and k != cid)
        if kids:
            obj["categories_tree"] = [build(k) for k in kids]
        return obj
    return [build(c) for c in sorted(k for k, (_, p) in nodes.items() if p == 0)]


def _cats(spark, rows):
    return spark.createDataFrame(
        [(c, p, n, 0, None, s, 1, 0, 0, None, None) for c, p, n, s in rows],
        "category_id bigint, parent_id bigint, name string, level int, level_code string, status int, "
        "is_nav int, sort_order int, is_deleted int, created_at timestamp_ntz, modified_at timestamp_ntz")


def test_closure_cycle_ends(spark):
    got = CA.ancestor_closure(_cats(spark, [(1, 2, "a", 1), (2, 1, "b", 1), (3, 3, "c", 1)]))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 2, 1), (2, 1, 1)]


def test_levels_restart_below_assigned(spark):
    cats = _cats(spark, [(1, 0, "r", 1), (2, 1, "c", 1), (3, 2, "g", 1)])
    closure = CA.ancestor_closure(cats)
    for assigned, want in (([3], {1: 1, 2: 2, 3: 3}), ([2, 3], {1: 1, 2: 2, 3: 1})):
        links = spark.createDataFrame([(9, c) for c in assigned], "product_id bigint, category_id bigint")
        pairs = CA.category_pairs(links, closure, cats)
        got = {r.category_id: r.level for r in CA.category_levels(pairs, closure).collect()}
        assert got == want


def test_forest_without_roots_is_empty(spark):
    cats = _cats(spark, [(1, 5, "a", 1), (2, 1, "b", 1)])
    closure = CA.ancestor_closure(cats)
    links = spark.createDataFrame([(9, 2)], "product_id bigint, category_id bigint")
    pairs = CA.category_pairs(links, closure, cats)
    assert CA.category_forest(pairs, cats, closure).collect()[0].tree == "[]"


def test_fmcg_hierarchy_repeats_shared_ancestors(spark):
    cats = _cats(spark, [(1, 0, "Fmcg ", 1), (2, 1, "mid", 1), (3, 2, "leaf a", 1), (4, 2, "leaf b", 1)])
    # Leaves hang under 'mid', whose parent is 'Fmcg': only 2 starts, climbing to 1.
    pc = spark.createDataFrame([(9, 2), (9, 2)], "product_id bigint, category_id bigint")
    got = sorted(r.category_id for r in CA.fmcg_hierarchy(pc, cats).collect())
    assert got == [1, 1, 2, 2]
    inactive = _cats(spark, [(1, 0, "fmcg", 0), (2, 1, "mid", 1)])
    pc1 = spark.createDataFrame([(9, 2)], "product_id bigint, category_id bigint")
    assert sorted(r.category_id for r in CA.fmcg_hierarchy(pc1, inactive).collect()) == [2]


def test_orders_above_few_products_are_spread_over_tasks(spark):
    """Made-up sales of one product in 50 categories: its orders are compared in more than one task."""
    categories = spark.range(1, 51).select(F.col("id").alias("category_id"))
    assigned = categories.select(F.lit(1).cast("bigint").alias("product_id"), "category_id")
    closure = spark.createDataFrame([], CA.CLOSURE)
    sales = spark.range(100).select(F.lit(1).cast("bigint").alias("product_id"), F.col("id").alias("order_id"),
                                    F.lit(2).alias("quantity"), F.lit(3).cast("decimal(18,4)").alias("price"))
    sold = CA.category_sales(categories, assigned, closure, sales)
    assert {tuple(r)[1:] for r in sold.collect()} == {(1, 100, 200, 300)}
    plan = sold._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


def test_categories_move_to_their_product_once(spark):
    """The forest and the levels group a product's categories without joining them to each other first."""
    cats = _cats(spark, [(1, 0, "r", 1), (2, 1, "c", 1), (3, 2, "g", 1)])
    closure = CA.ancestor_closure(cats)
    links = spark.createDataFrame([(9, 3), (8, 2)], "product_id bigint, category_id bigint")
    pairs = cut_lineage(CA.category_pairs(links, closure, cats))
    for rows in (CA.category_forest(pairs, cats, closure), CA.category_levels(pairs, closure)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall(r"Exchange hashpartitioning\(product_id", plan)) == 1, plan
