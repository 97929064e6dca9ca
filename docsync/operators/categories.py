"""Category hierarchy: closure, cleaning, boosts, per-product sets, levels and trees.

The category table is a reference table of fixed size per data set; the
closure is computed once for all products by frontier joins (breadth first,
so the first time a pair is reached gives its least distance) and every
per-product result is a join against it, never a walk per product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsync.functions.json import EXPORT_OPTIONS
from docsync.functions.text import leading_int
from docsync.session import cut_lineage
from docsync.store import KeyedTable

CATEGORIES_PER_PRODUCT = 100
LEVEL_BUCKETS = 7
CLOSURE = T.StructType([T.StructField("category_id", T.LongType()), T.StructField("ancestor_id", T.LongType()),
                        T.StructField("distance", T.IntegerType())])
CLOSURE_CHANGES = "category_id bigint, ancestor_id bigint, change string, old_distance int, new_distance int"


def _cut(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iteration (eager checkpoint in the shared folder)."""
    return cut_lineage(df)


def ancestor_closure(categories: DataFrame, max_depth: int | None = None) -> DataFrame:
    """All (category_id, ancestor_id, distance) pairs along parent links.

    Edges run from each row to its parent_id when parent_id > 0 and differs
    from the row itself.  A parent without a row ends the walk; a category is
    never its own ancestor, so cycles end once every member is reached.

    Path doubling: round i joins the pairs known so far with themselves, so
    it knows every pair within 2^i links, with its least distance; a round
    that adds no pair ends the walk.  Rounds grow with the log of the depth.
    ``max_depth`` bounds the walk and raises when a longer chain remains.
    """
    pairs = (categories.where((F.col("parent_id") > 0) & (F.col("parent_id") != F.col("category_id")))
             .select("category_id", F.col("parent_id").alias("ancestor_id"), F.lit(1).alias("distance"))
             .dropDuplicates(["category_id", "ancestor_id"]))
    pairs = _cut(pairs)
    known = pairs.count()
    reach = 1
    while True:
        left, right = pairs.alias("l"), pairs.alias("r")
        longer = (left.join(right, F.col("l.ancestor_id") == F.col("r.category_id"))
                  .select(F.col("l.category_id").alias("category_id"), F.col("r.ancestor_id").alias("ancestor_id"),
                          (F.col("l.distance") + F.col("r.distance")).alias("distance"))
                  .where(F.col("category_id") != F.col("ancestor_id")))
        merged = _cut(pairs.unionByName(longer).groupBy("category_id", "ancestor_id")
                      .agg(F.min("distance").alias("distance")))
        total = merged.count()
        pairs = merged
        if total == known:
            break
        known = total
        reach *= 2
        if max_depth is not None and reach > max_depth:
            raise ValueError(f"category chain longer than {max_depth}")
    return pairs.select("category_id", "ancestor_id", F.col("distance").cast("int"))


def closure_changes(pairs: DataFrame, categories: DataFrame) -> DataFrame:
    """What turns ``pairs``, the closure of an earlier tree, into that of ``categories``.

    One row per pair that differs: category_id, ancestor_id, change ('added',
    'removed' or 'distance'), old_distance, new_distance.  Pairs at distance 1
    are the earlier links.  Only categories whose links changed and those that
    were below one are walked anew; a walk that leaves them goes on in ``pairs``.
    """
    links = categories.where((F.col("parent_id") > 0) & (F.col("parent_id") != F.col("category_id"))) \
        .select("category_id", F.col("parent_id").alias("ancestor_id")).distinct()
    earlier = pairs.where("distance = 1").select("category_id", "ancestor_id")
    moved = _cut(links.exceptAll(earlier).union(earlier.exceptAll(links)).select("category_id").distinct())
    if moved.isEmpty():
        return pairs.sparkSession.createDataFrame([], CLOSURE_CHANGES)
    below = pairs.join(moved.withColumnRenamed("category_id", "ancestor_id"), "ancestor_id", "left_semi")
    redone = _cut(moved.union(below.select("category_id")).distinct())
    walked = ancestor_closure(categories.join(redone, "category_id", "left_semi"))
    onward = (walked.withColumnRenamed("ancestor_id", "via").withColumnRenamed("distance", "first")
              .join(redone.withColumnRenamed("category_id", "via"), "via", "left_anti")
              .join(pairs.select(F.col("category_id").alias("via"), "ancestor_id", "distance"), "via")
              .select("category_id", "ancestor_id", (F.col("first") + F.col("distance")).alias("distance")))
    new = walked.union(onward).groupBy("category_id", "ancestor_id").agg(F.min("distance").alias("new_distance"))
    old = pairs.join(redone, "category_id", "left_semi").withColumnRenamed("distance", "old_distance")
    change = (F.when(F.col("old_distance").isNull(), "added").when(F.col("new_distance").isNull(), "removed")
              .otherwise("distance"))
    return (old.join(new, ["category_id", "ancestor_id"], "full")
            .where(~F.col("old_distance").eqNullSafe(F.col("new_distance")))
            .select("category_id", "ancestor_id", change.alias("change"), "old_distance", "new_distance"))


class StoredClosure:
    """A category closure kept under a folder from run to run; a pair without a distance is gone."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["category_id", "ancestor_id"], CLOSURE)

    def read(self) -> DataFrame:
        return self.table.read().where("distance IS NOT NULL")

    def refresh(self, categories: DataFrame) -> DataFrame:
        """Bring the pairs up to date, writing those that differ; returns these as ``closure_changes`` does."""
        if self.table.next_seq() == 0:
            changes = ancestor_closure(categories).select(
                "category_id", "ancestor_id", F.lit("added").alias("change"), F.lit(None).cast("int").alias("old_distance"),
                F.col("distance").alias("new_distance"))
        else:
            changes = _cut(closure_changes(self.read(), categories))
        if not changes.isEmpty():
            self.table.write(changes.withColumn("distance", F.col("new_distance")))
        return changes


def clean_categories(categories: DataFrame) -> DataFrame:
    """Name cut before its first '1' and trimmed, lower-cased parent name,
    self-parents as roots (0), level read from its code ('L3' -> 3)."""
    parents = categories.select(F.col("category_id").alias("_pid"), F.col("name").alias("_pname"))
    j = categories.join(parents, categories["parent_id"] == parents["_pid"], "left")
    name = F.trim(F.substring_index(F.col("name"), "1", 1))
    parent = F.when(F.col("parent_id") == F.col("category_id"), F.lit(0).cast("bigint")) \
        .otherwise(F.col("parent_id"))
    level = F.substr(F.trim(F.col("level_code")), F.lit(2)).try_cast("int")
    return j.select("category_id", name.alias("name"), parent.alias("parent_id"),
                    F.lower(F.col("_pname")).alias("parent_name"), level.alias("level"), "is_nav",
                    "status")


def boosts(settings: DataFrame, kind: str) -> DataFrame:
    """(target id, boost) pairs of one boost kind, read as the source database reads text."""
    return (settings.where((F.col("kind") == kind) & F.col("field").isNotNull())
            .select(leading_int(F.col("field")).alias("_target"),
                    leading_int(F.col("value")).alias("boost")))


def attach_boosts(entities: DataFrame, key: str, settings: DataFrame, kind: str) -> DataFrame:
    """One row per entity and matching boost row, or one row with boost 0."""
    b = boosts(settings, kind)
    j = entities.select(key).join(b, entities[key] == b["_target"], "left")
    return j.select(key, F.coalesce("boost", F.lit(0)).cast("bigint").alias("boost"))


def category_links(product_categories: DataFrame, categories: DataFrame, settings: DataFrame,
                   k: int | None = CATEGORIES_PER_PRODUCT) -> DataFrame:
    """Each product's distinct existing categories with fields and boost: the lowest ``k`` ids, or all."""
    pairs = (product_categories.select("product_id", "category_id").distinct()
             .join(categories.select("category_id"), "category_id", "left_semi"))
    if k is not None:
        rank = F.row_number().over(Window.partitionBy("product_id").orderBy("category_id"))
        pairs = pairs.withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank")
    fields = categories.select("category_id", "name", "parent_id", "sort_order", "status")
    boosted = attach_boosts(categories, "category_id", settings, "categoryBoosts")
    return pairs.join(fields, "category_id").join(boosted, "category_id").select(
        "product_id", "category_id", "name", "parent_id", "sort_order", "status", "boost")


def category_pairs(links: DataFrame, closure: DataFrame, categories: DataFrame) -> DataFrame:
    """(product_id, category_id, assigned) over assigned and ancestor-derived categories."""
    assigned = links.select("product_id", "category_id").distinct()
    ancestors = (assigned.join(closure, "category_id")
                 .select("product_id", F.col("ancestor_id").alias("category_id"))
                 .join(categories.select("category_id"), "category_id", "left_semi")
                 .distinct())
    derived = ancestors.join(assigned, ["product_id", "category_id"], "left_anti")
    return (assigned.withColumn("assigned", F.lit(True))
            .unionByName(derived.withColumn("assigned", F.lit(False))))


def category_sets(pairs: DataFrame) -> DataFrame:
    """Per product: assigned, derived and all category ids, each ascending."""
    return pairs.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("assigned"), F.col("category_id")))).alias("assigned"),
        F.array_sort(F.collect_list(F.when(~F.col("assigned"), F.col("category_id")))).alias("derived"),
        F.array_sort(F.collect_list("category_id")).alias("all"))


def category_levels(pairs: DataFrame, closure: DataFrame) -> DataFrame:
    """Level of each product category: 1 when its parent is not a derived
    category of the product, else the parent's level plus 1.

    Along the single-parent chain a_1, a_2, ... of a category, that is the
    first j with a_j not derived (or the chain length + 1 when all are).
    Chains are gathered per category, so a product's categories are grouped
    once and their levels read off its own list.
    """
    chains = closure.groupBy("category_id").agg(F.sort_array(F.collect_list(F.struct("distance", "ancestor_id"))).alias("_up"))
    own = pairs.join(chains, "category_id", "left").groupBy("product_id").agg(
        F.collect_list(F.struct("category_id", "_up")).alias("_all"),
        F.collect_list(F.when(~F.col("assigned"), F.col("category_id"))).alias("_derived"))

    def level(c: Column) -> Column:
        stop = F.get(F.filter(c["_up"], lambda a: ~F.array_contains("_derived", a["ancestor_id"])), 0)["distance"]
        return F.coalesce(stop, F.get(c["_up"], F.size(c["_up"]) - 1)["distance"] + 1, F.lit(1)).cast("int")

    levels = F.transform("_all", lambda c: F.struct(c["category_id"].alias("category_id"), level(c).alias("level")))
    # Rows without a product belong to nobody: each of their categories stands alone, once.
    alone = F.transform(F.array_distinct(F.transform("_all", lambda c: c["category_id"])),
                        lambda c: F.struct(c.alias("category_id"), F.lit(1).alias("level")))
    return own.select("product_id", F.inline(F.when(F.col("product_id").isNull(), alone).otherwise(levels)))


def level_buckets(sets: DataFrame, levels: DataFrame, n: int = LEVEL_BUCKETS, keep: Sequence[str] = ()) -> DataFrame:
    """One ascending array of category ids per level 1..n for each product.

    Columns of the sets to ``keep`` stay beside them.
    """
    agg = levels.groupBy("product_id").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("level") == i, F.col("category_id"))))
        .alias(f"categories_l{i}") for i in range(1, n + 1)])
    empty = F.array().cast("array<bigint>")
    j = sets.select("product_id", *keep).join(agg, "product_id", "left")
    return j.select("product_id", *keep, *[F.coalesce(f"categories_l{i}", empty).alias(f"categories_l{i}")
                                           for i in range(1, n + 1)])


def root_paths(categories: DataFrame, closure: DataFrame) -> DataFrame:
    """Path of ids from a parent-0 root down to each category that reaches one."""
    roots = categories.where(F.col("parent_id") == 0).select(F.col("category_id").alias("ancestor_id"))
    # Along a single-parent chain, the ancestor that is a root is the farthest one.
    reach = closure.join(roots, "ancestor_id", "left_semi").select("category_id")
    chains = (closure.join(reach, "category_id", "left_semi")
              .groupBy("category_id")
              .agg(F.sort_array(F.collect_list(F.struct("distance", "ancestor_id")), asc=False)
                   .alias("_up")))
    below = chains.select("category_id", F.concat(F.transform("_up", lambda x: x["ancestor_id"]),
                                                  F.array("category_id")).alias("path"))
    top = roots.select(F.col("ancestor_id").alias("category_id"),
                       F.array(F.col("ancestor_id")).alias("path"))
    return top.unionByName(below)


def category_forest(pairs: DataFrame, categories: DataFrame, closure: DataFrame,
                    child_field: str = "categories_tree") -> DataFrame:
    """Each product's categories nested under their parents as a JSON forest.

    Objects carry category_id and name; children (ascending id) sit in
    ``categories_tree``, which leaves do not have.  Nodes that do not reach a
    root with parent 0 are dropped.  Sorting a product's nodes by their root
    path gives the document order, so the JSON text is written in one pass
    over that bounded list: each node opens its object, and the depth change
    to the next node says how many objects and child lists close.
    """
    head = F.to_json(F.struct("category_id", "name"), EXPORT_OPTIONS)
    placed = categories.join(root_paths(categories, closure), "category_id").select("category_id", F.struct(
        "path", F.size("path").alias("depth"), F.substr(head, F.lit(1), F.length(head) - 1).alias("open"),
        "category_id", "parent_id").alias("_node"))
    # Rows without a product have no forest.
    nodes = F.collect_list(F.when(F.col("product_id").isNotNull(), F.col("_node")))
    agg = (pairs.select("product_id", "category_id").join(placed, "category_id", "left")
           .groupBy("product_id").agg(F.array_sort(nodes).alias("_nodes"))
           .withColumn("_parents", F.array_distinct(F.transform("_nodes", lambda x: x["parent_id"]))))

    def piece(x: Column, i: Column) -> Column:
        before = F.coalesce(F.get("_nodes", i - 1)["depth"], F.lit(0))
        joint = (F.when((before == 0) | (x["depth"] == before + 1), F.lit(""))
                 .otherwise(F.concat(F.lit("}"), F.repeat(F.lit("]}"), before - x["depth"]), F.lit(","))))
        kids = F.when(F.array_contains("_parents", x["category_id"]), F.lit(f',"{child_field}":[')).otherwise(F.lit(""))
        return F.concat(joint, x["open"], kids)

    tail = F.concat(F.lit("}"), F.repeat(F.lit("]}"), F.get("_nodes", F.size("_nodes") - 1)["depth"] - 1))
    tree = F.when(F.size("_nodes") == 0, F.lit("[]")).otherwise(
        F.concat(F.lit("["), F.array_join(F.transform("_nodes", piece), ""), tail, F.lit("]")))
    return agg.select("product_id", tree.alias("tree"))


def active_chains(cleaned: DataFrame, closure: DataFrame) -> DataFrame:
    """(start, category_id) for every active category and the active ancestors
    reached by climbing from it; a climb ends at parent 0, an inactive or
    missing parent, or a category already on the climb.

    Along the single-parent chain of the closure, the climb keeps the
    ancestors nearer than the first one that is inactive or has no row.
    """
    active = cleaned.where(F.col("status") == 1).select("category_id")
    marks = active.select(F.col("category_id").alias("ancestor_id"), F.lit(True).alias("_active"))
    flagged = closure.join(marks, "ancestor_id", "left") \
        .select(F.col("category_id").alias("start"), "ancestor_id", "distance", "_active")
    stops = flagged.where(F.col("_active").isNull()).groupBy("start").agg(F.min("distance").alias("_stop"))
    climbed = (flagged.where(F.col("_active").isNotNull()).join(stops, "start", "left")
               .where(F.col("_stop").isNull() | (F.col("distance") < F.col("_stop")))
               .select("start", F.col("ancestor_id").alias("category_id")))
    starts = active.select(F.col("category_id").alias("start"), "category_id")
    return starts.unionByName(climbed.join(active.select(F.col("category_id").alias("start")), "start",
                                           "left_semi"))


def fmcg_hierarchy(product_categories: DataFrame, categories: DataFrame,
                   anchor: str = "fmcg") -> DataFrame:
    """Per product category under the anchor parent, itself and its active
    ancestors; a shared ancestor repeats once per starting row."""
    cleaned = clean_categories(categories)
    starts = (product_categories.select("product_id", F.col("category_id").alias("start"))
              .join(cleaned.where((F.col("status") == 1)
                                  & (F.rtrim(F.col("parent_name")) == F.lit(anchor)))
                    .select(F.col("category_id").alias("start")), "start"))
    chains = active_chains(cleaned, ancestor_closure(categories))
    return (starts.join(chains, "start")
            .join(cleaned.drop("status"), "category_id")
            .select("product_id", "category_id", "name", "parent_id", "parent_name", "level",
                    "is_nav"))


def category_sales(categories: DataFrame, product_categories: DataFrame, closure: DataFrame, sales: DataFrame) -> DataFrame:
    """Per category, the products assigned to it or below it and what they sold.

    ``sales`` has a row per product and order (product_id, order_id, quantity,
    price).  A product counts once in each category, however often it is
    assigned below it, and once in every category above.
    """
    assigned = product_categories.select("product_id", "category_id").where("product_id IS NOT NULL").distinct()
    members = cut_lineage(assigned.union(assigned.join(closure, "category_id").select("product_id", "ancestor_id")).distinct())
    totals = (members.join(sales.groupBy("product_id").agg(F.sum("quantity").alias("quantity"), F.sum("price").alias("price")),
                           "product_id")
              .groupBy("category_id").agg(F.sum("quantity").alias("quantity"), F.sum("price").alias("gsv")))
    # An order has a row for each category above its products, many times the rows read.  They are dealt out before
    # they are compared, to a number of tasks that adaptive execution keeps: small as they are when compressed, it
    # would merge them into a few tasks that hold them all.
    tasks = int(categories.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    orders = (members.join(sales.select("product_id", "order_id"), "product_id").select("category_id", "order_id")
              .repartition(tasks, "category_id", "order_id").distinct()
              .groupBy("category_id").agg(F.count("order_id").alias("order_count")))
    sold = totals.join(orders, "category_id")
    sizes = members.groupBy("category_id").agg(F.count("*").alias("product_count"))
    kinds = {"product_count": "bigint", "order_count": "bigint", "quantity": "bigint", "gsv": "decimal(38,4)"}
    return (categories.select("category_id").join(sizes, "category_id", "left").join(sold, "category_id", "left")
            .select("category_id", *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()]))
