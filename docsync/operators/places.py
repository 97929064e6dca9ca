"""Places: eligibility, GeoJSON, containment within two hops, related places."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.functions.geo import geojson_box, geojson_point, point_coordinates
from docsync.functions.time import ntz

CONTAINER_HOPS = 2


def usable(places: DataFrame) -> DataFrame:
    """Places that may appear nested in another place's document."""
    return places.where(F.col("name").isNotNull() & ~F.col("archived"))


def eligibility(places: DataFrame) -> DataFrame:
    named = F.col("name").isNotNull()
    return places.select("gid", named.alias("root_eligible"),
                         (named & ~F.coalesce(F.col("archived"), F.lit(False))).alias("nested_eligible"))


def geojson(places: DataFrame) -> DataFrame:
    return places.select(
        "gid", point_coordinates(F.col("center_lon"), F.col("center_lat")).alias("center"),
        geojson_point(F.col("center_lon"), F.col("center_lat")).alias("center_geojson"),
        geojson_box(F.col("bbox")).alias("shape"))


def _edges(places: DataFrame, column: str) -> DataFrame:
    return places.select("gid", F.explode(F.array_distinct(F.col(column))).alias("target")) \
        .where(F.col("target").isNotNull())


def _heads(places: DataFrame, keys: DataFrame | None) -> DataFrame:
    """The places that head a document, or those of them among ``keys``."""
    named = places.where(F.col("name").isNotNull())
    return named if keys is None else named.join(keys.select("gid"), "gid", "left_semi")


def container_dag(places: DataFrame, hops: int = CONTAINER_HOPS, keys: DataFrame | None = None) -> DataFrame:
    """Distinct usable containers within ``hops`` hops, walking only through usable ones.

    With ``keys`` the walk starts from those places and reads only the rows it reaches.

    Each hop is one join of the current reach against the container edges; a
    place contained by very many others is a hot key on one side only, which
    adaptive execution splits.
    """
    ok = usable(places).select(F.col("gid").alias("target"))
    heads = _heads(places, keys)
    reach = frontier = _edges(heads, "containers").join(ok, "target", "left_semi")
    for _ in range(hops - 1):
        reached = places if keys is None else places.join(
            frontier.select(F.col("target").alias("gid")), "gid", "left_semi")
        edges = _edges(reached, "containers").join(ok, "target", "left_semi")
        nxt = (frontier.join(edges.select(F.col("gid").alias("_via"), F.col("target").alias("_next")),
                             frontier["target"] == F.col("_via"))
               .select("gid", F.col("_next").alias("target")))
        reach = reach.unionByName(nxt)
        frontier = nxt
    agg = reach.groupBy("gid").agg(F.array_sort(F.collect_set("target")).alias("containers_dag"))
    return heads.select("gid").join(agg, "gid", "left").select(
        "gid", F.coalesce("containers_dag", F.array().cast("array<bigint>")).alias("containers_dag"))


RELATED_TYPE = ("array<struct<gid:bigint,name:string,"
                "center:struct<type:string,coordinates:array<double>>>>")


def related_list(places: DataFrame, with_center: bool = True, keys: DataFrame | None = None) -> DataFrame:
    """Related ids replaced by the usable places they name, ascending by gid; of all places or of ``keys``."""
    heads = _heads(places, keys)
    targets = usable(places).select(
        F.col("gid").alias("target"), F.col("name").alias("_name"),
        geojson_point(F.col("center_lon"), F.col("center_lat")).alias("_center"))
    pairs = _edges(heads, "related").join(targets, "target")
    fields = [F.col("target").alias("gid"), F.col("_name").alias("name")]
    if with_center:
        fields.append(F.col("_center").alias("center"))
    agg = pairs.groupBy("gid").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("related_list"))
    kind = RELATED_TYPE if with_center else "array<struct<gid:bigint,name:string>>"
    return heads.select("gid").join(agg, "gid", "left").select(
        "gid", F.coalesce("related_list", F.array().cast(kind)).alias("related_list"))


def place_documents(places: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One search document per named place (archived ones included).

    With ``keys`` only those places are rebuilt, from the rows that they reach.
    """
    heads = _heads(places, keys)
    empty = F.array().cast("array<string>")
    docs = heads.select(
        "gid", "name", "archived", point_coordinates(F.col("center_lon"), F.col("center_lat")).alias("center"),
        geojson_box(F.col("bbox")).alias("shape"), "phone_prefix",
        F.coalesce("synonyms", empty).alias("synonyms"), F.coalesce("tags", empty).alias("tags"),
        "types", "containers", F.coalesce("related", F.array().cast("array<bigint>")).alias("related"),
        "created_on", "updated_on")
    dag = container_dag(places, keys=keys)
    rel = related_list(places, with_center=False, keys=keys)
    return docs.join(dag, "gid", "left").join(rel, "gid", "left")


def stale_places(places: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """(gid, causes) of the places whose document went stale in start <= updated_on < end.

    A place is stale through itself, through a related place, or through a
    container that it names or that one of its usable containers names.  A
    changed place counts although it may be archived now, as it may just have
    left the document.
    """
    changed = places.where((F.col("updated_on") >= ntz(start)) & (F.col("updated_on") < ntz(end))).select("gid")
    targets = changed.select(F.col("gid").alias("target"))
    contained = _edges(places, "containers")
    inside = contained.join(targets, "target", "left_semi").select("gid").distinct()
    via = inside.join(usable(places), "gid", "left_semi").select(F.col("gid").alias("target"))
    causes = (changed.withColumn("cause", F.lit("self"))
              .union(inside.union(contained.join(via, "target", "left_semi").select("gid")).withColumn("cause", F.lit("container")))
              .union(_edges(places, "related").join(targets, "target", "left_semi").select("gid", F.lit("related"))))
    return _heads(places, causes).select("gid").distinct().join(
        causes.groupBy("gid").agg(F.array_sort(F.collect_set("cause")).alias("causes")), "gid")
