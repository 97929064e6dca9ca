"""Named jobs over places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docsync.operators import places as PL
from docsync.plans.params import DEFAULT_DECEMBER
from docsync.session import cut_lineage, new_run_dir
from docsync.sources.tables import Tables
from docsync.operators.publish import write_json_documents


def eligible_places(spark: SparkSession, root: str) -> DataFrame:
    """Which places may head a document and which may be nested."""
    return PL.eligibility(Tables(spark, root).places)


def place_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Point as coordinates and GeoJSON, bounding box as a GeoJSON polygon."""
    return PL.geojson(Tables(spark, root).places)


def place_container_dag(spark: SparkSession, root: str) -> DataFrame:
    """Usable containing places within two hops."""
    return PL.container_dag(Tables(spark, root).places)


def place_related_list(spark: SparkSession, root: str) -> DataFrame:
    """Related ids resolved to usable places with their GeoJSON point."""
    return PL.related_list(Tables(spark, root).places)


def place_documents(spark: SparkSession, root: str, keys: DataFrame | None = None,
                    out: str | None = None) -> DataFrame:
    """Search documents of named places, written as JSON with nulls kept.

    With ``keys`` (a DataFrame of gid) only those documents are rebuilt.
    """
    docs = PL.place_documents(Tables(spark, root).places, keys)
    path = out or f"{new_run_dir(spark, 'place_documents')}/documents"
    return write_json_documents(docs, path)


def changed_place_documents(spark: SparkSession, root: str, window=DEFAULT_DECEMBER) -> DataFrame:
    """The documents of the places that went stale in a window of time, with the causes."""
    places = Tables(spark, root).places
    stale = cut_lineage(PL.stale_places(places, *window))
    docs = PL.place_documents(places, stale).join(stale, "gid")
    return docs.select("gid", "causes", *[c for c in docs.columns if c not in ("gid", "causes")])


# Reference SQL (DuckDB dialect) for the place jobs; the tests compare each
# job with its statement.

ELIGIBLE_PLACES_SQL = """
SELECT gid, name IS NOT NULL root_eligible, name IS NOT NULL AND NOT archived nested_eligible FROM places
"""

PLACE_GEOJSON_SQL = """
SELECT gid,
       CASE WHEN center_lon IS NOT NULL AND center_lat IS NOT NULL THEN [center_lon, center_lat] END center,
       CASE WHEN center_lon IS NOT NULL AND center_lat IS NOT NULL
            THEN {'type': 'Point', 'coordinates': [center_lon, center_lat]} END center_geojson,
       CASE WHEN bbox IS NOT NULL THEN {'type': 'Polygon', 'coordinates': [[
            [bbox[1], bbox[2]], [bbox[1], bbox[4]], [bbox[3], bbox[4]], [bbox[3], bbox[2]], [bbox[1], bbox[2]]]]}
       END shape
FROM places
"""

_USABLE = "SELECT gid FROM places WHERE name IS NOT NULL AND NOT archived"

CONTAINER_DAG_SQL = f"""
WITH e AS (SELECT gid, unnest(containers) c FROM places),
u AS ({_USABLE}),
h1 AS (SELECT DISTINCT e.gid, e.c FROM e JOIN u ON u.gid = e.c),
h2 AS (SELECT DISTINCT h1.gid, e.c FROM h1 JOIN e ON e.gid = h1.c JOIN u ON u.gid = e.c),
r AS (SELECT gid, c FROM h1 UNION SELECT gid, c FROM h2)
SELECT p.gid, coalesce((SELECT list_sort(list(r.c)) FROM r WHERE r.gid = p.gid), []) containers_dag
FROM places p WHERE p.name IS NOT NULL
"""

RELATED_LIST_SQL = """
WITH e AS (SELECT DISTINCT gid, unnest(related) r FROM places),
t AS (SELECT gid, name,
             CASE WHEN center_lon IS NOT NULL AND center_lat IS NOT NULL
                  THEN {'type': 'Point', 'coordinates': [center_lon, center_lat]} END center
      FROM places WHERE name IS NOT NULL AND NOT archived),
a AS (SELECT e.gid, list({'gid': t.gid, 'name': t.name, 'center': t.center} ORDER BY t.gid) items
      FROM e JOIN t ON t.gid = e.r GROUP BY e.gid)
SELECT p.gid, coalesce(a.items, []) related_list FROM places p LEFT JOIN a USING (gid) WHERE p.name IS NOT NULL
"""
