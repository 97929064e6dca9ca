"""GeoJSON values built from coordinate columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def point_coordinates(lon: Column, lat: Column) -> Column:
    """[lon, lat], or NULL when either is NULL."""
    return F.when(lon.isNotNull() & lat.isNotNull(), F.array(lon, lat))


def geojson_point(lon: Column, lat: Column) -> Column:
    coords = point_coordinates(lon, lat)
    return F.when(coords.isNotNull(),
                  F.struct(F.lit("Point").alias("type"), coords.alias("coordinates")))


def geojson_box(bbox: Column) -> Column:
    """A Polygon with one closed ring from [min_lon, min_lat, max_lon, max_lat]."""
    x0, y0, x1, y1 = (F.get(bbox, i) for i in range(4))
    ring = F.array(F.array(x0, y0), F.array(x0, y1), F.array(x1, y1), F.array(x1, y0),
                   F.array(x0, y0))
    return F.when(bbox.isNotNull(),
                  F.struct(F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates")))
