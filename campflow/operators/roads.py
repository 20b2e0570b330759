"""From map lines to the routable road table: class filter, EWKB decode and
projection, study-area filter, class speed and travel hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campflow.functions import geometry as G
from campflow.operators import spatial

# The nine road classes of the network (trunk_link is not one of them).
ROAD_CLASSES = ["motorway", "motorway_link", "primary", "primary_link", "secondary",
                "secondary_link", "tertiary", "tertiary_link", "trunk"]

# Estimated speed in metres per hour by road class; every other class, and NULL,
# gets DEFAULT_SPEED (about 75, 60, 45 and 40 miles per hour).
SPEED_BY_CLASS = [
    (["motorway", "motorway_link"], 120701),
    (["primary", "primary_link", "trunk"], 96560),
    (["secondary", "secondary_link"], 72420),
]
DEFAULT_SPEED = 64373

ROAD_COLUMNS = ["id", "geom", "osm_id", "name", "highway", "other_tags"]


def filter_road_classes(lines: DataFrame, classes: list[str] = ROAD_CLASSES) -> DataFrame:
    """Keep lines whose ``highway`` is exactly one of ``classes`` (NULL is dropped)."""
    return lines.where(F.col("highway").isin(classes))


def decode_road_lines(lines: DataFrame) -> DataFrame:
    """``id`` (= ogc_fid), ``geom`` in metres, and the road attribute columns."""
    decoded = G.decode_ewkb_lines(lines.select("ogc_fid", "_ogr_geometry_", "osm_id", "name",
                                               "highway", "other_tags"), "_ogr_geometry_", "_lonlat")
    return decoded.select(F.col("ogc_fid").alias("id"), G.project_line("_lonlat").alias("geom"),
                          "osm_id", "name", "highway", "other_tags")


def estimated_speed(highway: str | Column = "highway") -> Column:
    """Metres per hour by road class."""
    h = G._col(highway)
    expr = None
    for classes, speed in SPEED_BY_CLASS:
        expr = (F.when(h.isin(classes), F.lit(speed)) if expr is None
                else expr.when(h.isin(classes), F.lit(speed)))
    return expr.otherwise(F.lit(DEFAULT_SPEED)).cast("int")


def add_travel_cost(roads: DataFrame, geom_col: str = "geom") -> DataFrame:
    """Add ``estimated_speed`` and ``travel_cost`` (hours = planar length / speed)."""
    return (roads.withColumn("estimated_speed", estimated_speed("highway"))
            .withColumn("travel_cost", G.line_length(geom_col) / F.col("estimated_speed")))


def road_travel_cost(lines: DataFrame) -> DataFrame:
    """Every map line's class speed, planar length in metres and hours."""
    decoded = decode_road_lines(lines)
    return decoded.select("id", "highway", estimated_speed("highway").alias("estimated_speed"),
                          G.line_length("geom").alias("length_m")).withColumn(
        "travel_cost", F.col("length_m") / F.col("estimated_speed"))


def roads_touching_areas(decoded: DataFrame, areas: DataFrame) -> DataFrame:
    """``id, area_count`` for decoded lines touching the study area, kept whole.

    ``decoded`` should be materialised (it is read several times and decoding
    runs in Python).
    """
    touching = spatial.lines_touching_areas(decoded, "id", "geom", spatial.area_edges(areas))
    return touching.groupBy("id").agg(F.count_distinct("area_id").cast("int").alias("area_count"))


def select_roads(decoded: DataFrame, areas: DataFrame) -> DataFrame:
    """Decoded road-class lines that touch any study-area row, each once."""
    touching = spatial.lines_touching_areas(decoded, "id", "geom", spatial.area_edges(areas))
    return decoded.join(touching.select("id").distinct(), "id", "left_semi")


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are NULL or occur more than once, with ``copies``."""
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    null_key = None
    for k in keys:
        null_key = F.col(k).isNull() if null_key is None else (null_key | F.col(k).isNull())
    return grouped.where((F.col("copies") > 1) | null_key)
