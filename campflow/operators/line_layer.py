"""Keep the map line layer up to date from newer regional extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campflow.functions import geometry as G
from campflow.operators.numbering import number_rows
from campflow.sources import pbf
from campflow.sources.tables import keep_table

TAGS = ["name", "highway", "waterway"]


def extract_lines(blocks: DataFrame) -> DataFrame:
    """``osm_id, name, highway, waterway, geom`` of an extract's roads and waters.

    Takes ways with a ``highway`` or ``waterway`` tag.  References to nodes that the extract
    lacks are skipped, and a way left with fewer than two positions is not taken.  Should a
    way id repeat, its first record counts.
    """
    ways = (pbf.decode_blocks(blocks, "ways").withColumn("wkey", F.struct("block", "seq"))
            .select("wkey", "id", "refs", *[F.col("tags")[t].alias(t) for t in TAGS])
            .where("highway is not null or waterway is not null"))
    placed = pbf.locate_ways(ways, pbf.decode_blocks(blocks, "nodes"))
    geom = F.transform("pts", lambda p: F.struct(p["lon"].alias("x"), p["lat"].alias("y")))
    return (placed.join(ways.drop("refs"), "wkey")
            .groupBy(F.col("id").cast("string").alias("osm_id"))
            .agg(F.min_by(F.struct(*TAGS, geom.alias("geom")), "wkey").alias("way")).select("osm_id", "way.*"))


def refresh_lines(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """The line layer with the ways of a newer extract: ``ogc_fid, osm_id``, tags, ``geom``, ``from_extract``.

    One row per ``osm_id``: the extract's way if it has one, else the line with the lowest
    ``ogc_fid``.  A known way keeps its lowest ``ogc_fid``; new ways are numbered after the
    highest one, in the order of their ids.  ``geom`` is in degrees.
    """
    # Only the lowest row of an id is decoded, and only if the extract does not replace it.
    known = lines.groupBy("osm_id").agg(F.min_by(F.struct("ogc_fid", *TAGS, "_ogr_geometry_"), "ogc_fid").alias("line"))
    newer = extract_lines(blocks).withColumn("from_extract", F.lit(True))
    both = keep_table(known.join(newer, "osm_id", "full"), "refreshed")
    kept = G.decode_ewkb_lines(both.where("from_extract is null").select("osm_id", "line.*"), "_ogr_geometry_", "geom")
    replaced = both.where("from_extract and line is not null")
    added = number_rows(both.where("line is null"), [F.length("osm_id"), F.col("osm_id")])
    last = lines.agg(F.max("ogc_fid")).first()[0] or 0

    def layer(rows: DataFrame, fid: F.Column, from_extract: bool) -> DataFrame:
        return rows.select(fid.cast("bigint").alias("ogc_fid"), "osm_id", *TAGS, "geom", F.lit(from_extract).alias("from_extract"))

    return (layer(kept, F.col("ogc_fid"), False).unionByName(layer(replaced, F.col("line.ogc_fid"), True))
            .unionByName(layer(added, F.col("row_number") + last, True)))
