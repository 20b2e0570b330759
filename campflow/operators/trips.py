"""Trips: distinct origin-destination pairs, their clusters, and snapped route ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campflow.operators import routing, spatial
from campflow.sources.tables import keep_table


def distinct_zip_sites(clean: DataFrame) -> DataFrame:
    """Distinct ``customerzip, zip_x, zip_y`` of the clean reservations (clustering input)."""
    return clean.select("customerzip", "zip_x", "zip_y").distinct()


def distinct_facility_sites(clean: DataFrame) -> DataFrame:
    """Distinct ``facilityid, facil_x, facil_y``; a facility at two locations gives two rows."""
    return clean.select("facilityid", "facil_x", "facil_y").distinct()


def unique_trips(clean: DataFrame) -> DataFrame:
    """Distinct ZIP-facility pairs with ``trip_id_detail`` and the reservation count."""
    return (clean.groupBy("customerzip", "facilityid")
            .agg(F.count(F.lit(1)).alias("reservations"))
            .select(F.concat(F.coalesce("customerzip", F.lit("")), F.lit("_"),
                             F.coalesce("facilityid", F.lit(""))).alias("trip_id_detail"),
                    "customerzip", "facilityid", "reservations"))


def _label_text(c) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def attach_trip_clusters(trips: DataFrame, zip_labels: DataFrame, zip_centroids: DataFrame,
                         facility_labels: DataFrame, facility_centroids: DataFrame) -> DataFrame:
    """Left-join each trip to its ZIP label and centre and to every facility label row
    and centre; ``trip_id`` is '<zip label>_<facility label>', NULL written as ''."""
    zl = zip_labels.select("customerzip", F.col("k_clusters").alias("zip_k_clusters"))
    zc = zip_centroids.select(F.col("k_clusters").alias("zip_k_clusters"),
                              F.col("x").alias("zip_cent_x"), F.col("y").alias("zip_cent_y"))
    fl = facility_labels.select("facilityid", F.col("k_clusters").alias("facil_k_clusters"))
    fc = facility_centroids.select(F.col("k_clusters").alias("facil_k_clusters"),
                                   F.col("x").alias("facil_cent_x"), F.col("y").alias("facil_cent_y"))
    # Labels and centres have at most k rows per side: small lookups.
    out = (trips.select("trip_id_detail", "customerzip", "facilityid")
           .join(zl, "customerzip", "left").join(zc, "zip_k_clusters", "left")
           .join(fl, "facilityid", "left").join(fc, "facil_k_clusters", "left"))
    return out.select(
        "trip_id_detail", "customerzip", "facilityid",
        F.concat(_label_text("zip_k_clusters"), F.lit("_"), _label_text("facil_k_clusters")).alias("trip_id"),
        "zip_k_clusters", "zip_cent_x", "zip_cent_y", "facil_k_clusters", "facil_cent_x", "facil_cent_y")


def unique_cluster_pairs(trip_table: DataFrame) -> DataFrame:
    """Distinct cluster pairs with both centres and how many trip rows map to each."""
    return (trip_table.groupBy("trip_id", "zip_cent_x", "zip_cent_y", "facil_cent_x", "facil_cent_y")
            .agg(F.count(F.lit(1)).alias("trips")))


def snap_to_network(pairs: DataFrame, roads: DataFrame, radius_m: float = 100000.0) -> DataFrame:
    """``trip_id, origin, destination``: origin is the ``source`` of the road nearest the
    origin centre, destination the ``target`` of the road nearest the destination centre,
    within ``radius_m`` (ties to the lower road id); else NULL.

    Each distinct centre is snapped once, whatever the number of pairs using it.
    """
    centres = (pairs.select(F.col("zip_cent_x").alias("cx_"), F.col("zip_cent_y").alias("cy_"))
               .unionByName(pairs.select(F.col("facil_cent_x").alias("cx_"),
                                         F.col("facil_cent_y").alias("cy_")))
               .where(F.col("cx_").isNotNull() & F.col("cy_").isNotNull()).distinct())
    near = spatial.nearest_lines(centres, ["cx_", "cy_"], "cx_", "cy_",
                                 roads.select("id", "geom", "source", "target"), "id", "geom",
                                 ["source", "target"], radius_m)
    o = near.select(F.col("cx_").alias("zip_cent_x"), F.col("cy_").alias("zip_cent_y"),
                    F.col("source").alias("origin"))
    d = near.select(F.col("cx_").alias("facil_cent_x"), F.col("cy_").alias("facil_cent_y"),
                    F.col("target").alias("destination"))
    return (pairs.join(o, ["zip_cent_x", "zip_cent_y"], "left")
            .join(d, ["facil_cent_x", "facil_cent_y"], "left")
            .select("trip_id", F.col("origin").cast("bigint"), F.col("destination").cast("bigint")))


def route_every_trip(clean: DataFrame, roads: DataFrame, radius_m: float = 100000.0,
                     roads_per_tile: int = routing.ROADS_PER_TILE) -> DataFrame:
    """``customerzip, facilityid, agg_cost, edges``: each distinct trip on its own least path.

    A trip goes from the ``source`` of the road nearest its ZIP point to the ``target`` of the
    road nearest its facility, both within ``radius_m``; ``edges`` are the road ids in travel
    order.  A ZIP or facility at several points takes the quickest of them.  Trips without
    a path between different vertices give no row.  Each point is snapped once, and each pair
    of vertices is routed once, whatever the number of trips that share it.
    """
    def ends(x: str, y: str, vertex: str, name: str) -> DataFrame:
        near = spatial.nearest_lines(clean.select(x, y).distinct(), [x, y], x, y,
                                     roads.select("id", "geom", "source", "target"), "id", "geom", [vertex], radius_m)
        return near.select(x, y, F.col(vertex).cast("bigint").alias(name)).where(F.col(name).isNotNull())

    trips = keep_table(
        clean.select("customerzip", "facilityid", "zip_x", "zip_y", "facil_x", "facil_y").distinct()
        .join(ends("zip_x", "zip_y", "source", "origin"), ["zip_x", "zip_y"])
        .join(ends("facil_x", "facil_y", "target", "destination"), ["facil_x", "facil_y"])
        .select("customerzip", "facilityid", "origin", "destination").distinct(), "trip-ends")
    paths = routing.least_paths(roads, trips, roads_per_tile)
    return (trips.join(paths.select("origin", "destination", "hours", F.transform("steps", lambda s: s["edge"]).alias("edges")),
                       ["origin", "destination"])
            .groupBy("customerzip", "facilityid").agg(F.min(F.struct("hours", "edges")).alias("best"))
            .select("customerzip", "facilityid", F.col("best.hours").alias("agg_cost"), "best.edges"))
