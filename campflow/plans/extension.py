"""Add a later reservation export to a finished run.

The first run's tables stay as they are.  Each table that grows gets a part of its own
beside the old one, written once and to its end, so a stopped extension goes on where it
stopped and a repeated one adds nothing twice.  Only what the later rows change is worked
out: labels of new sites, trips and routes that the run lacks, and their master rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campflow.operators import cleaning, clustering, flows, routes, routing, trips
from campflow.plans.pipeline import FlowRun


def _label_new_sites(sites: DataFrame, labels: DataFrame, centres: DataFrame, x: str, y: str) -> DataFrame:
    """Sites without a label, each with that of the nearest centre (ties to the lower label)."""
    fresh = sites.join(labels, sites.columns, "left_anti")
    return clustering.nearest_centre(fresh, centres, x, y).select(*labels.columns)


def _centres(trip_table: DataFrame, side: str) -> DataFrame:
    """The cluster centres that the first run routed between, at most one row per cluster."""
    return trip_table.select(F.col(f"{side}_k_clusters").alias("k_clusters"), F.col(f"{side}_cent_x").alias("x"),
                             F.col(f"{side}_cent_y").alias("y")).where("k_clusters is not null").distinct()


def extend_master(run: FlowRun, later: DataFrame, name: str = "later", after: Sequence[str] = ()) -> DataFrame:
    """The master table of a finished run and the raw reservations ``later``.

    ``run`` is opened with ``resume``, also from another session.  Old labels, centres and
    routes stay.  New sites get the label of the nearest centre, and only cluster pairs
    that the run did not have are routed.  A reservation of the first run gains rows only
    where its facility has a new location.  ``name`` names the extension; ``after`` lists
    earlier extensions of the same run.
    """
    if not run.resume:
        raise ValueError("open the finished run with resume=True")

    def before(table: str) -> DataFrame:
        return run.spark.read.parquet(run.path(table), *[run.path(f"{n}_{table}") for n in after])

    def add(table: str, rows) -> DataFrame:
        return run.stage(f"{name}_{table}", rows)

    old_clean, old_trips = before("clean_reservations"), before("trip_table")
    last = old_clean.agg(F.max("row_number")).first()[0] or 0
    clean = add("clean_reservations", lambda: cleaning.clean_reservations(
        later, run.inputs.zip_points(), run.inputs.study_area()).withColumn("row_number", F.col("row_number") + last))

    zip_centres, facility_centres = _centres(old_trips, "zip"), _centres(old_trips, "facil")
    new_zips = add("zip_clusters", lambda: _label_new_sites(
        trips.distinct_zip_sites(clean), before("zip_clusters"), zip_centres, "zip_x", "zip_y"))
    new_facilities = add("facility_clusters", lambda: _label_new_sites(
        trips.distinct_facility_sites(clean), before("facility_clusters"), facility_centres, "facil_x", "facil_y"))

    def missing_trips() -> DataFrame:
        key = ["trip_id_detail", "customerzip", "facilityid"]
        pairs = trips.unique_trips(clean).select(*key).join(old_trips, ["customerzip", "facilityid"], "left_anti")
        known = old_trips.select(*key).distinct()
        moved = (known.join(new_zips.select("customerzip"), "customerzip", "left_semi")
                 .unionByName(known.join(new_facilities.select("facilityid"), "facilityid", "left_semi")).distinct())
        table = trips.attach_trip_clusters(
            pairs.select(*key).unionByName(moved.select(*key)), before("zip_clusters").unionByName(new_zips), zip_centres,
            before("facility_clusters").unionByName(new_facilities), facility_centres)
        # A known pair keeps the rows that it has; equal rows count each.
        kept = [c for c in table.columns if "_cent_" not in c]
        added = table.select(*kept).exceptAll(old_trips.select(*kept))
        for side, centres in (("zip", zip_centres), ("facil", facility_centres)):
            added = added.join(centres.toDF(f"{side}_k_clusters", f"{side}_cent_x", f"{side}_cent_y"), f"{side}_k_clusters", "left")
        return added.select(*table.columns)

    new_trips = add("trip_table", missing_trips)
    ends = add("route_ends", lambda: trips.snap_to_network(
        trips.unique_cluster_pairs(new_trips).join(old_trips, "trip_id", "left_anti"), run.network()))
    paths = add("route_paths", lambda: routing.shortest_paths(run.network(), ends))
    new_routes = add("routes", lambda: routes.route_table(paths, run.network()))

    all_routes = before("routes").select("trip_id", "agg_cost").unionByName(new_routes.select("trip_id", "agg_cost"))
    master = add("master", lambda: flows.build_master(clean, old_trips.unionByName(new_trips), all_routes)
                 .unionByName(flows.build_master(old_clean, new_trips, all_routes)))
    return before("master").unionByName(master)
