"""The composed jobs, from raw files to the daily map tables.

A ``FlowRun`` owns one run folder under the cluster's shared checkpoint folder.
Each stage is computed once, written there as Parquet and read back, so later
stages start from materialised data (short lineage, no recomputation after a
lost executor), and every query of the same run sees the same labels and routes.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campflow.operators import cleaning, clustering, flows, roads, routes, routing, topology, trips
from campflow.operators.numbering import number_rows
from campflow.session import new_run_dir
from campflow.sources.tables import Inputs, append_routes, is_complete, register_view, write_table

log = logging.getLogger(__name__)

ZIP_CLUSTERS = 300
FACILITY_CLUSTERS = 110
CLUSTER_SEED = 1234
# Pairs per routing batch.  Each batch is one distributed job and is appended to
# the route table when done, so a stopped run loses at most one batch.  Batches
# follow trip_id order, which groups pairs of one origin cluster together; large
# batches keep every origin's search in one batch.
ROUTE_BATCH_ROWS = 25000

ROUTE_SCHEMA = "trip_id string, agg_cost double, geom array<array<struct<x:double,y:double>>>"


class FlowRun:
    """One end-to-end run over a folder holding the four raw input tables.

    With ``resume`` the run goes on in the ``run_dir`` of a stopped one, also from another
    session: stages that were written to their end are opened, the others built anew,
    and only trips without a route are routed.
    """

    def __init__(self, spark: SparkSession, data_dir: str, run_dir: str | None = None,
                 zip_clusters: int = ZIP_CLUSTERS, facility_clusters: int = FACILITY_CLUSTERS,
                 seed: int = CLUSTER_SEED, route_batch_rows: int = ROUTE_BATCH_ROWS,
                 resume: bool = False, export: str = "parquet"):
        if resume and not run_dir:
            raise ValueError("a resumed run needs the run_dir of the stopped one")
        self.spark = spark
        self.inputs = Inputs(spark, data_dir, export)
        self.resume = resume
        self.run_dir = run_dir or new_run_dir(spark)
        self.zip_clusters = zip_clusters
        self.facility_clusters = facility_clusters
        self.seed = seed
        self.route_batch_rows = route_batch_rows
        self._done: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    def stage(self, name: str, build, mode: str = "errorifexists") -> DataFrame:
        """A table of the run: built by ``build()`` and written on first use, or opened if a resumed run has it."""
        if name not in self._done:
            if self.resume and is_complete(self.spark, self.path(name)):
                self._done[name] = self.spark.read.parquet(self.path(name))
            else:
                self._done[name] = write_table(build(), self.path(name), "overwrite" if self.resume else mode)
        return self._done[name]

    # --- reservations ------------------------------------------------------------
    def clean(self) -> DataFrame:
        """The clean reservation table (a new table: fails if one exists)."""
        return self.stage("clean_reservations", lambda: cleaning.clean_reservations(
            self.inputs.reservations(), self.inputs.zip_points(), self.inputs.study_area()))

    def recovered(self) -> DataFrame:
        """Reservations that cleaning dropped and that could be mended."""
        return self.stage("recovered_reservations", lambda: cleaning.recover_dropped(
            self.inputs.reservations(), self.inputs.zip_points(), self.inputs.study_area()))

    def completed_clean(self) -> DataFrame:
        """Clean and recovered reservations together, numbered anew."""
        return self.stage("completed_reservations", lambda: number_rows(
            self.clean().drop("row_number").unionByName(self.recovered().drop("mended"))))

    # --- roads ---------------------------------------------------------------------
    def decoded_roads(self) -> DataFrame:
        """Road-class lines decoded from EWKB and projected to metres."""
        return self.stage("roads_decoded", lambda: roads.decode_road_lines(
            roads.filter_road_classes(self.inputs.osm_lines())), "overwrite")

    def _selected_roads(self) -> DataFrame:
        return self.stage("roads_selected", lambda: roads.add_travel_cost(
            roads.select_roads(self.decoded_roads(), self.inputs.study_area())), "overwrite")

    def road_key_violations(self) -> DataFrame:
        return self.stage("road_key_violations",
                           lambda: roads.key_violations(self._selected_roads(), ["id"]), "overwrite")

    def _vertex_assignment(self):
        if "_vertices" not in self._done:
            tables = self.path("road_end_vertices"), self.path("vertex_points")
            if not (self.resume and all(is_complete(self.spark, t) for t in tables)):
                for table, path in zip(topology.assign_vertices(self._selected_roads()), tables, strict=True):
                    write_table(table, path, "overwrite")
            self._done["_assigned"], self._done["_vertices"] = map(self.spark.read.parquet, tables)
        return self._done["_assigned"], self._done["_vertices"]

    def network(self) -> DataFrame:
        """The routable road table (replaces an old one)."""
        def build():
            bad = self.road_key_violations().count()
            if bad:
                log.warning("road table key: %d NULL or repeated ids", bad)
            assigned, _ = self._vertex_assignment()
            net = topology.add_source_target(self._selected_roads(), assigned)
            return net.select("id", "geom", "osm_id", "name", "highway", "other_tags",
                              "estimated_speed", "travel_cost", F.col("source").cast("bigint"),
                              F.col("target").cast("bigint"))
        return self.stage("roads", build, "overwrite")

    def vertices(self) -> DataFrame:
        assigned, vertices = self._vertex_assignment()
        return self.stage("road_vertices", lambda: topology.vertex_table(assigned, vertices), "overwrite")

    def components(self) -> DataFrame:
        def build():
            net = self.network()
            v = self.vertices()
            comp = topology.connected_components(
                v, net.select(F.col("source").alias("src"), F.col("target").alias("dst")))
            sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("vertices"))
            road_counts = (net.join(comp.select(F.col("vertex_id").alias("source"), "component"), "source")
                           .groupBy("component").agg(F.count(F.lit(1)).alias("roads")))
            return (comp.join(sizes, "component").join(road_counts, "component", "left")
                    .select("vertex_id", "component", "vertices",
                            F.coalesce("roads", F.lit(0)).cast("bigint").alias("roads")))
        return self.stage("network_components", build, "overwrite")

    # --- clusters --------------------------------------------------------------------
    def zip_labels(self) -> DataFrame:
        return self.stage("zip_clusters", lambda: clustering.cluster_sites(
            trips.distinct_zip_sites(self.clean()), ["customerzip"], "zip_x", "zip_y",
            self.zip_clusters, self.seed), "overwrite")

    def facility_labels(self) -> DataFrame:
        return self.stage("facility_clusters", lambda: clustering.cluster_sites(
            trips.distinct_facility_sites(self.clean()), ["facilityid"], "facil_x", "facil_y",
            self.facility_clusters, self.seed), "overwrite")

    def zip_centroids(self) -> DataFrame:
        """Published as a view, recomputed on read from the label table."""
        return register_view(clustering.cluster_centroids(self.zip_labels(), "zip_x", "zip_y"),
                             "zip_cluster_centroids")

    def facility_centroids(self) -> DataFrame:
        return register_view(clustering.cluster_centroids(self.facility_labels(), "facil_x", "facil_y"),
                             "facility_cluster_centroids")

    # --- trips -------------------------------------------------------------------------
    def unique_trips(self) -> DataFrame:
        return trips.unique_trips(self.clean())

    def trip_table(self) -> DataFrame:
        def build():
            return trips.attach_trip_clusters(self.unique_trips(), self.zip_labels(), self.zip_centroids(),
                                              self.facility_labels(), self.facility_centroids())
        t = self.stage("trip_table", build)
        if "trip_key_violations" not in self._done:
            bad = self.stage("trip_key_violations",
                              lambda: roads.key_violations(t, ["trip_id_detail"]), "overwrite")
            n = bad.count()
            if n:
                log.warning("trip table key: %d NULL or repeated trip_id_detail values", n)
        return t

    def cluster_pairs(self) -> DataFrame:
        return trips.unique_cluster_pairs(self.trip_table())

    def snapped(self) -> DataFrame:
        return self.stage("route_ends", lambda: trips.snap_to_network(self.cluster_pairs(), self.network()))

    # --- routing -----------------------------------------------------------------------
    def every_trip(self) -> DataFrame:
        """Route table of the single trips, without clustering."""
        return self.stage("trip_routes", lambda: trips.route_every_trip(self.clean(), self.network()), "overwrite")

    def route_all(self) -> DataFrame:
        """Route every snapped pair, appending batch by batch; a rerun adds no trip twice."""
        if "routes" in self._done:
            return self._done["routes"]
        net = self.network()
        numbered = write_table(number_rows(self.snapped(), [F.col("trip_id")]),
                               self.path("route_ends_numbered"), "overwrite")
        n = numbered.count()
        batches = max(1, math.ceil(n / self.route_batch_rows))
        for b in range(batches):
            lo, hi = b * self.route_batch_rows + 1, (b + 1) * self.route_batch_rows + 1
            self.route_batch(numbered, lo, hi, net)
        self._done["routes"] = self._read_or_empty("routes", ROUTE_SCHEMA)
        self._done["paths"] = self._read_or_empty("route_paths", routing.PATH_SCHEMA)
        return self._done["routes"]

    def _read_or_empty(self, name: str, schema) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        return write_table(self.spark.createDataFrame([], schema), self.path(name))

    def resume_routes(self) -> DataFrame:
        """Finish a stopped bulk run: keep one row per trip already in the route
        table (copies appended twice are dropped) and route only the missing pairs.

        The cleaned rows are written beside the table before they replace it, so a stop
        while they do loses nothing: the next resume takes them from there."""
        path, spare = self.path("routes"), self.path("routes_once")
        if is_complete(self.spark, spare) and not is_complete(self.spark, path):
            write_table(self.spark.read.schema(ROUTE_SCHEMA).parquet(spare), path, "overwrite")
        existing = self._read_or_empty("routes", ROUTE_SCHEMA)
        if existing.groupBy("trip_id").count().where("count > 1").limit(1).count():
            write_table(write_table(existing.dropDuplicates(["trip_id"]), spare, "overwrite"), path, "overwrite")
        self._done.pop("routes", None)
        self._done.pop("paths", None)
        return self.route_all()

    def route_batch(self, numbered: DataFrame, lo: int, hi: int, net: DataFrame) -> int:
        """Route rows ``lo <= row_number < hi`` that are not in the route table yet."""
        batch = numbered.where((F.col("row_number") >= lo) & (F.col("row_number") < hi))
        try:
            have = self.spark.read.schema(ROUTE_SCHEMA).parquet(self.path("routes")).select("trip_id")
            batch = batch.join(have, "trip_id", "left_anti")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        steps = routing.shortest_paths(net, batch.select("trip_id", "origin", "destination"))
        steps = steps.checkpoint(eager=True)
        # Path steps first, then the route rows built from them.
        append_routes(steps, self.path("route_paths"), key="trip_id")
        return append_routes(routes.route_table(steps, net), self.path("routes"))

    def paths(self) -> DataFrame:
        self.route_all()
        return self._done["paths"]

    def route_lines(self) -> DataFrame:
        def build():
            merged = routes.merge_route_lines(self.paths(), self.network(), self.route_all())
            return routes.simplify_routes(merged)
        return self.stage("route_lines", build)

    def segments(self) -> DataFrame:
        return self.stage("route_segments", lambda: routes.route_segments_wkt(self.route_lines()))

    def master(self) -> DataFrame:
        return self.stage("master", lambda: flows.build_master(self.clean(), self.trip_table(),
                                                                 self.segments()))

    def positions(self) -> DataFrame:
        return flows.daily_positions(self.master())

    def _day_pieces(self) -> DataFrame:
        with_days = self.route_lines().select("trip_id", "geom_simple", routes.driving_days("agg_cost").alias("num_days_driving"))
        return routes.split_by_day(with_days)

    def transit_by_state(self) -> DataFrame:
        """People in transit per day by the state that their day's segment ends in."""
        return self.stage("transit_by_state", lambda: flows.transit_by_state(
            self.positions(), self._day_pieces(), self.inputs.state_areas()))

    def resident_movements(self) -> DataFrame:
        """Where each state's residents are, day by day."""
        return self.stage("resident_movements", lambda: flows.resident_movements(
            self.master(), self._day_pieces(), self.inputs.state_areas()))

    def occupancy(self) -> DataFrame:
        return self.stage("facility_occupancy", lambda: flows.facility_occupancy(self.clean()))

    def road_volume(self) -> DataFrame:
        return self.stage("road_volume", lambda: flows.road_volume(self.positions(), self.segments()))

    def daily_flow_frames(self) -> DataFrame:
        """Union of people per facility-day and per route-segment-day."""
        fac = self.occupancy().select("day", F.lit("facility").alias("kind"),
                                      F.col("facilityid").alias("place"),
                                      F.lit(None).cast("int").alias("segment"), "people")
        seg = self.road_volume().select("day", F.lit("segment").alias("kind"),
                                        F.col("trip_id").alias("place"), "segment", "people")
        return fac.unionByName(seg)
