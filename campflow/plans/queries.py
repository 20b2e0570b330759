"""Named jobs over a data folder holding ``reservations``, ``zip_points``,
``osm_lines`` and ``study_area`` (one Parquet file each).

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that
need upstream stages share one ``FlowRun`` per session and folder, so the clean
table, road network, cluster labels and routes are computed once and every job
of that run sees the same labels and routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campflow.operators import cleaning, clustering, flows, line_layer, roads, routes, routing, trips
from campflow.operators.numbering import number_rows
from campflow.plans.pipeline import FlowRun
from campflow.session import new_run_dir
from campflow.sources import pbf
from campflow.sources.tables import Inputs, keep_table, table_path

_RUNS: dict[tuple[int, str], FlowRun] = {}

ZIP_SWEEP = [150, 200, 250]
FACILITY_SWEEP = [80, 90, 100, 110]


def shared_run(spark: SparkSession, data_dir: str) -> FlowRun:
    """The run of this session over ``data_dir`` (created on first use)."""
    key = (id(spark), data_dir)
    if key not in _RUNS:
        _RUNS[key] = FlowRun(spark, data_dir)
    return _RUNS[key]


def reset_shared_runs() -> None:
    """Forget shared runs, so the next job starts a fresh run folder."""
    _RUNS.clear()


# --- reservations: typing, geocoding, data quality ---------------------------------------

def type_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.type_reservations(Inputs(spark, data_dir).reservations())


def reservation_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cast_failures(Inputs(spark, data_dir).reservations())


def zip_point_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.zip_point_keys(Inputs(spark, data_dir).zip_points())


def geocode_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return cleaning.geocode_origins(i.reservations(), i.zip_points())


def project_facility_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.project_facility_points(Inputs(spark, data_dir).reservations())


def zip_points_in_study_area(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return cleaning.zip_points_in_study_area(i.zip_points(), i.study_area())


def reservation_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.reservation_duplicates(Inputs(spark, data_dir).reservations())


def cleaning_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return cleaning.drop_reasons(i.reservations(), i.zip_points(), i.study_area())


def unmatched_zip_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return cleaning.unmatched_zip_forms(i.reservations(), i.zip_points())


def facility_location_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.facility_location_conflicts(Inputs(spark, data_dir).reservations())


def clean_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).clean()


# --- roads -----------------------------------------------------------------------------------

def recover_dropped_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovered reservations; the completed clean table is written with them."""
    run = shared_run(spark, data_dir)
    run.completed_clean()
    return run.recovered()


def read_osm_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line layer of the map extract held as a table of file blocks."""
    blocks = Inputs(spark, data_dir).osm_extract()
    return pbf.line_layer(pbf.decode_blocks(blocks, "nodes"), pbf.decode_blocks(blocks, "ways"))


def refresh_road_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line layer brought up to date from the extract, as written."""
    i = Inputs(spark, data_dir)
    return keep_table(line_layer.refresh_lines(i.osm_lines(), i.osm_extract()), "road-lines")


def decode_road_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.decode_road_lines(Inputs(spark, data_dir).osm_lines())


def filter_road_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.filter_road_classes(Inputs(spark, data_dir).osm_lines()).select("ogc_fid", "osm_id", "highway")


def roads_in_study_area(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    return roads.roads_touching_areas(run.decoded_roads(), run.inputs.study_area())


def road_travel_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.road_travel_cost(Inputs(spark, data_dir).osm_lines())


def road_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).road_key_violations()


def road_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).vertices()


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).components()


def build_road_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).network()


# --- clusters ---------------------------------------------------------------------------------

def distinct_zip_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.distinct_zip_sites(shared_run(spark, data_dir).clean())


def distinct_facility_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.distinct_facility_sites(shared_run(spark, data_dir).clean())


def cluster_zip_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).zip_labels()


def cluster_facility_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).facility_labels()


def zip_cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).zip_centroids()


def facility_cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).facility_centroids()


def facility_cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.cluster_means(shared_run(spark, data_dir).facility_labels(), "facil_x", "facil_y")


def cluster_sweep_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    sites = trips.distinct_zip_sites(shared_run(spark, data_dir).clean())
    return clustering.cluster_sweep(sites, "zip_x", "zip_y", ZIP_SWEEP)


def cluster_sweep_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    sites = trips.distinct_facility_sites(shared_run(spark, data_dir).clean())
    return clustering.cluster_sweep(sites, "facil_x", "facil_y", FACILITY_SWEEP)


def assign_zip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    keys = cleaning.zip_point_keys(run.inputs.zip_points())
    held = cleaning.zip_points_in_study_area(run.inputs.zip_points(), run.inputs.study_area())
    points = keys.join(held.select("zcta5ce10").distinct(), "zcta5ce10", "left_semi")
    labelled = clustering.nearest_centre(points.select("zip_key", "zip_x", "zip_y"), run.zip_centroids(),
                                         "zip_x", "zip_y")
    return labelled.select("zip_key", "k_clusters", "distance_m")


# --- trips and routing -------------------------------------------------------------------------

def unique_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).unique_trips()


def attach_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).trip_table()


def trip_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.key_violations(shared_run(spark, data_dir).trip_table(), ["trip_id_detail"])


def unique_cluster_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).cluster_pairs()


def snap_to_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).snapped()


def shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).paths()


def route_trip_batch(spark: SparkSession, data_dir: str, start: int = 20, end: int = 40) -> DataFrame:
    """One step of the bulk run: route the pairs numbered ``start <= n < end`` by trip_id."""
    run = shared_run(spark, data_dir)
    numbered = number_rows(run.snapped(), [F.col("trip_id")])
    batch = numbered.where((F.col("row_number") >= start) & (F.col("row_number") < end))
    steps = routing.shortest_paths(run.network(), batch.select("trip_id", "origin", "destination"))
    totals = steps.groupBy("trip_id").agg(F.max("agg_cost").alias("agg_cost"))
    return batch.select("trip_id", "row_number").join(totals, "trip_id")


def path_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    return routes.path_edges(run.paths(), run.network()).select("trip_id", "path_seq", "edge", "cost", "geom")


def cluster_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    s = run.snapped()
    return routing.travel_times(run.network(), s.select("origin"), s.select("destination"))


def unrouted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    s = run.snapped()
    routed = run.route_all().select("trip_id")
    missing = s.join(routed, "trip_id", "left_anti")
    reason = (F.when(F.col("origin").isNull(), "no_origin")
              .when(F.col("destination").isNull(), "no_destination")
              .when(F.col("origin") == F.col("destination"), "same_vertex")
              .otherwise("unreachable"))
    per_pair = run.unique_trips().select("customerzip", "facilityid", "reservations")
    per_trip = (run.trip_table().select("customerzip", "facilityid", "trip_id")
                .join(per_pair, ["customerzip", "facilityid"])
                .groupBy("trip_id").agg(F.sum("reservations").cast("bigint").alias("reservations")))
    return (missing.select("trip_id", reason.alias("reason"))
            .join(per_trip, "trip_id", "left")
            .select("trip_id", "reason", F.coalesce("reservations", F.lit(0)).cast("bigint").alias("reservations")))


def route_cluster_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).route_all()


def route_every_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).every_trip()


def merge_route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).route_lines().select("trip_id", "agg_cost", "geom")


def export_sorted_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each call exports to a new folder."""
    return routes.export_routes(shared_run(spark, data_dir).route_lines(), new_run_dir(spark, "routes-csv"))


def simplify_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).route_lines()


def driving_days(spark: SparkSession, data_dir: str) -> DataFrame:
    r = shared_run(spark, data_dir).route_all()
    return r.select("trip_id", "agg_cost", routes.driving_days("agg_cost").alias("num_days_driving"))


def split_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = shared_run(spark, data_dir).route_lines()
    with_days = lines.select("trip_id", "geom_simple", routes.driving_days("agg_cost").alias("num_days_driving"))
    return routes.split_by_day(with_days)


def route_segments_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).segments()


def build_trip_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).master()


# --- daily flows and reports -------------------------------------------------------------------

def daily_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).positions()


def facility_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).occupancy()


def road_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).road_volume()


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    lines = run.route_lines()
    with_days = lines.select("trip_id", "geom_simple", routes.driving_days("agg_cost").alias("num_days_driving"))
    pieces = routes.split_by_day(with_days)
    return flows.density_grid(run.road_volume(), pieces, run.clean())


def peak_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.peak_events(shared_run(spark, data_dir).clean())


def local_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.local_share(shared_run(spark, data_dir).master())


def seasonal_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.seasonal_shift(shared_run(spark, data_dir).master())


def route_day_positions_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).transit_by_state()


def resident_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).resident_movements()


def booking_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.booking_lead_times(shared_run(spark, data_dir).master())


def destination_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.destination_seasons(shared_run(spark, data_dir).occupancy())


def state_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.state_flow_matrix(shared_run(spark, data_dir).clean())


def top_trip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.top_trip_pairs(shared_run(spark, data_dir).clean())


def road_edge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    edges = routes.path_edges(run.paths(), run.network())
    return flows.road_edge_load(run.master(), edges)


def unrouted_reservations_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reservations per facility that the master table keeps and loses."""
    run = shared_run(spark, data_dir)
    return flows.unrouted_reservations_by_facility(run.clean(), run.trip_table(), run.route_all())


def approx_distinct_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.approx_distinct_origins(shared_run(spark, data_dir).clean())


def approx_party_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.approx_party_size_quantiles(shared_run(spark, data_dir).clean())


def profile_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of run counts; each figure is a distributed aggregate."""
    run = shared_run(spark, data_dir)
    dates = run.clean().agg(F.count(F.lit(1)).alias("n"), F.min("startdate").alias("lo"),
                            F.max("startdate").alias("hi")).first()
    row = (run.inputs.reservations().count(), dates["n"], dates["lo"], dates["hi"],
           run.unique_trips().count(), run.cluster_pairs().count(), run.route_all().count(),
           run.master().count())
    return spark.createDataFrame([row], "raw_rows bigint, clean_rows bigint, first_start date, "
                                        "last_start date, zip_facility_pairs bigint, cluster_pairs bigint, "
                                        "routed_pairs bigint, master_rows bigint")


def daily_flow_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end from the raw files, in a run of its own."""
    return FlowRun(spark, data_dir).daily_flow_frames()


def resume_route_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish the route table of the shared run, keeping rows already present."""
    return shared_run(spark, data_dir).resume_routes()


# --- streaming ---------------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    base = new_run_dir(spark, label)
    return f"{base}/table", f"{base}/checkpoint"
