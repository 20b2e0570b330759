"""A finished run extended by a later export equals one computation over both exports."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from campflow.operators import cleaning, clustering, flows, routes, routing, trips
from campflow.plans.extension import extend_master
from campflow.plans.pipeline import FlowRun


@pytest.fixture(scope="module")
def runs(spark, data_root, tmp_path_factory):
    source, first = os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("first"))
    raw = spark.read.parquet(f"{source}/reservations.parquet")
    early = F.col("startdate") < "2020-06-01"
    for table in ("zip_points", "osm_lines", "study_area"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{first}/{table}.parquet")
    raw.where(early).write.parquet(f"{first}/reservations.parquet")
    run = FlowRun(spark, first, zip_clusters=12, facility_clusters=8)
    old = run.master().collect()
    # Made up for the test: a facility of the first export, with routes to it, that later lies elsewhere.
    zips, areas = (spark.read.parquet(f"{source}/{t}.parquet") for t in ("zip_points", "study_area"))
    kept = cleaning.clean_rows(raw, zips, areas).select("historicalreservationid").distinct()
    times = raw.join(kept, "historicalreservationid").groupBy("facilityid").agg(
        F.least(F.sum(early.cast("int")), F.sum((~early).cast("int"))).alias("n"),
        F.min(F.struct("facilitylongitude", "facilitylatitude")).alias("place"))
    has_routes = F.col("facilityid").isin({r.facilityid for r in old})
    (moved, _, _), *others = times.orderBy(F.desc(has_routes), F.desc("n")).limit(4).collect()
    later = raw.where(~early)
    for i, column in enumerate(("facilitylongitude", "facilitylatitude")):
        places = F.array(*[F.lit(r.place[i]) for r in others])
        later = later.withColumn(column, F.when(F.col("facilityid") == moved, places[(F.crc32(F.col("customerzip").cast("binary")) % 3).cast("int")]).otherwise(F.col(column)))
    again = FlowRun(spark, source, run_dir=run.run_dir, resume=True)
    return run, again, raw.where(early), later, moved, old


def test_equal_to_one_computation_over_both_exports(spark, runs):
    run, again, early, later, moved, old = runs
    found = extend_master(again, later)
    keys = ["historicalreservationid", "trip_id", "num_days_driving", "facilityid", "customerzip", "startdate", "enddate", "numberofpeople"]
    clean = cleaning.clean_rows(early, run.inputs.zip_points(), run.inputs.study_area()).unionByName(
        cleaning.clean_rows(later, run.inputs.zip_points(), run.inputs.study_area())).withColumn("row_number", F.lit(0))
    tables = []
    for labels, centres, sites, x, y in (
            (run.zip_labels(), run.zip_centroids(), trips.distinct_zip_sites(clean), "zip_x", "zip_y"),
            (run.facility_labels(), run.facility_centroids(), trips.distinct_facility_sites(clean), "facil_x", "facil_y")):
        fresh = sites.join(labels, sites.columns, "left_anti")
        tables += [labels.unionByName(clustering.nearest_centre(fresh, centres, x, y).select(*labels.columns)), centres]
    table = trips.attach_trip_clusters(trips.unique_trips(clean), *tables).checkpoint()
    ends = trips.snap_to_network(trips.unique_cluster_pairs(table), run.network())
    whole = flows.build_master(clean, table, routes.route_table(routing.shortest_paths(run.network(), ends), run.network())).checkpoint()
    assert sorted(map(str, found.select(*keys).collect())) == sorted(map(str, whole.select(*keys).collect()))
    costs = {r.trip_id: r.agg_cost for r in whole.select("trip_id", "agg_cost").distinct().collect()}
    assert {r.trip_id: r.agg_cost for r in found.select("trip_id", "agg_cost").distinct().collect()} == pytest.approx(costs)

    # Old rows stay, and only bookings of the moved facility gain some.
    rows = found.collect()
    assert not Counter(old) - Counter(rows)
    first = {r.row_number for r in old}
    gained = [r for r in Counter(rows) - Counter(old) if r.row_number in first]
    assert gained and {r.facilityid for r in gained} == {moved}


def test_a_repeated_extension_adds_nothing(spark, runs):
    run, again, _, later, _, _ = runs
    once = extend_master(again, later).count()
    other = FlowRun(spark, again.inputs.folder, run_dir=run.run_dir, resume=True)
    assert extend_master(other, later).count() == once
    assert extend_master(other, later.limit(0), "none", ["later"]).count() == once
    with pytest.raises(ValueError, match="resume"):
        extend_master(run, later)
