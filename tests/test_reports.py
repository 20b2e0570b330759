"""Small hand-made tables with known answers for the reports, key checks and trip tables."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from campflow.operators import cleaning, flows, roads, routes, topology, trips
from campflow.sources.tables import register_view

LINE = "array<struct<x:double,y:double>>"


def day(text):
    return dt.date.fromisoformat(text)


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_lead_times_are_exact_ranks(spark):
    leads = {("2020-07-01", 1): [-1, 3, 10, 40], ("2020-08-09", 2): [5], ("2020-08-01", 1): list(range(1, 11)) + [7] * 10}
    made_up = [(day(start), dt.datetime.combine(day(start) - dt.timedelta(n), dt.time(23, 59)), days)
               for (start, days), all_ in leads.items() for n in all_]
    made_up += [(None, dt.datetime(2020, 7, 1), 1), (day("2020-07-01"), None, 1)]
    master = spark.createDataFrame(made_up, "startdate date, orderdate timestamp_ntz, num_days_driving int").repartition(3)
    assert rows(flows.booking_lead_times(master), "month", "num_days_driving", "reservations", "median_lead_days", "p90_lead_days") == {
        (day("2020-07-01"), 1, 4, 3, 40), (day("2020-08-01"), 2, 1, 5, 5), (day("2020-08-01"), 1, 20, 7, 8)}


def test_seasons_are_shares_of_the_busiest_month(spark):
    made_up = [("a", "2020-06-30", 150), ("a", "2020-06-01", 50), ("a", "2020-07-01", 100), ("a", "2021-06-01", 50), ("b", "2020-06-01", 0)]
    occupancy = spark.createDataFrame([(f, day(d), n) for f, d, n in made_up], "facilityid string, day date, people long")
    assert rows(flows.destination_seasons(occupancy), "facilityid", "month", "people_days", "share_of_peak") == {
        ("a", day("2020-06-01"), 200, 1.0), ("a", day("2020-07-01"), 100, 0.5), ("a", day("2021-06-01"), 50, 0.25),
        ("b", day("2020-06-01"), 0, None)}


def test_exported_files_are_in_order_of_trip_id(spark, scratch):
    ids = [f"{a}_{b}" for a in (10, 2, 1, "") for b in range(25)]
    lines = spark.createDataFrame([(i, 1.25, [(1e7, -0.0625), (2.5, 3.0), (2.5, 3.0)]) for i in ids], f"trip_id string, agg_cost double, geom {LINE}")
    found = routes.export_routes(lines.repartition(5), f"{scratch}/routes").collect()
    assert {r.trip_id: r.position for r in found} == {t: n for n, t in enumerate(sorted(ids), 1)}
    written = []
    for name in sorted(glob.glob(f"{scratch}/routes/part-*.csv")):
        with open(name) as file:
            head, *body = file.read().splitlines()
            assert head == "position,trip_id,agg_cost,line_wkt"
            written += body
    assert [line.split(",")[1] for line in written] == sorted(ids)
    x, y = found[0].line_wkt[len("LINESTRING("):].split(",")[0].split(" ")
    assert float(x) == 1e7 and abs(float(y) + 0.0625) < 0.001 and "E" not in x and found[0].line_wkt.count(",") == 2


def test_local_share_and_season_bands(spark):
    made_up = [("a", "2020-07-06", 1, 3, 600_000.0), ("a", "2020-07-13", 2, 1, 600_000.0), ("a", "2020-07-07", 1, 0, 600_000.0), ("b", "2020-08-01", 4, 2, -1.0)]
    master = spark.createDataFrame([(f, day(d), n, p, y) for f, d, n, p, y in made_up],
                                   "facilityid string, startdate date, num_days_driving int, numberofpeople int, facil_y double")
    assert rows(flows.local_share(master), "facilityid", "weekday", "reservations", "local", "local_share") == {
        ("a", 1, 2, 1, 0.5), ("a", 2, 1, 1, 1.0), ("b", 6, 1, 0, 0.0)}
    assert rows(flows.seasonal_shift(master), "month", "band", "reservations", "people") == {
        (day("2020-07-01"), 1, 3, 4), (day("2020-08-01"), -1, 1, 2)}


def test_volume_and_density_add_up(spark):
    d = day("2020-07-01")
    positions = spark.createDataFrame([(d, "t", "transit", 1, 2), (d, "t", "transit", 1, 3), (d, "t", "transit", 2, 4), (d, "t", "origin", None, 9)],
                                      "day date, trip_id string, position string, segment int, people int")
    wkt = spark.createDataFrame([("t", ["first", "second"])], "trip_id string, travel_segments array<string>")
    volume = flows.road_volume(positions, wkt)
    assert rows(volume, "segment", "people", "reservations", "segment_wkt") == {(1, 5, 2, "first"), (2, 4, 1, "second")}
    pieces = spark.createDataFrame([("t", 1, [(5.0, 5.0), (15.0, 5.0)]), ("t", 2, [(15.0, 5.0)])], f"trip_id string, segment int, geom {LINE}")
    clean = spark.createDataFrame([(15.0, 5.0, 7, d, None)], "facil_x double, facil_y double, numberofpeople int, startdate date, enddate date")
    assert rows(flows.density_grid(volume, pieces, clean, 10.0), "day", "cell_x", "cell_y", "people") == {(d, 0, 0, 5), (d, 1, 0, 5 + 4 + 7)}


def test_approximate_figures_are_exact_on_few_rows(spark):
    clean = spark.createDataFrame([("a", str(i % 4), i) for i in range(1, 11)] + [("b", "1", None)], "facilityid string, customerzip string, numberofpeople int")
    assert rows(flows.approx_distinct_origins(clean), "facilityid", "distinct_zips", "reservations") == {("a", 4.0, 10), ("b", 1.0, 1)}
    assert rows(flows.approx_party_size_quantiles(clean), "facilityid", "p50", "p90", "reservations") == {("a", 5, 9, 10), ("b", 1, 1, 1)}


def test_key_violations_and_components(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "id int, name string")
    assert rows(roads.key_violations(table, ["id"]), "id", "copies") == {(1, 2), (None, 1)}
    assert rows(roads.key_violations(table, ["id", "name"]), "id", "name", "copies") == {(1, "a", 2), (None, "c", 1)}
    vertices = spark.createDataFrame([(i,) for i in range(1, 8)], "vertex_id long")
    edges = spark.createDataFrame([(5, 4), (4, 2), (7, 6), (1, 1)], "src long, dst long")
    assert rows(topology.connected_components(vertices, edges), "vertex_id", "component") == {
        (1, 1), (2, 2), (3, 3), (4, 2), (5, 2), (6, 6), (7, 6)}


def test_trip_ids_and_cluster_pairs(spark):
    pairs = spark.createDataFrame([("z_f", "z", "f"), ("y_f", "y", "f"), ("z_g", "z", "g")], "trip_id_detail string, customerzip string, facilityid string")
    zips = spark.createDataFrame([("z", 7)], "customerzip string, k_clusters int")
    sites = spark.createDataFrame([("f", 1), ("f", 2)], "facilityid string, k_clusters int")
    centres = spark.createDataFrame([(7, 70.0, 71.0), (1, 10.0, 11.0), (2, 20.0, 21.0)], "k_clusters int, x double, y double")
    table = trips.attach_trip_clusters(pairs, zips, centres, sites, centres)
    assert rows(table, "trip_id_detail", "trip_id", "zip_cent_x", "facil_cent_y") == {
        ("z_f", "7_1", 70.0, 11.0), ("z_f", "7_2", 70.0, 21.0), ("y_f", "_1", None, 11.0), ("y_f", "_2", None, 21.0), ("z_g", "7_", 70.0, None)}
    again = table.unionByName(table.where("trip_id = '7_1'"))
    assert rows(trips.unique_cluster_pairs(again).where("trips > 1 or trip_id = '7_2'"), "trip_id", "trips") == {("7_1", 2), ("7_2", 1)}


def test_a_view_is_recomputed_on_read(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/numbers")
    view = register_view(spark.read.parquet(f"{scratch}/numbers").agg(F.count("*").alias("n")), "made_up_view")
    assert view.first().n == spark.table("made_up_view").first().n == 3


def test_copies_of_a_booking_are_compared_without_moving_whole_rows(spark):
    made_up = [("a", "x", "y"), ("a", "x", "y"), ("b", "x", ""), ("b", "", "x"), ("c", "x", "y"), (None, None, "y"), (None, "", "y"), ("d", None, None), ("d", None, None)]
    raw = spark.createDataFrame(made_up, "historicalreservationid string, park string, agency string").repartition(4)
    found = cleaning.reservation_duplicates(raw)
    assert rows(found, "historicalreservationid", "copies", "identical") == {("a", 2, True), ("b", 2, False), (None, 2, False), ("d", 2, True)}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Expand" not in plan and "count(distinct" not in plan
