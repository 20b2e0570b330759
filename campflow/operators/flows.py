"""The master reservation table and the daily flow analyses built on it.

Expansion by day uses ``explode(sequence(...))`` and every per-day count is an
aggregation with map-side combine, so a facility holding a large share of the
bookings on one day is summed inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campflow.functions import geometry as G
from campflow.operators import routes as R
from campflow.operators import spatial
from campflow.sources.tables import keep_table

MASTER_COLUMNS = ["row_number", "historicalreservationid", "trip_id", "agg_cost", "num_days_driving",
                  "parentlocation", "park", "sitetype", "usetype", "inventorytype", "facilityid",
                  "facilitystate", "customerzip", "customerstate", "startdate", "enddate", "orderdate",
                  "numberofpeople", "facil_x", "facil_y", "zip_x", "zip_y"]


def filled_end(start: Column | str = "startdate", end: Column | str = "enddate") -> Column:
    """A missing end date is the day after the start."""
    return F.coalesce(G._col(end), F.date_add(G._col(start), 1))


def party_size(n: Column | str = "numberofpeople") -> Column:
    """A missing party size counts as one person (0 stays 0)."""
    return F.coalesce(G._col(n), F.lit(1))


def stay_days(start: Column | str = "startdate", end: Column | str = "enddate") -> Column:
    """Days present at the facility: start to greatest(start, end - 1)."""
    s = G._col(start)
    last = F.greatest(s, F.date_sub(filled_end(start, end), 1))
    return F.sequence(s, last, F.expr("INTERVAL 1 DAY"))


def build_master(clean: DataFrame, trip_table: DataFrame, routes: DataFrame) -> DataFrame:
    """Clean reservations with their routed trip, driving days and defaults filled.

    Reservations without a routed trip are dropped; a reservation matching two
    trip rows (a facility at two locations) appears twice.
    """
    trips = trip_table.select("customerzip", "facilityid", "trip_id")
    r = routes.select("trip_id", "agg_cost")
    joined = clean.join(trips, ["customerzip", "facilityid"]).join(r, "trip_id")
    return joined.select(
        "row_number", "historicalreservationid", "trip_id", "agg_cost",
        R.driving_days("agg_cost").alias("num_days_driving"),
        "parentlocation", "park", "sitetype", "usetype", "inventorytype", "facilityid", "facilitystate",
        "customerzip", "customerstate", "startdate", filled_end().alias("enddate"), "orderdate",
        party_size().alias("numberofpeople"), "facil_x", "facil_y", "zip_x", "zip_y")


def daily_positions(master: DataFrame, *keep: str) -> DataFrame:
    """Per routed reservation and day: 'origin', 'transit' (with segment) or 'destination'.

    ``keep`` names further columns of ``master`` to pass on.
    """
    n = F.col("num_days_driving")
    s = F.col("startdate")
    pos = F.concat(
        F.array(F.struct(F.date_sub(s, n + 1).alias("day"), F.lit("origin").alias("position"),
                         F.lit(None).cast("int").alias("segment"))),
        F.transform(F.sequence(F.lit(1), n), lambda i: F.struct(
            F.date_add(F.date_sub(s, n + 1), i).alias("day"), F.lit("transit").alias("position"),
            i.cast("int").alias("segment"))),
        F.transform(stay_days("startdate", "enddate"), lambda d: F.struct(
            d.alias("day"), F.lit("destination").alias("position"), F.lit(None).cast("int").alias("segment"))))
    return (master.select("row_number", "trip_id", "facilityid", "customerzip", *keep,
                          F.col("numberofpeople").alias("people"), F.explode(pos).alias("p"))
            .select("row_number", "trip_id", "facilityid", "customerzip", "p.day", "p.position",
                    "p.segment", "people", *keep))


def _states_at(points: DataFrame, keys: list[str], states: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """``keys, state`` of the points inside a state; on a shared border the lower code counts."""
    held = spatial.points_in_areas(points, keys, x, y, spatial.area_edges(states, "geom", "state"))
    return held.groupBy(*keys).agg(F.min("area_id").alias("state"))


def _piece_states(pieces: DataFrame, states: DataFrame) -> DataFrame:
    """``trip_id, segment, state``: where each day's piece of a route ends."""
    last = F.element_at("geom", -1)
    ends = pieces.select("trip_id", "segment", last["x"].alias("x"), last["y"].alias("y"))
    return _states_at(ends, ["trip_id", "segment"], states)


def resident_movements(master: DataFrame, pieces: DataFrame, states: DataFrame) -> DataFrame:
    """``home_state, day, position, state, people, reservations``: where each state's residents are, day by day.

    The home state holds the ZIP point.  Before leaving, people are in it; on the road, in the
    state where the day's piece of the route ends; then in the facility's.  Outside every state it is NULL.
    """
    def lookup(x: str, y: str, name: str) -> DataFrame:
        return keep_table(_states_at(master.select(x, y).distinct(), [x, y], states, x, y).withColumnRenamed("state", name), name)

    placed = (master.join(lookup("zip_x", "zip_y", "home_state"), ["zip_x", "zip_y"], "left")
              .join(lookup("facil_x", "facil_y", "facility_state"), ["facil_x", "facil_y"], "left"))
    route = F.when(F.col("position") == "transit", F.col("trip_id")).alias("trip_id")
    # Summed before the join, so that no busy route sends all of its rows to one task.
    summed = (daily_positions(placed, "home_state", "facility_state")
              .groupBy("home_state", "facility_state", "day", "position", route, "segment")
              .agg(F.sum("people").alias("people"), F.count("*").alias("reservations")))
    state = (F.when(F.col("position") == "origin", F.col("home_state"))
             .when(F.col("position") == "destination", F.col("facility_state")).otherwise(F.col("state")))
    return (summed.join(_piece_states(pieces, states), ["trip_id", "segment"], "left")
            .groupBy("home_state", "day", "position", state.alias("state"))
            .agg(F.sum("people").cast("bigint").alias("people"), F.sum("reservations").alias("reservations")))


def transit_by_state(positions: DataFrame, pieces: DataFrame, states: DataFrame) -> DataFrame:
    """``day, state, people, reservations`` of all transit rows.

    A row counts in the state that holds the last point of its day's piece; on a
    shared border the lower code counts, and outside every state it is NULL.
    """
    # Summed per piece first, so that no busy route sends all of its rows to one task.
    per_piece = (positions.where("position = 'transit'").groupBy("day", "trip_id", "segment")
                 .agg(F.sum("people").alias("people"), F.count("*").alias("reservations")))
    return (per_piece.join(_piece_states(pieces, states), ["trip_id", "segment"], "left").groupBy("day", "state")
            .agg(F.sum("people").cast("bigint").alias("people"), F.sum("reservations").alias("reservations")))


def facility_occupancy(clean: DataFrame) -> DataFrame:
    """People and reservations per day and facility from the clean reservations."""
    return (clean.select("facilityid", party_size().alias("people"),
                         F.explode(stay_days()).alias("day"))
            .groupBy("day", "facilityid")
            .agg(F.sum("people").cast("bigint").alias("people"), F.count(F.lit(1)).alias("reservations")))


def road_volume(positions: DataFrame, segments_wkt: DataFrame) -> DataFrame:
    """People and reservations per day on each route day segment, with its WKT."""
    vol = (positions.where(F.col("position") == "transit")
           .groupBy("day", "trip_id", "segment")
           .agg(F.sum("people").cast("bigint").alias("people"), F.count(F.lit(1)).alias("reservations")))
    wkt = segments_wkt.select("trip_id", F.posexplode("travel_segments").alias("pos", "segment_wkt")).select(
        "trip_id", (F.col("pos") + 1).cast("int").alias("segment"), "segment_wkt")
    return vol.join(wkt, ["trip_id", "segment"], "left").select(
        "day", "trip_id", "segment", "people", "reservations", "segment_wkt")


def density_grid(volume: DataFrame, pieces: DataFrame, clean: DataFrame,
                 cell_m: float = 25000.0) -> DataFrame:
    """People per day and map cell: each segment's people in every cell its line
    passes through or touches, each present party in its facility's cell."""
    cells = (spatial.explode_segments_to_cells(pieces, "geom", ["trip_id", "segment"], cell_m)
             .select("trip_id", "segment", "cx", "cy").distinct())
    # Single-point pieces (zero-length routes) still mark their own cell.
    points = pieces.where(F.size("geom") == 1).select(
        "trip_id", "segment", F.floor(F.col("geom")[0]["x"] / cell_m).alias("cx"),
        F.floor(F.col("geom")[0]["y"] / cell_m).alias("cy"))
    cells = cells.unionByName(points).distinct()
    on_roads = (volume.select("day", "trip_id", "segment", "people")
                .join(cells, ["trip_id", "segment"]).select("day", "cx", "cy", "people"))
    at_sites = (clean.select(F.floor(F.col("facil_x") / cell_m).alias("cx"),
                             F.floor(F.col("facil_y") / cell_m).alias("cy"),
                             party_size().alias("people"), F.explode(stay_days()).alias("day"))
                .groupBy("day", "cx", "cy").agg(F.sum("people").alias("people")))
    return (on_roads.unionByName(at_sites).groupBy("day", "cx", "cy")
            .agg(F.sum("people").cast("bigint").alias("people"))
            .where(F.col("people") > 0)
            .select("day", F.col("cx").cast("bigint").alias("cell_x"),
                    F.col("cy").cast("bigint").alias("cell_y"), "people"))


def _clean_state(c: str) -> Column:
    return F.nullif(F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", "")), F.lit(""))


def peak_events(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest (facility, arrival day) events and their distinct origin states."""
    events = (clean.groupBy("facilityid", F.col("startdate").alias("day"))
              .agg(F.sum(party_size()).cast("bigint").alias("people"),
                   F.count(F.lit(1)).alias("reservations"),
                   F.count_distinct(_clean_state("customerstate")).alias("origin_states")))
    order = [F.col("people").desc(), F.col("reservations").desc(), F.col("facilityid").asc(),
             F.col("day").asc()]
    top = events.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "facilityid", "day", "people", "reservations", "origin_states")


def local_share(master: DataFrame) -> DataFrame:
    """Share of routed reservations needing one driving day, by facility and arrival weekday."""
    return (master.groupBy("facilityid", (F.weekday("startdate") + 1).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("reservations"),
                 F.sum((F.col("num_days_driving") == 1).cast("bigint")).alias("local"))
            .withColumn("local_share", F.col("local") / F.col("reservations")))


def seasonal_shift(master: DataFrame, band_m: float = 500000.0) -> DataFrame:
    """Reservations and people per month and north-south band of the facility."""
    return (master.groupBy(F.trunc("startdate", "month").alias("month"),
                           F.floor(F.col("facil_y") / band_m).cast("bigint").alias("band"))
            .agg(F.count(F.lit(1)).alias("reservations"),
                 F.sum("numberofpeople").cast("bigint").alias("people")))


def booking_lead_times(master: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of the days between booking and arrival, per month and driving days.

    Bookings made after arrival count with negative days.  Reservations are summed per
    number of days first, so the ranks come from a few hundred sums per group, whatever
    the number of bookings.
    """
    group = [F.trunc("startdate", "month").alias("month"), F.col("num_days_driving")]
    sums = (master.where("startdate is not null and orderdate is not null")
            .groupBy(*group, F.date_diff("startdate", F.to_date("orderdate")).alias("lead_days")).agg(F.count("*").alias("n")))
    window = Window.partitionBy("month", "num_days_driving")
    ranked = sums.select("*", F.sum("n").over(window).alias("reservations"), F.sum("n").over(window.orderBy("lead_days")).alias("upto"))
    return (ranked.groupBy("month", "num_days_driving", "reservations")
            .agg(F.min(F.expr("if(2 * upto >= reservations, lead_days, null)")).alias("median_lead_days"),
                 F.min(F.expr("if(10 * upto >= 9 * reservations, lead_days, null)")).alias("p90_lead_days")))


def destination_seasons(occupancy: DataFrame) -> DataFrame:
    """People-days per facility and month, and their share of the facility's busiest month."""
    months = (occupancy.groupBy("facilityid", F.trunc("day", "month").alias("month"))
              .agg(F.sum("people").cast("bigint").alias("people_days")))
    peak = F.max("people_days").over(Window.partitionBy("facilityid"))
    return months.withColumn("share_of_peak", F.try_divide("people_days", peak))


def state_flow_matrix(clean: DataFrame) -> DataFrame:
    """People from each origin state to each facility state per month."""
    return (clean.groupBy(_clean_state("customerstate").alias("origin_state"),
                          _clean_state("facilitystate").alias("facility_state"),
                          F.trunc("startdate", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("reservations"), F.sum(party_size()).cast("bigint").alias("people")))


def top_trip_pairs(clean: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most booked ZIP-facility pairs with their people."""
    pairs = (clean.groupBy("customerzip", "facilityid")
             .agg(F.count(F.lit(1)).alias("reservations"), F.sum(party_size()).cast("bigint").alias("people")))
    order = [F.col("reservations").desc(), F.col("people").desc(), F.col("customerzip").asc(),
             F.col("facilityid").asc()]
    return (pairs.orderBy(*order).limit(n)
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                    "customerzip", "facilityid", "reservations", "people"))


def road_edge_load(master: DataFrame, edges: DataFrame) -> DataFrame:
    """People, reservations and person-hours per road over all routed reservations.

    Reservations are summed per trip first (a few thousand trips), so only the
    per-trip totals meet the path table.
    """
    per_trip = master.groupBy("trip_id").agg(F.sum("numberofpeople").cast("bigint").alias("tp"),
                                             F.count(F.lit(1)).alias("tr"))
    return (edges.select("trip_id", "edge", "cost").join(per_trip, "trip_id")
            .groupBy("edge")
            .agg(F.sum("tp").cast("bigint").alias("people"), F.sum("tr").cast("bigint").alias("reservations"),
                 F.sum(F.col("tp") * F.col("cost")).alias("person_hours")))


def approx_distinct_origins(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct origin ZIPs per facility."""
    return clean.groupBy("facilityid").agg(
        F.approx_count_distinct("customerzip", rsd).cast("double").alias("distinct_zips"),
        F.count(F.lit(1)).alias("reservations"))


def approx_party_size_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of party size per facility."""
    q = F.percentile_approx(party_size(), [0.5, 0.9], accuracy)
    return (clean.groupBy("facilityid").agg(q.alias("q"), F.count(F.lit(1)).alias("reservations"))
            .select("facilityid", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), "reservations"))


def unrouted_reservations_by_facility(clean: DataFrame, trip_table: DataFrame, routes: DataFrame) -> DataFrame:
    """Per facility: clean reservations, how many have a routed trip, and how many the
    master table loses because no route joins their cluster pair.

    Reservations are counted per (ZIP, facility) pair first, so only the distinct
    pairs meet the trip and route tables.
    """
    pairs = clean.groupBy("customerzip", "facilityid").agg(F.count(F.lit(1)).alias("n"))
    routed_pairs = (trip_table.select("customerzip", "facilityid", "trip_id")
                    .join(routes.select("trip_id"), "trip_id", "left_semi")
                    .select("customerzip", "facilityid").distinct()
                    .withColumn("routed", F.lit(True)))
    flagged = pairs.join(routed_pairs, ["customerzip", "facilityid"], "left")
    per_facility = flagged.groupBy("facilityid").agg(
        F.sum("n").cast("bigint").alias("reservations"),
        F.sum(F.when(F.col("routed"), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("routed"))
    return per_facility.select(
        "facilityid", "reservations", "routed",
        (F.col("reservations") - F.col("routed")).alias("unrouted"),
        ((F.col("reservations") - F.col("routed")) / F.col("reservations")).alias("unrouted_share"))
