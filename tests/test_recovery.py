"""Hand-made reservations and states with known answers: recovered bookings and residents' movements."""

import datetime as dt

from campflow.operators import cleaning, flows

AREA = "POLYGON ((-9000 -9000, 9000 -9000, 9000 9000, -9000 9000, -9000 -9000))"


def test_dropped_bookings_are_mended_only_where_the_answer_is_certain(spark):
    # Made up for the test: id, ZIP, order number, facility, longitude, latitude.
    bookings = [
        ("clean", "2134", "o1", "f1", "-100", "45"), ("leading zero", "02134", "o1", "f1", "-100", "45"),
        ("leading zero", "02134", "o1", "f1", "-100", "45"), ("suffix", "\t80302-1234 ", "o2", "f1", "-100.0", "45.00"),
        ("blank", " ", "o1", "f1", "-100", "45"), ("blank, no order", "", "", "f1", "-100", "45"),
        ("other country", "K1A 0B1", "o3", "f1", "-100", "45"), ("no longitude", "2134", "o4", "f1", "", "45"),
        ("neither", "02134", "o4", "f1", "", ""), ("no facility", "2134", "o4", "", "", ""),
        ("two places", "2134", "o5", "f2", "", ""), ("clean", "2134", "o6", "f2", "-100", "45"),
        ("clean", "2134", "o6", "f2", "-100.01", "45"), ("two keys", "", "o7", "f1", "-100", "45"),
        ("clean", "2134", "o7", "f1", "-100", "45"), ("clean", "80302", "o7", "f1", "-100", "45"),
        ("outside", "099", "o8", "f1", "-100", "45"), ("six digits", "002134", "o8", "f1", "-100", "45"),
        ("clean", "2134", "", "", "-100", "45")]
    names = ["historicalreservationid", "customerzip", "ordernumber", "facilityid", "facilitylongitude", "facilitylatitude"]
    others = dict.fromkeys([*cleaning.TEXT_COLUMNS, *cleaning.CAST_TYPES, "nights"], "") | {"startdate": "2020-06-01"}
    raw = spark.createDataFrame([others | dict(zip(names, b, strict=True)) for b in bookings]).repartition(3)
    zips = spark.createDataFrame([("02134", "POINT (1 1)"), ("80302", "POINT (5 5)"), ("00099", "POINT (90000 1)")], "zcta5ce10 string, geom string")
    areas = spark.createDataFrame([(1, AREA, "made up")], "area_id long, geom string, name string")
    found = cleaning.recover_dropped(raw, zips, areas)
    assert found.columns == [*cleaning.CLEAN_COLUMNS, "mended"]
    assert sorted((r.historicalreservationid, r.customerzip, r.mended) for r in found.collect()) == [
        ("blank", "2134", "zip"), ("leading zero", "2134", "zip"), ("leading zero", "2134", "zip"),
        ("neither", "2134", "both"), ("no longitude", "2134", "location"), ("suffix", "80302", "zip")]
    assert cleaning.clean_rows(raw, zips, areas).count() == 6
    reasons = {r.reason: r.reservations for r in cleaning.drop_reasons(raw, zips, areas).collect()}
    assert reasons["kept"] == 6 and sum(reasons.values()) == len(bookings)


def test_residents_are_followed_from_state_to_state(spark):
    day = dt.date(2020, 7, 5)
    made_up = [(1, "t", "f", "1", 2, day, day + dt.timedelta(2), 2, 5.0, 5.0, 15.0, 5.0),
               (2, "t", "g", "1", 2, day, day + dt.timedelta(2), 3, 5.0, 5.0, 50.0, 50.0)]
    master = spark.createDataFrame(made_up, "row_number long, trip_id string, facilityid string, customerzip string, num_days_driving int, "
                                   "startdate date, enddate date, numberofpeople int, zip_x double, zip_y double, facil_x double, facil_y double")
    pieces = spark.createDataFrame([("t", 1, [(5.0, 5.0), (10.0, 5.0)]), ("t", 2, [(10.0, 5.0), (15.0, 5.0)])],
                                   "trip_id string, segment int, geom array<struct<x:double,y:double>>")
    states = spark.createDataFrame([("A", "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0))"), ("B", "POLYGON ((10 0, 20 0, 20 10, 10 10, 10 0))")],
                                   "state string, geom string")
    found = {tuple(r) for r in flows.resident_movements(master, pieces, states).collect()}
    stay = {("A", day + dt.timedelta(i), "destination", state, people, 1) for i in (0, 1) for state, people in (("B", 2), (None, 3))}
    assert found == stay | {("A", day - dt.timedelta(3), "origin", "A", 5, 2), ("A", day - dt.timedelta(2), "transit", "A", 5, 2),
                            ("A", day - dt.timedelta(1), "transit", "B", 5, 2)}
