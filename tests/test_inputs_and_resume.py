"""CSV exports, text that is no value of its type, capped sweeps, and runs resumed from another session."""

import os

import pytest
from pyspark.sql import functions as F

from campflow.operators import cleaning, clustering, flows
from campflow.plans.pipeline import FlowRun
from campflow.sources.tables import read_reservations, read_zip_points


def test_csv_columns_match_by_name(spark, scratch):
    path = f"{scratch}/reservations.csv"
    with open(path, "w") as out:  # a made-up export with reordered columns
        out.write('facilityid,agency,historicalreservationid,park,equipmentdescription\n10,AB,1,,"two\nlines ""x"""\n')
    row = read_reservations(spark, path).first()
    assert (row.historicalreservationid, row.facilityid, row.agency, row.park, row.customerzip) == ("1", "10", "AB", "", "")
    assert row.equipmentdescription == 'two\nlines "x"'


def test_files_are_read_by_their_own_headers(spark, scratch):
    # Made up for the test: three files with other column orders, header cases and line ends.
    odd = ["007", " a ", "x,y", 'say ""hi""', "two\nlines", "back\\slash\\", "Größe 漢", "", "\t", "#1", "null"]
    os.makedirs(f"{scratch}/export.csv")
    quoted = [f'"{v}"' if set(v) & set(',"\n') else v for v in odd]
    with open(f"{scratch}/export.csv/a.csv", "w", encoding="utf-8", newline="") as out:
        out.write("HistoricalReservationID,PARK,facilityid\n" + "".join(f"{i},{v},f{i}\n" for i, v in enumerate(quoted)))
    with open(f"{scratch}/export.csv/b.csv", "w", encoding="utf-8-sig", newline="") as out:
        out.write("facilityid,Historicalreservationid,Park\r\n" + "".join(f"f{i},{i},{v}\r\n" for i, v in enumerate(quoted)))
    with open(f"{scratch}/export.csv/c.csv", "w", encoding="utf-8", newline="") as out:
        out.write("historicalreservationid\n99\n")
    values = [v.replace('""', '"') for v in odd]
    rows = read_reservations(spark, f"{scratch}/export.csv").collect()
    found = sorted((int(r.historicalreservationid), r.park, r.facilityid, r.agency) for r in rows)
    assert found == sorted([(i, v, f"f{i}", "") for i, v in enumerate(values)] * 2 + [(99, "", "", "")])
    with open(f"{scratch}/zips.csv", "w") as out:
        out.write("GEOM,Zcta5ce10\nPOINT (1 2),00601\n")
    assert tuple(read_zip_points(spark, f"{scratch}/zips.csv").first()) == ("00601", "POINT (1 2)")
    with pytest.raises(ValueError, match="geom"):
        read_zip_points(spark, f"{scratch}/export.csv/c.csv".replace("c.csv", "b.csv"))


def test_cast_failures_list_exactly_what_typing_refuses(spark):
    bad = {"startdate": ["2020-06", "2020", "2020-06-01 junk", "2020-02-30"], "orderdate": ["2020-06-01", "x"],
           "numberofpeople": ["1.5", "x"], "facilitylatitude": ["NaN", "Infinity", "1.5d"]}
    good = {"startdate": "2020-06-01", "enddate": "", "orderdate": "2020-06-01 10:00:00.5", "numberofpeople": " 3 ",
            "facilitylongitude": "-1.5", "facilitylatitude": ""}
    texts = [c for c in cleaning.TEXT_COLUMNS if c not in good]
    rows = [good] + [{**good, c: v} for c, values in bad.items() for v in values]
    raw = spark.createDataFrame([{**dict.fromkeys([*texts, "nights"], ""), **r, "historicalreservationid": str(i)}
                                 for i, r in enumerate(rows)])
    found = cleaning.cast_failures(raw).collect()
    assert sorted((r.column_name, r.value) for r in found) == sorted((c, v) for c, values in bad.items() for v in values)
    assert cleaning.type_reservations(raw.where("historicalreservationid = '0'")).first().numberofpeople == 3
    with pytest.raises(Exception, match="startdate"):
        cleaning.type_reservations(raw.where("historicalreservationid = '1'")).collect()


def test_capped_sweep_has_one_fit_per_size(spark):
    sites = spark.createDataFrame([(float(i), 0.0) for i in range(5)], "x double, y double")
    found = clustering.cluster_sweep(sites, "x", "y", [3, 8, 9]).collect()
    assert sorted((r.k, r.k_clusters) for r in found) == [(k, i) for k in (3, 5) for i in range(1, k + 1)]


def test_transit_counts_in_the_state_where_the_day_ends(spark):
    line = "array(named_struct('x', 0D, 'y', 0D), named_struct('x', {}, 'y', 5D))"
    pieces = spark.sql(f"select 'a' trip_id, 1 segment, {line.format('5D')} geom union all "
                       f"select 'a', 2, {line.format('10D')} union all select 'b', 1, {line.format('99D')}")
    states = spark.createDataFrame([("AA", "MULTIPOLYGON (((0 0, 10 0, 10 10, 0 10, 0 0)))"),
                                    ("BB", "MULTIPOLYGON (((10 0, 20 0, 20 10, 10 10, 10 0)))")], "state string, geom string")
    positions = spark.createDataFrame([("d", "a", "transit", 1, 2), ("d", "a", "transit", 2, 3), ("d", "b", "transit", 1, 4),
                                       ("d", "a", "origin", None, 9)], "day string, trip_id string, position string, segment int, people int")
    found = flows.transit_by_state(positions, pieces, states).collect()
    assert {(r.state, r.people, r.reservations) for r in found} == {("AA", 5, 2), (None, 4, 1)}


@pytest.mark.parametrize("kept", [0, 3])
def test_a_new_run_finishes_a_stopped_one(spark, data_root, scratch, kept):
    data_dir, run_dir = os.path.join(data_root, "sf0.001"), f"{scratch}/run"
    first = FlowRun(spark, data_dir, run_dir=run_dir)
    wanted = {r.trip_id: r.agg_cost for r in first.route_all().collect()}
    # Stand-in for the stop: the route table keeps a few rows, changed so that they can be told, or none.
    marked = first.route_all().orderBy("trip_id").limit(kept).withColumn("agg_cost", F.lit(-1.0)).checkpoint()
    marked.where("agg_cost < 0").write.mode("overwrite").parquet(f"{run_dir}/routes")
    found = FlowRun(spark, data_dir, run_dir=run_dir, resume=True).resume_routes().collect()
    assert sorted(r.trip_id for r in found) == sorted(wanted)
    assert sum(r.agg_cost == -1 for r in found) == kept
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        FlowRun(spark, data_dir, run_dir=run_dir).clean()
