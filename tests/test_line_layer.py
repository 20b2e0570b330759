"""A line layer brought up to date from extract blocks held as table rows."""

import os
import struct

import pytest

from campflow.operators import line_layer
from campflow.plans import queries as q
from campflow.sources import pbf
from pbf_writer import _blob, _int, primitive_block

BIG = 5_000_000_123

# Made-up map data for the test: a zlib block, a raw block, and one with coordinate offsets and another step.
NODES = [(1, -100.0, 45.0), (2, -100.1, 45.05), (BIG, -100.2, 45.1)]
WAYS = [(100, {"highway": "primary", "name": "Größe \"9\""}, [1, 2, BIG]),
        (101, {"highway": "service"}, [2, 999, 998]),  # one located node
        (102, {"building": "yes"}, [1, 2, 1]),
        (103, {"waterway": "river", "lanes": "2"}, [10, 999, 11, 10])]
FAR = [(10, 0.5, 0.25), (11, 1.5, 0.75)]  # from the offsets


def line(*points):
    return struct.pack("<BIiI", 1, 2 | 0x20000000, 4326, len(points)) + b"".join(struct.pack("<dd", *p) for p in points)


@pytest.fixture(scope="module")
def blocks(spark):
    offsets = _int(17, 100) + _int(19, 44 * 10 ** 9) + _int(20, (-102 * 10 ** 9) % (1 << 64))
    rows = [(1, _blob("OSMHeader", b"")), (2, _blob("OSMData", primitive_block(NODES, []))),
            (3, _blob("OSMData", primitive_block(FAR, []) + offsets)),
            (4, _blob("OSMData", primitive_block([], WAYS), compress=False)),
            (5, _blob("OSMData", primitive_block([], [(BIG, {"highway": "track"}, [2, 1]), (7, {"highway": "trunk"}, [1, 2])])))]
    return spark.createDataFrame([(i, bytearray(b)) for i, b in rows], "block_id long, data binary").repartition(3)


def test_known_ways_are_replaced_and_new_ones_added(spark, blocks):
    old = [(5, line((1, 2), (3, 4)), "100", "Old", "trunk", None), (3, line((1, 2), (3, 5)), "100", "Older", "trunk", None),
           (8, line((7, 7), (8, 8)), "200", None, None, "stream"), (9, line((7, 7), (8, 9)), "200", None, "track", None),
           (2, line((0, 0), (1, 1)), "101", "Stays", "service", None)]
    lines = spark.createDataFrame([(f, bytearray(g), i, n, h, w, 0, None) for f, g, i, n, h, w in old],
                                  "ogc_fid long, _ogr_geometry_ binary, osm_id string, name string, highway string, waterway string, "
                                  "z_order int, other_tags string")
    found = {r.osm_id: (r.ogc_fid, r.name, r.highway, r.waterway, [tuple(p) for p in r.geom], r.from_extract)
             for r in line_layer.refresh_lines(lines, blocks).collect()}
    assert found == {
        "100": (3, 'Größe "9"', "primary", None, [(-100.0, 45.0), (-100.1, 45.05), (-100.2, 45.1)], True),
        "101": (2, "Stays", "service", None, [(0, 0), (1, 1)], False),
        "200": (8, None, None, "stream", [(7, 7), (8, 8)], False),
        "7": (10, None, "trunk", None, [(-100.0, 45.0), (-100.1, 45.05)], True),
        "103": (11, None, None, "river", [(-101.5, 44.25), (-100.5, 44.75), (-101.5, 44.25)], True),
        str(BIG): (12, None, "track", None, [(-100.1, 45.05), (-100.0, 45.0)], True)}
    assert line_layer.refresh_lines(lines, blocks.where("block_id = 1")).count() == 3
    assert {r.ogc_fid for r in line_layer.refresh_lines(lines.where("ogc_fid < 0"), blocks).collect()} == {1, 2, 3, 4}


def test_the_given_extract_updates_the_given_lines(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    lines, blocks = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("osm_lines", "osm_extract"))
    found = {r.osm_id: r for r in q.refresh_road_lines(spark, data_dir).collect()}
    nodes = {r.id: (r.lon, r.lat) for r in pbf.decode_blocks(blocks, "nodes").collect()}
    ways = {}
    for r in pbf.decode_blocks(blocks, "ways").collect():
        places = [nodes[n] for n in r.refs if n in nodes]
        if len(places) > 1 and (r.tags.get("highway") is not None or r.tags.get("waterway") is not None):
            ways[str(r.id)] = (r.tags.get("name"), r.tags.get("highway"), places)
    lowest = {r.osm_id: r.fid for r in lines.groupBy("osm_id").agg({"ogc_fid": "min"}).toDF("osm_id", "fid").collect()}
    assert ways and set(found) == set(lowest) | set(ways)
    assert len({r.ogc_fid for r in found.values()}) == len(found)
    for osm_id, r in found.items():
        assert r.from_extract == (osm_id in ways) and lowest.get(osm_id, r.ogc_fid) == r.ogc_fid
        if r.from_extract:
            assert (r.name, r.highway, [tuple(p) for p in r.geom]) == ways[osm_id]
