"""Reading a map extract in its binary block format into the line layer."""

import os
import tempfile

import pytest

from campflow.operators import roads
from campflow.sources import pbf
from pbf_writer import write_pbf

# Made-up map data for the test: two blocks, ways referring to nodes of both blocks.
NODES_A = [(1, -100.0, 45.0), (2, -100.1, 45.05), (3, -100.2, 45.1), (-4, -99.5, 44.25)]
NODES_B = [(10, -101.0, 46.0), (11, -101.0, 46.5), (12, -100.5, 46.5)]
WAYS_A = [(100, {"highway": "motorway", "name": "Route \"9\"", "lanes": "2"}, [1, 2, 3]),
          (101, {"highway": "residential"}, [3, 10])]
WAYS_B = [(102, {"area": "yes", "highway": "service"}, [10, 11, 12, 10]),
          (103, {"waterway": "river", "name": "Ñandú"}, [12, 11, -4]),
          (104, {"highway": "primary"}, [99]),
          (100, {"highway": "motorway"}, [2, 3])]


@pytest.fixture(scope="module")
def extract():
    folder = tempfile.mkdtemp(prefix="run-pbf-", dir="/tmp")
    path = os.path.join(folder, "extract.pbf")
    write_pbf(path, [(NODES_A, WAYS_A), (NODES_B, WAYS_B)])
    return path


def test_blocks_are_listed_from_headers(extract):
    blocks = pbf.list_blocks(extract)
    assert [b[0] for b in blocks] == [0, 1] and all(b[1] == extract for b in blocks)


def test_nodes_and_ways_decode(spark, extract):
    pbf.register_pbf_source(spark)
    nodes = {r.id: (r.lon, r.lat) for r in
             spark.read.format("osmpbf").option("kind", "nodes").load(extract).collect()}
    assert set(nodes) == {1, 2, 3, -4, 10, 11, 12}
    for nid, lon, lat in NODES_A + NODES_B:
        assert nodes[nid] == pytest.approx((lon, lat), abs=1e-7)
    ways = {r.id: (dict(r.tags), list(r.refs), r.block, r.seq) for r in
            spark.read.format("osmpbf").option("kind", "ways").load(extract).collect()}
    want = {w[0]: (w[1], w[2], 0, i) for i, w in enumerate(WAYS_A)}
    want.update({w[0]: (w[1], w[2], 1, i) for i, w in enumerate(WAYS_B)})
    assert ways == want


def test_one_partition_per_block_when_small(spark, extract):
    pbf.register_pbf_source(spark)
    df = spark.read.format("osmpbf").option("kind", "ways").option("partitionBytes", "1").load(extract)
    assert df.rdd.getNumPartitions() == 2


def test_line_layer(spark, extract):
    layer = pbf.read_osm_extract(spark, extract)
    collected = layer.collect()
    # The second way 100 was loaded twice: it stays a line of its own, numbered last.
    again = [r for r in collected if r.ogc_fid == 4]
    assert len(again) == 1 and again[0].osm_id == "100" and again[0].other_tags is None
    rows = {r.osm_id: r for r in collected if r.ogc_fid != 4}
    # 102 is a closed area, 104 has one located node: neither is a line.
    assert set(rows) == {"100", "101", "103"}
    assert sorted(r.ogc_fid for r in collected) == [1, 2, 3, 4]
    assert rows["100"].highway == "motorway" and rows["100"].z_order == 9
    assert rows["100"].name == 'Route "9"' and rows["100"].other_tags == '"lanes"=>"2"'
    assert rows["101"].z_order == 3 and rows["101"].other_tags is None
    assert rows["103"].waterway == "river" and rows["103"].name == "Ñandú" and rows["103"].z_order == 0
    decoded = {r.id: r.geom for r in roads.decode_road_lines(layer).collect()}
    by_fid = {r.ogc_fid: r.osm_id for r in rows.values()}
    assert len(decoded[[k for k, v in by_fid.items() if v == "103"][0]]) == 3
