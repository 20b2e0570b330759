"""Map extracts in their binary block format (PBF) as a Spark data source.

A PBF file is a sequence of blobs, each a length-prefixed header followed by a
(usually zlib-compressed) block of nodes and ways.  The driver only lists blob
positions, reading the short headers and seeking past the data; executors then
decompress and decode their own blocks, so an extract of any size is read in
parallel.  Blocks are grouped into partitions of about ``partitionBytes``.

Register once with ``register_pbf_source(spark)``, then::

    spark.read.format("osmpbf").option("kind", "ways").load(path)

``kind`` is ``nodes`` (``id, lon, lat``) or ``ways`` (``id, tags, refs`` and
``block, seq``, the way's block number and position in it, a key in file order); a
path may be one file or a folder of ``.pbf`` files.  ``read_osm_extract`` turns
an extract into the line layer that the road jobs read.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from campflow.operators.numbering import number_rows

NODE_SCHEMA = "id bigint, lon double, lat double"
WAY_SCHEMA = "id bigint, tags map<string,string>, refs array<bigint>, block bigint, seq int"
DEFAULT_PARTITION_BYTES = 128 * 1024 * 1024

# --- protobuf wire format ---------------------------------------------------------------


def _varint(buf, pos: int) -> tuple[int, int]:
    result = shift = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result, pos
        shift += 7


def _fields(buf):
    """Yield ``(field number, value)``: ints for varints, memoryviews for bytes."""
    buf = memoryview(buf)
    pos, n = 0, len(buf)
    while pos < n:
        key, pos = _varint(buf, pos)
        num, wire = key >> 3, key & 7
        if wire == 0:
            val, pos = _varint(buf, pos)
        elif wire == 2:
            size, pos = _varint(buf, pos)
            val = buf[pos:pos + size]
            pos += size
        elif wire == 1:
            val = buf[pos:pos + 8]
            pos += 8
        elif wire == 5:
            val = buf[pos:pos + 4]
            pos += 4
        else:
            raise ValueError(f"unsupported protobuf wire type {wire}")
        yield num, val


def _packed_varints(buf) -> np.ndarray:
    """Decode a packed run of varints with numpy (as unsigned 64-bit)."""
    a = np.frombuffer(buf, dtype=np.uint8)
    if a.size == 0:
        return np.zeros(0, dtype=np.uint64)
    ends = np.flatnonzero(a < 0x80)
    starts = np.concatenate([[0], ends[:-1] + 1])
    lengths = ends - starts + 1
    shift = (np.arange(a.size) - np.repeat(starts, lengths)) * 7
    parts = (a & 0x7F).astype(np.uint64) << shift.astype(np.uint64)
    return np.add.reduceat(parts, starts)


def _zigzag(v: np.ndarray) -> np.ndarray:
    v = v.astype(np.uint64)
    return ((v >> np.uint64(1)).astype(np.int64)) ^ (-(v & np.uint64(1)).astype(np.int64))


def _blob_data(raw: bytes) -> bytes:
    data = None
    for num, val in _fields(raw):
        if num == 1:
            data = bytes(val)
        elif num == 3:
            data = zlib.decompress(val)
        elif num in (4, 6, 7):
            raise ValueError("only raw and zlib blobs are supported")
    return data or b""


# --- blocks ---------------------------------------------------------------------------


def _decode_block(data: bytes, kind: str, block: int = 0):
    strings: list[str] = []
    groups = []
    granularity, lat_off, lon_off = 100, 0, 0
    for num, val in _fields(data):
        if num == 1:
            strings = [bytes(s).decode("utf-8", "replace") for n, s in _fields(val) if n == 1]
        elif num == 2:
            groups.append(val)
        elif num == 17:
            granularity = val
        elif num == 19:
            lat_off = val if val < 1 << 63 else val - (1 << 64)
        elif num == 20:
            lon_off = val if val < 1 << 63 else val - (1 << 64)
    ids, lons, lats, tags, refs = [], [], [], [], []
    for group in groups:
        for num, val in _fields(group):
            if kind == "nodes" and num == 2:          # dense nodes
                cols = {n: v for n, v in _fields(val) if n in (1, 8, 9)}
                ids.append(np.cumsum(_zigzag(_packed_varints(cols.get(1, b"")))))
                lats.append(np.cumsum(_zigzag(_packed_varints(cols.get(8, b"")))))
                lons.append(np.cumsum(_zigzag(_packed_varints(cols.get(9, b"")))))
            elif kind == "nodes" and num == 1:        # plain node
                f = {n: v for n, v in _fields(val) if n in (1, 8, 9)}
                ids.append(_zigzag(np.array([f[1]], dtype=np.uint64)))
                lats.append(_zigzag(np.array([f[8]], dtype=np.uint64)))
                lons.append(_zigzag(np.array([f[9]], dtype=np.uint64)))
            elif kind == "ways" and num == 3:
                way_id, keys, vals, way_refs = 0, np.zeros(0), np.zeros(0), np.zeros(0, dtype=np.int64)
                for n, v in _fields(val):
                    if n == 1:
                        way_id = v
                    elif n == 2:
                        keys = _packed_varints(v)
                    elif n == 3:
                        vals = _packed_varints(v)
                    elif n == 8:
                        way_refs = np.cumsum(_zigzag(_packed_varints(v)))
                ids.append(way_id)
                tags.append([(strings[int(k)], strings[int(x)]) for k, x in zip(keys, vals)])
                refs.append(way_refs.tolist())
    if kind == "nodes":
        if not ids:
            return pa.RecordBatch.from_pydict({"id": pa.array([], pa.int64()), "lon": pa.array([], pa.float64()),
                                               "lat": pa.array([], pa.float64())})
        return pa.RecordBatch.from_pydict({
            "id": pa.array(np.concatenate(ids), pa.int64()),
            "lon": pa.array((lon_off + granularity * np.concatenate(lons)) / 1e9, pa.float64()),
            "lat": pa.array((lat_off + granularity * np.concatenate(lats)) / 1e9, pa.float64())})
    return pa.RecordBatch.from_pydict({
        "id": pa.array(ids, pa.int64()),
        "tags": pa.array(tags, pa.map_(pa.string(), pa.string())),
        "refs": pa.array(refs, pa.list_(pa.int64())),
        "block": pa.array([block] * len(ids), pa.int64()),
        "seq": pa.array(range(len(ids)), pa.int32())})


def decode_blocks(blocks: DataFrame, kind: str) -> DataFrame:
    """The ``nodes`` or ``ways`` of an extract held as a table: one whole file block per row.

    ``blocks`` has ``block_id``, the block's place in the file, and ``data``: the length of
    the blob header, the header and the blob.  Every task decodes its own rows.
    """
    def decode(batches):
        for batch in batches:
            for block, data in zip(batch["block_id"].to_pylist(), batch["data"], strict=True):
                raw = memoryview(data.as_buffer()).cast("B")
                (head,) = struct.unpack(">I", raw[:4])
                header = dict(_fields(raw[4:4 + head]))
                if bytes(header[1]) == b"OSMData":
                    yield _decode_block(_blob_data(raw[4 + head:4 + head + header[3]]), kind, block)

    return blocks.select("block_id", "data").mapInArrow(decode, NODE_SCHEMA if kind == "nodes" else WAY_SCHEMA)


# --- data source ------------------------------------------------------------------------


def _filesystem(path: str):
    """The pyarrow filesystem and in-filesystem path of a local path or URI."""
    from pyarrow import fs
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    try:
        return fs.FileSystem.from_uri(path)
    except (pa.ArrowInvalid, ValueError):
        return fs.LocalFileSystem(), path


def _pbf_files(path: str) -> list[str]:
    from pyarrow import fs
    filesystem, p = _filesystem(path)
    info = filesystem.get_file_info(p)
    if info.type == fs.FileType.Directory:
        found = filesystem.get_file_info(fs.FileSelector(p, recursive=True))
        return sorted(f.path for f in found if f.type == fs.FileType.File and f.path.endswith(".pbf"))
    return [p]


def list_blocks(path: str) -> list[tuple[int, str, int, int]]:
    """``(ordinal, file, offset, size)`` of every data blob in file order; reads
    headers only."""
    filesystem, _ = _filesystem(path)
    out = []
    for name in _pbf_files(path):
        with filesystem.open_input_file(name) as f:
            end = f.size()
            pos = 0
            while pos < end:
                f.seek(pos)
                (head_len,) = struct.unpack(">I", f.read(4))
                header = f.read(head_len)
                kind, size = "", 0
                for num, val in _fields(header):
                    if num == 1:
                        kind = bytes(val).decode()
                    elif num == 3:
                        size = val
                start = pos + 4 + head_len
                if kind == "OSMData":
                    out.append((len(out), name, start, size))
                pos = start + size
    return out


class BlockRange(InputPartition):
    def __init__(self, path: str, blocks: list[tuple[str, int, int]]):
        super().__init__(blocks)
        self.path = path
        self.blocks = blocks


class PbfReader(DataSourceReader):
    def __init__(self, path: str, kind: str, partition_bytes: int):
        self.path, self.kind, self.partition_bytes = path, kind, partition_bytes

    def partitions(self):
        parts, current, size = [], [], 0
        for block in list_blocks(self.path):
            current.append(block)
            size += block[3]
            if size >= self.partition_bytes:
                parts.append(BlockRange(self.path, current))
                current, size = [], 0
        if current:
            parts.append(BlockRange(self.path, current))
        return parts or [BlockRange(self.path, [])]

    def read(self, partition: BlockRange):
        filesystem, _ = _filesystem(partition.path)
        for ordinal, name, offset, size in partition.blocks:
            with filesystem.open_input_file(name) as f:
                f.seek(offset)
                raw = f.read(size)
            yield _decode_block(_blob_data(raw), self.kind, ordinal)


class PbfDataSource(DataSource):
    """``spark.read.format("osmpbf").option("kind", "nodes" | "ways").load(path)``."""

    @classmethod
    def name(cls):
        return "osmpbf"

    def schema(self):
        return NODE_SCHEMA if self.options.get("kind", "ways") == "nodes" else WAY_SCHEMA

    def reader(self, schema):
        kind = self.options.get("kind", "ways")
        if kind not in ("nodes", "ways"):
            raise ValueError("kind must be 'nodes' or 'ways'")
        return PbfReader(self.options["path"], kind,
                         int(self.options.get("partitionBytes", DEFAULT_PARTITION_BYTES)))


def register_pbf_source(spark: SparkSession) -> None:
    spark.dataSource.register(PbfDataSource)


# --- the line layer ------------------------------------------------------------------------

# Tags that get their own column in the line layer; all others go to other_tags.
LINE_TAG_COLUMNS = ["name", "highway", "waterway"]

# Drawing order of a line by its highway class, as in the line layer the road jobs
# read: motorway 9, trunk 8, primary 7, secondary 6, tertiary 5, any *_link 4,
# residential 3, unclassified 2, service and track 1, everything else 0.
Z_ORDER_BY_CLASS = [
    (["motorway"], 9), (["trunk"], 8), (["primary"], 7), (["secondary"], 6), (["tertiary"], 5),
    (["motorway_link", "trunk_link", "primary_link", "secondary_link", "tertiary_link"], 4),
    (["residential"], 3), (["unclassified"], 2), (["service", "track"], 1),
]


def z_order(highway) -> F.Column:
    h = F.col(highway) if isinstance(highway, str) else highway
    expr = None
    for classes, z in Z_ORDER_BY_CLASS:
        expr = F.when(h.isin(classes), F.lit(z)) if expr is None else expr.when(h.isin(classes), F.lit(z))
    return expr.otherwise(F.lit(0)).cast("int")


def _hstore(tags: F.Column) -> F.Column:
    """``"k"=>"v"`` pairs joined by commas, quotes and backslashes escaped; NULL if none."""
    def quoted(c):
        return F.concat(F.lit('"'), F.regexp_replace(F.regexp_replace(c, r"\\", r"\\\\"), '"', r'\\"'),
                        F.lit('"'))
    pairs = F.transform(F.map_entries(tags), lambda e: F.concat(quoted(e["key"]), F.lit("=>"),
                                                                 quoted(e["value"])))
    return F.when(F.size(tags) > 0, F.array_join(pairs, ","))


@F.pandas_udf(T.BinaryType())
def _ewkb_line(lons, lats):
    """Little-endian EWKB LINESTRING with SRID 4326 from coordinate arrays."""
    import pandas as pd
    head = struct.pack("<BIi", 1, 2 | 0x20000000, 4326)
    out = []
    for xs, ys in zip(lons, lats):
        pts = np.empty(2 * len(xs), dtype="<f8")
        pts[0::2], pts[1::2] = xs, ys
        out.append(head + struct.pack("<I", len(xs)) + pts.tobytes())
    return pd.Series(out)


def read_osm_extract(spark: SparkSession, path: str, partition_bytes: int = DEFAULT_PARTITION_BYTES) -> DataFrame:
    """The line layer (see ``line_layer``) of an extract file or a folder of them."""
    register_pbf_source(spark)
    reader = spark.read.format("osmpbf").option("partitionBytes", str(partition_bytes))
    return line_layer(reader.option("kind", "nodes").load(path), reader.option("kind", "ways").load(path))


def locate_ways(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """``wkey, pts``: each way's located nodes in reference order, where at least two are.

    Way nodes meet their coordinates in a shuffle join on node id; the ordered
    points of each way are gathered per way (a way has at most a few thousand
    nodes), so no step holds more than one way's points.
    """
    steps = ways.select("wkey", F.posexplode("refs").alias("pos", "node"))
    return (steps.join(nodes.select(F.col("id").alias("node"), "lon", "lat"), "node")
            .groupBy("wkey")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "lon", "lat"))).alias("pts"))
            .where(F.size("pts") >= 2))


def line_layer(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """The line layer of an extract: ``ogc_fid, _ogr_geometry_, osm_id, name, highway,
    waterway, z_order, other_tags``, one row per way with two or more located nodes
    (closed ways tagged ``area=yes`` are areas, not lines).
    """
    # A way record's key is its place in the file: ids repeat where ways were
    # loaded twice, so they cannot key the gathering of points.
    ways = ways.withColumn("wkey", F.struct("block", "seq"))
    closed = (F.size("refs") > 1) & (F.col("refs")[0] == F.element_at("refs", -1))
    lines = ways.where(~(closed & (F.coalesce(F.col("tags")["area"], F.lit("")) == "yes")))
    placed = locate_ways(lines, nodes)
    drop = F.array(*[F.lit(t) for t in LINE_TAG_COLUMNS])
    rest = F.map_filter("tags", lambda k, v: ~F.array_contains(drop, k))
    out = placed.join(lines.select("wkey", "id", "tags"), "wkey").select(
        "wkey",
        _ewkb_line(F.transform("pts", lambda p: p["lon"]), F.transform("pts", lambda p: p["lat"]))
        .alias("_ogr_geometry_"),
        F.col("id").cast("string").alias("osm_id"),
        *[F.col("tags")[t].alias(t) for t in LINE_TAG_COLUMNS],
        z_order(F.col("tags")["highway"]).alias("z_order"),
        _hstore(rest).alias("other_tags"))
    numbered = number_rows(out, [F.col("wkey")], name="ogc_fid")
    return numbered.select("ogc_fid", "_ogr_geometry_", "osm_id", *LINE_TAG_COLUMNS, "z_order", "other_tags")
