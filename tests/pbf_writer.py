"""A small PBF writer for tests: dense nodes and ways, zlib blobs."""

from __future__ import annotations

import struct
import zlib


def _varint(v: int) -> bytes:
    out = bytearray()
    while True:
        b = v & 0x7F
        v >>= 7
        if v:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _zz(v: int) -> int:
    return (v << 1) ^ (v >> 63)


def _key(num: int, wire: int) -> bytes:
    return _varint((num << 3) | wire)


def _bytes(num: int, data: bytes) -> bytes:
    return _key(num, 2) + _varint(len(data)) + data


def _int(num: int, v: int) -> bytes:
    return _key(num, 0) + _varint(v)


def _packed(num: int, values, signed_delta: bool = False) -> bytes:
    prev, body = 0, bytearray()
    for v in values:
        if signed_delta:
            body += _varint(_zz(v - prev))
            prev = v
        else:
            body += _varint(v)
    return _bytes(num, bytes(body))


def _blob(kind: str, payload: bytes, compress: bool = True) -> bytes:
    blob = (_int(2, len(payload)) + _bytes(3, zlib.compress(payload))) if compress else _bytes(1, payload)
    header = _bytes(1, kind.encode()) + _int(3, len(blob))
    return struct.pack(">I", len(header)) + header + blob


def primitive_block(nodes, ways) -> bytes:
    """``nodes``: (id, lon, lat); ``ways``: (id, {tag: value}, [node ids])."""
    strings = [""]
    index = {}

    def sid(s):
        if s not in index:
            index[s] = len(strings)
            strings.append(s)
        return index[s]
    way_msgs = []
    for wid, tags, refs in ways:
        keys = [sid(k) for k in tags]
        vals = [sid(v) for v in tags.values()]
        way_msgs.append(_int(1, wid) + _packed(2, keys) + _packed(3, vals) + _packed(8, refs, True))
    dense = (_packed(1, [n[0] for n in nodes], True)
             + _packed(8, [round(n[2] * 1e7) for n in nodes], True)
             + _packed(9, [round(n[1] * 1e7) for n in nodes], True))
    table = b"".join(_bytes(1, s.encode()) for s in strings)
    groups = []
    if nodes:
        groups.append(_bytes(2, _bytes(2, dense)))
    if way_msgs:
        groups.append(_bytes(2, b"".join(_bytes(3, w) for w in way_msgs)))
    return _bytes(1, table) + b"".join(groups)


def write_pbf(path: str, blocks, compress: bool = True) -> None:
    """Write a header blob and one data blob per ``(nodes, ways)`` pair."""
    header = _bytes(4, b"OsmSchema-V0.6") + _bytes(4, b"DenseNodes")
    with open(path, "wb") as f:
        f.write(_blob("OSMHeader", header, compress))
        for nodes, ways in blocks:
            f.write(_blob("OSMData", primitive_block(nodes, ways), compress))
